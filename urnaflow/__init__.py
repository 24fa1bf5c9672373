"""urnaflow: voting-machine event logs to per-vote timing tables, on Spark.

The library reads delivered machine logs (text lines or ZIP archives),
carries polling-place context through each log, cuts it into votes, measures
each vote's phases and fingerprint attempts, and publishes Parquet tables,
reports and data-quality checks, all as DataFrame operations.
"""
