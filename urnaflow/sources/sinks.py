"""Plain Parquet sinks, for folders that one run writes and no one reads meanwhile.

Tables that are read while they are written belong in ``versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").parquet(path)
