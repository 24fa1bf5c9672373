"""Cutting lineage, and numbering rows, without sending them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.workspace import shared_dir

#: Rows that one window task sorts, about, when rows are numbered.
ROWS_PER_BUCKET = 20_000


def cut(df: DataFrame) -> DataFrame:
    """`df`, computed once and kept in the shared checkpoint folder, so lost executors lose nothing."""
    folder, context = shared_dir(df.sparkSession), df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def numbered(df: DataFrame, by: list[str], unique: list[str], rows: int, name: str) -> DataFrame:
    """`df` with column `name`: gapless numbers from 0 within each value of `by`.

    The order is that of a hash of the `unique` columns. Each group is dealt
    into hash buckets, which are numbered apart and then moved by the counts of
    the buckets before them, so a group of any size spreads over many tasks.
    `rows`: about how many rows `df` has.
    """
    buckets = rows // ROWS_PER_BUCKET + 1
    dealt = df.withColumn("_order", F.xxhash64(*unique)).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    keys = [*by, "_bucket"]
    counts = dealt.groupBy(*keys).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy("_order", *unique)
    return (
        dealt.withColumn("_at", F.row_number().over(within) - 1)
        .join(offsets, keys)
        .withColumn(name, (F.col("_at") + F.col("_before")).cast("long"))
        .drop("_order", "_bucket", "_at", "_before")
    )
