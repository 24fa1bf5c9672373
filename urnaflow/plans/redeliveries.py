"""What changed when a machine log was delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow.operators.scans import Running, scan_lines
from urnaflow.operators.sizing import broadcast_if_small
from urnaflow.sources.tables import read_log_lines

DELIVERY = ("path", "file_modified_at")


def redelivery_changes(log_lines: DataFrame) -> DataFrame:
    """Compare each delivery of a path with the one before: lines kept, removed and added, and whether it only continues.

    Lines are compared as text, each as often as it occurs. Only files delivered
    more than once are read further than their times; their lines are counted by
    text, so neither a large file nor a common line needs a task of its own.
    """
    order = Window.partitionBy("path").orderBy("file_modified_at")
    times = log_lines.select(*DELIVERY).distinct().select(
        *DELIVERY, F.lag("file_modified_at").over(order).alias("_before"), F.lead("file_modified_at").over(order).alias("_after")
    )
    again = broadcast_if_small(times.where("_before is not null or _after is not null"))
    lines = log_lines.select(*DELIVERY, "line_no", "line").join(again, [*DELIVERY]).distinct()
    placed = scan_lines(lines, DELIVERY, [Running("_place", "sum", F.lit(1))])

    # A delivery is the new one of one comparison and the old one of the next.
    own, after = F.col("file_modified_at"), F.col("_after")
    as_new = F.when(F.col("_before").isNotNull(), F.struct(own.alias("at"), F.col("_before").alias("before"), F.lit(1).alias("new")))
    as_old = F.when(after.isNotNull(), F.struct(after.alias("at"), own.alias("before"), F.lit(0).alias("new")))
    sides = placed.select("path", "line", "_place", F.explode(F.array_compact(F.array(as_new, as_old))).alias("_side")).select("path", "line", "_place", "_side.*")

    comparison = ["path", "at", "before"]
    in_place = sides.groupBy(*comparison, "line", "_place").agg(F.sum("new").alias("new"), F.sum(1 - F.col("new")).alias("old"))
    by_text = in_place.groupBy(*comparison, "line").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"), F.bool_and(F.col("old") <= F.col("new")).alias("same_place")
    )
    kept = F.sum(F.least("new", "old"))
    return by_text.groupBy(*comparison).agg(
        kept.alias("kept_lines"), (F.sum("old") - kept).alias("removed_lines"), (F.sum("new") - kept).alias("added_lines"),
        F.bool_and("same_place").alias("appended_only"),
    ).withColumnsRenamed({"at": "modified_at", "before": "previous_modified_at"})


def redelivery_changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_changes(read_log_lines(spark, tables_dir))


REDELIVERY_CHANGES_SQL = """
WITH lines AS (SELECT DISTINCT path, line_no, line, file_modified_at AS delivered FROM log_lines),
deliveries AS (SELECT path, delivered, count(*) AS n FROM lines GROUP BY ALL),
pairs AS (SELECT path, delivered, n, lag(delivered) OVER w AS before, lag(n) OVER w AS n_before FROM deliveries WINDOW w AS (PARTITION BY path ORDER BY delivered)),
texts AS (SELECT path, delivered, line, count(*) AS n FROM lines GROUP BY ALL),
kept AS (
  SELECT p.path, p.delivered, sum(least(a.n, b.n)) AS kept
  FROM pairs p JOIN texts a ON a.path = p.path AND a.delivered = p.delivered JOIN texts b ON b.path = p.path AND b.delivered = p.before AND b.line = a.line
  GROUP BY ALL),
places AS (SELECT *, row_number() OVER (PARTITION BY path, delivered ORDER BY line_no) AS place FROM lines),
same AS (
  SELECT p.path, p.delivered, count(*) AS same
  FROM pairs p JOIN places a ON a.path = p.path AND a.delivered = p.delivered
  JOIN places b ON b.path = p.path AND b.delivered = p.before AND b.place = a.place AND b.line = a.line
  GROUP BY ALL)
SELECT p.path, p.delivered AS modified_at, before AS previous_modified_at, CAST(coalesce(kept, 0) AS BIGINT) AS kept_lines,
  CAST(n_before - coalesce(kept, 0) AS BIGINT) AS removed_lines, CAST(n - coalesce(kept, 0) AS BIGINT) AS added_lines,
  coalesce(same, 0) = n_before AS appended_only
FROM pairs p LEFT JOIN kept USING (path, delivered) LEFT JOIN same USING (path, delivered) WHERE before IS NOT NULL"""
