"""Votes whose log never announced their section or round, placed by file name and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile
from urnaflow.llm.staging import cut
from urnaflow.operators import ingest
from urnaflow.operators.scans import Running, scan_lines
from urnaflow.operators.sizing import broadcast_if_small
from urnaflow.plans import pipeline, results
from urnaflow.sources.tables import read_log_lines, read_section_results

FILE = "log_file_name"

#: The last run of 13 or more digits in a file's name ends in municipality (5), zone (4) and section (4).
PLACE_IN_NAME = r"(?s)([0-9]{4})([0-9]{4})(?![0-9])(?!.*[0-9]{13})"


def _round_of(day: Column) -> Column:
    """The round held on a day, NULL for other days."""
    found = F.lit(None).cast("string")
    for number, closed in profile.ROUND_CLOSE_UTC.items():
        found = F.when(day == F.lit(closed[:10]).cast("date"), number).otherwise(found)
    return found


def with_day(votes: DataFrame, log_lines: DataFrame) -> DataFrame:
    """``votes`` with ``day``: their own, or else that of the nearest earlier line of their file that has one.

    Only the files of undated votes are parsed and scanned for it. ``votes`` is read
    several times, so pass rows that are stored.
    """
    undated = votes.where("datetime is null").select(FILE, "line_no")
    files = broadcast_if_small(undated.select(F.col(FILE).alias("path")).distinct())
    raw = ingest.raw_events(log_lines.join(files, "path", "left_semi"), columns=("datetime", FILE, "line_no"))
    days = scan_lines(raw, [FILE], [Running("_day", "last", F.to_date("datetime"))]).select(FILE, "line_no", "_day")
    found = cut(days.join(broadcast_if_small(undated), [FILE, "line_no"], "left_semi"))
    dated = votes.join(broadcast_if_small(found), [FILE, "line_no"], "left")
    return dated.withColumn("day", F.coalesce(F.to_date("datetime"), "_day")).drop("_day")


def recovered_votes(log_lines: DataFrame, latest_results: DataFrame) -> DataFrame:
    """Recorded votes per section that only file name and date place there, beside those placed by the log and the official count.

    Files of machines that were delivered again after round 2 count once. What
    can't be filled stays NULL, so every unplaced vote is in one row.
    """
    votes = pipeline.vote_events_of(log_lines, drop_round1_copies=True).where(fx.is_cast(F.col("operation")))
    name, section = fx.base_name(F.col(FILE)), F.when(F.col("secao") != "", F.col("secao"))
    has_run = name.rlike("[0-9]{13}")
    in_name = [F.when(has_run, F.regexp_extract(name, PLACE_IN_NAME, k)) for k in (1, 2)]
    unplaced = F.col("turno").isNull() | F.col("zona").isNull() | section.isNull()
    stored = cut(votes.select(FILE, "line_no", "datetime", "turno", "uf", "zona", "secao"))
    placed = with_day(stored, log_lines).select(
        F.coalesce("turno", _round_of(F.col("day"))).alias("turno"), "uf",
        F.coalesce("zona", in_name[0]).alias("zona"), F.coalesce(section, in_name[1]).alias("secao"), unplaced.alias("unplaced"),
    )
    counts = placed.groupBy(*results.SECTION).agg(
        F.count_if("unplaced").alias("recovered_votes"), F.count_if(~F.col("unplaced")).alias("placed_votes")
    )
    official = latest_results.select(*results.SECTION, F.col("comparecimento").cast("bigint").alias("official_votes"))
    return counts.where("recovered_votes > 0").join(official, [*results.SECTION], "left")


def unplaced_votes_recovery_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovered_votes(read_log_lines(spark, tables_dir), results.latest_results(read_section_results(spark, tables_dir)))


UNPLACED_VOTES_RECOVERY_SQL = pipeline.VOTE_STATISTICS_DEDUP_COPIES_SQL.replace("SELECT * FROM vote_statistics", "") + "," + results._LATEST_CTE + f""",
dated AS (
  SELECT v.turno, v.uf, v.zona, v.secao, v.turno IS NULL OR v.zona IS NULL OR coalesce(v.secao, '') = '' AS unplaced,
    regexp_extract(v.log_file_name, '([^/]*)$', 1) AS name,
    coalesce(CAST(v.datetime AS DATE), (
      SELECT arg_max(CAST(r.datetime AS DATE), r.line_no) FROM raw_events r
      WHERE r.log_file_name = v.log_file_name AND r.line_no < v.line_no AND r.datetime IS NOT NULL)) AS day
  FROM vote_events v WHERE operation = '{profile.CAST}'),
named AS (SELECT *, list_filter(regexp_extract_all(name, '[0-9]+'), lambda x: length(x) >= 13)[-1] AS run FROM dated),
filled AS (
  SELECT coalesce(turno, CASE day WHEN DATE '2022-10-02' THEN '1' WHEN DATE '2022-10-30' THEN '2' END) AS turno, uf,
    coalesce(zona, left(right(run, 8), 4)) AS zona, coalesce(nullif(secao, ''), right(run, 4)) AS secao, unplaced
  FROM named)
SELECT f.turno, f.uf, f.zona, f.secao, count(*) FILTER (WHERE unplaced) AS recovered_votes,
  count(*) FILTER (WHERE NOT unplaced) AS placed_votes, CAST(any_value(r.comparecimento) AS BIGINT) AS official_votes
FROM filled f LEFT JOIN results_latest r ON r.turno = f.turno AND r.uf = f.uf AND r.zona = f.zona AND r.secao = f.secao
GROUP BY ALL HAVING count(*) FILTER (WHERE unplaced) > 0"""
