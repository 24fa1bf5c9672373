"""The official results feed: current row per section, turnout, and
reconciliation with the votes found in the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile
from urnaflow.plans import vote_reports
from urnaflow.plans.pipeline import (
    VOTE_EVENTS_CTE,
    VOTE_STATISTICS_CTE,
    vote_events_of,
    vote_statistics_of,
    with_copy_flag,
)
from urnaflow.sources.sinks import overwrite_parquet
from urnaflow.sources.tables import SECTION_RESULTS_SCHEMA, read_log_lines, read_section_results
from urnaflow.workspace import run_dir

SECTION = ("turno", "uf", "zona", "secao")
RESULT_COLUMNS = (
    "result_id", "turno", "uf", "zona", "secao", "municipio", "aptos", "comparecimento", "published_at",
)


def pad_code(c: str, width: int = 4) -> F.Column:
    """Left-pad a code with '0' to ``width``; longer codes stay as they are."""
    col = F.col(c)
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)


def latest_results(results: DataFrame) -> DataFrame:
    """One current row per section and round: the latest publication, ties
    broken by the highest result id, with zone and section padded.

    A partial aggregate keeps the winning row per section (``max_by`` over
    (published_at, result_id)), so rows received twice count once.
    """
    padded = results.select(*[pad_code(c).alias(c) if c in ("zona", "secao") else F.col(c) for c in RESULT_COLUMNS])
    row = F.struct(*[F.col(c) for c in RESULT_COLUMNS])
    latest = padded.groupBy(*SECTION).agg(
        F.max_by(row, F.struct("published_at", "result_id")).alias("_row")
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in RESULT_COLUMNS])


def publication_day(published_at: str = "published_at") -> F.Column:
    """The UTC calendar day of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(published_at) / 86400).cast("int"))


def merge_results(spark: SparkSession, path: str, batch: DataFrame, day: str, previous: str | None) -> None:
    """Merge a day's batch of the feed into the results table at ``path``.

    The table keeps its state after each batch in a partition ``batch_date``. A
    batch is merged with the state after the ``previous`` one, so merging it again
    replaces its own partition by the same rows.
    """
    feed = batch.select(*RESULT_COLUMNS)
    if previous is not None:
        feed = feed.unionByName(read_results(spark, path).where(F.col("batch_date") == previous).drop("batch_date"))
    overwrite_parquet(latest_results(feed), f"{path}/batch_date={day}")


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The results table after each batch, told apart by ``batch_date``."""
    table = spark.read.schema(f"{SECTION_RESULTS_SCHEMA}, batch_date date").parquet(path)
    return table.select("batch_date", *RESULT_COLUMNS)


def merge_results_by_day(spark: SparkSession, feed: DataFrame, path: str) -> list[str]:
    """Merge the feed day by day; return the days, of which a feed has few. Rows
    without a time of publication belong to no batch."""
    dated = feed.withColumn("_day", publication_day()).where(F.col("_day").isNotNull())
    days = [str(row[0]) for row in dated.select("_day").distinct().orderBy("_day").collect()]
    for previous, day in zip([None, *days], days, strict=False):
        merge_results(spark, path, dated.where(F.col("_day") == day), day, previous)
    return days


def section_results_upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table after each day's batch of the feed."""
    path = run_dir(spark, "section_results")
    merge_results_by_day(spark, read_section_results(spark, tables_dir), path)
    return read_results(spark, path)


def section_results_latest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_results(read_section_results(spark, tables_dir))


_LATEST_CTE = """
padded AS (
  SELECT result_id, turno, uf,
    CASE WHEN length(zona) < 4 THEN lpad(zona, 4, '0') ELSE zona END AS zona,
    CASE WHEN length(secao) < 4 THEN lpad(secao, 4, '0') ELSE secao END AS secao,
    municipio, aptos, comparecimento, published_at
  FROM section_results),
results_latest AS (
  SELECT DISTINCT ON (turno, uf, zona, secao) *
  FROM padded ORDER BY turno, uf, zona, secao, published_at DESC, result_id DESC)"""

SECTION_RESULTS_LATEST_SQL = "WITH " + _LATEST_CTE + "\nSELECT * FROM results_latest"

SECTION_RESULTS_UPSERT_SQL = "WITH " + _LATEST_CTE + """
SELECT DISTINCT ON (batch_date, turno, uf, zona, secao) batch_date, padded.*
FROM (SELECT DISTINCT published_at::DATE AS batch_date FROM section_results)
JOIN padded ON published_at::DATE <= batch_date
ORDER BY batch_date, turno, uf, zona, secao, published_at DESC, result_id DESC"""


def turnout_by_state(latest: DataFrame) -> DataFrame:
    counted = F.col("comparecimento").isNotNull()
    agg = latest.groupBy("uf", "turno").agg(
        F.count("*").alias("sections"),
        F.count_if(counted).alias("counted"),
        F.sum(F.when(counted, F.col("aptos"))).cast("bigint").alias("aptos"),
        F.sum("comparecimento").cast("bigint").alias("comparecimento"),
    )
    turnout = F.when((F.col("counted") > 0) & (F.col("aptos") != 0), F.col("comparecimento") / F.col("aptos"))
    return agg.withColumn("turnout", turnout)


def turnout_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnout_by_state(section_results_latest_table(spark, tables_dir))


TURNOUT_BY_STATE_SQL = "WITH " + _LATEST_CTE + """
SELECT uf, turno, count(*) AS sections, count(comparecimento) AS counted,
  CAST(sum(aptos) FILTER (WHERE comparecimento IS NOT NULL) AS BIGINT) AS aptos,
  CAST(sum(comparecimento) AS BIGINT) AS comparecimento,
  CASE WHEN count(comparecimento) > 0 AND sum(aptos) FILTER (WHERE comparecimento IS NOT NULL) <> 0
       THEN sum(comparecimento) / sum(aptos) FILTER (WHERE comparecimento IS NOT NULL) END AS turnout
FROM results_latest GROUP BY uf, turno"""


def reconcile_counts(found: DataFrame, latest: DataFrame) -> DataFrame:
    """Share of officially counted votes the logs did not capture, per state
    and round; both sides are already one row per (state, round)."""
    official = latest.groupBy("uf", "turno").agg(F.sum("comparecimento").cast("bigint").alias("official_votes"))
    f = found.select("uf", "turno", F.col("votes").alias("found_votes"))
    joined = f.join(official, (f.uf == official.uf) & (f.turno == official.turno), "full")
    miss = F.when(
        F.col("official_votes") != 0,
        (F.col("official_votes") - F.col("found_votes")) / F.col("official_votes"),
    )
    return joined.select(
        F.coalesce(f.uf, official.uf).alias("uf"),
        F.coalesce(f.turno, official.turno).alias("turno"),
        "found_votes",
        "official_votes",
        miss.alias("miss_rate"),
    )


def reconcile_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = vote_reports.cast_votes_by_state(vote_events_of(read_log_lines(spark, tables_dir)))
    return reconcile_counts(found, section_results_latest_table(spark, tables_dir))


RECONCILE_COUNTS_SQL = "WITH " + VOTE_EVENTS_CTE + "," + _LATEST_CTE + f""",
found AS (SELECT uf, turno, count(*) AS found_votes FROM vote_events
          WHERE operation = '{profile.CAST}' GROUP BY ALL),
official AS (SELECT uf, turno, CAST(sum(comparecimento) AS BIGINT) AS official_votes
             FROM results_latest GROUP BY ALL)
SELECT coalesce(f.uf, o.uf) AS uf, coalesce(f.turno, o.turno) AS turno, found_votes, official_votes,
  CASE WHEN official_votes <> 0 THEN (official_votes - found_votes) / official_votes END AS miss_rate
FROM found f FULL OUTER JOIN official o ON f.uf = o.uf AND f.turno = o.turno"""


def reconcile_sections(votes: DataFrame, latest: DataFrame) -> DataFrame:
    known = F.col("turno").isNotNull() & F.col("uf").isNotNull() & F.col("zona").isNotNull() & F.col("secao").isNotNull()
    found = (
        votes.where(fx.is_cast(F.col("operation")) & known)
        .groupBy(*SECTION)
        .agg(F.count("*").alias("found_votes"))
    )
    official = latest.select(*SECTION, F.col("comparecimento").cast("bigint").alias("official_votes"))
    return found.join(official, list(SECTION)).select(
        *SECTION, "found_votes", "official_votes",
        (F.col("official_votes") - F.col("found_votes")).alias("difference"),
    )


def reconcile_sections_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    votes = vote_events_of(read_log_lines(spark, tables_dir))
    return reconcile_sections(votes, section_results_latest_table(spark, tables_dir))


def missed_votes_breakdown(votes: DataFrame, log_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Why official counts and the votes found in the logs differ, per state and
    round.

    Found votes that can't count for a section are ``copied`` (the machine was
    delivered again after round 2), ``unplaced`` (round, zone or section unknown)
    or ``uncounted`` (the section has no official count). The rest of the gap is
    official votes of sections without a log (``no_log``), and votes that the
    logs of the other sections lack (``too_few``) or have beyond the official
    count (``too_many``).
    """
    casts = votes.where(fx.is_cast(F.col("operation"))).groupBy(*SECTION, "log_file_name").agg(F.count("*").alias("n"))
    found = with_copy_flag(casts, log_lines).select(
        *SECTION, F.lit(None).cast("bigint").alias("official"),
        F.when(F.col("is_copy"), F.col("n")).otherwise(0).alias("copied"),
        F.when(F.col("is_copy"), 0).otherwise(F.col("n")).alias("own"),
    )
    counted = latest.where(F.col("comparecimento").isNotNull()).select(
        *SECTION, F.col("comparecimento").cast("bigint").alias("official"), F.lit(0).alias("copied"), F.lit(0).alias("own")
    )
    sections = found.unionByName(counted).groupBy(*SECTION).agg(*[F.sum(c).alias(c) for c in ("official", "copied", "own")])
    is_placed = F.col("turno").isNotNull() & F.col("zona").isNotNull() & (F.coalesce("secao", F.lit("")) != "")
    official, own = F.col("official"), F.col("own")
    matched = is_placed & official.isNotNull() & (own > 0)

    def total(of: Column, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(of if where is None else F.when(where, of)), F.lit(0)).cast("bigint")

    return sections.groupBy("uf", "turno").agg(
        total(official).alias("official_votes"),
        total(F.col("copied") + own).alias("found_votes"),
        total(official, ~matched).alias("no_log"),
        total(official - own, matched & (official > own)).alias("too_few"),
        total(own - official, matched & (own > official)).alias("too_many"),
        total(F.col("copied")).alias("copied"),
        total(own, ~is_placed).alias("unplaced"),
        total(own, is_placed & official.isNull()).alias("uncounted"),
    )


def missed_votes_breakdown_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    log_lines = read_log_lines(spark, tables_dir)
    return missed_votes_breakdown(vote_events_of(log_lines), log_lines, section_results_latest_table(spark, tables_dir))


MISSED_VOTES_BREAKDOWN_SQL = "WITH " + VOTE_EVENTS_CTE + "," + _LATEST_CTE + f""",
official AS (SELECT * FROM results_latest WHERE comparecimento IS NOT NULL),
again AS (SELECT DISTINCT uf, regexp_extract(log_file_name, '([^/]*)$', 1) AS machine FROM raw_events WHERE turno = '2'),
found AS (
  SELECT v.turno, v.uf, v.zona, v.secao,
    CASE WHEN starts_with(log_file_name, '1_') AND a.machine IS NOT NULL THEN 'copied'
         WHEN v.turno IS NULL OR v.zona IS NULL OR v.secao IS NULL OR v.secao = '' THEN 'unplaced'
         WHEN o.result_id IS NULL THEN 'uncounted' ELSE 'counts' END AS cause
  FROM vote_events v
  LEFT JOIN again a ON a.uf = v.uf AND a.machine = regexp_extract(log_file_name, '([^/]*)$', 1)
  LEFT JOIN official o ON o.turno = v.turno AND o.uf = v.uf AND o.zona = v.zona AND o.secao = v.secao
  WHERE operation = '{profile.CAST}'),
per_section AS (SELECT turno, uf, zona, secao, count(*) AS n FROM found WHERE cause = 'counts' GROUP BY ALL),
parts AS (
  SELECT uf, turno, 0 AS official, 1 AS found, cause, 1 AS n FROM found
  UNION ALL
  SELECT o.uf, o.turno, comparecimento, 0,
    CASE WHEN n IS NULL THEN 'no_log' WHEN comparecimento > n THEN 'too_few' ELSE 'too_many' END,
    abs(comparecimento - coalesce(n, 0))
  FROM official o LEFT JOIN per_section s ON o.turno = s.turno AND o.uf = s.uf AND o.zona = s.zona AND o.secao = s.secao)
SELECT uf, turno, CAST(sum(official) AS BIGINT) AS official_votes, CAST(sum(found) AS BIGINT) AS found_votes,
  """ + ", ".join(
    f"CAST(coalesce(sum(n) FILTER (WHERE cause = '{cause}'), 0) AS BIGINT) AS {cause}"
    for cause in ("no_log", "too_few", "too_many", "copied", "unplaced", "uncounted")
) + "\nFROM parts GROUP BY uf, turno"


def section_log_coverage(stats: DataFrame, latest: DataFrame) -> DataFrame:
    logs = stats.select(
        F.col("NR_TURNO").cast("string").alias("turno"),
        F.col("SG_UF").alias("uf"),
        F.col("NR_ZONA").alias("zona"),
        F.col("NR_SECAO").alias("secao"),
    ).distinct().withColumn("_l", F.lit(True))
    res = latest.select(*SECTION).distinct().withColumn("_r", F.lit(True))
    cond = [logs[c] == res[c] for c in SECTION]
    joined = logs.join(res, cond, "full")
    status = F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_r"), "results_only").otherwise("logs_only")
    return joined.select(*[F.coalesce(logs[c], res[c]).alias(c) for c in SECTION], status.alias("status"))


def section_log_coverage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = vote_statistics_of(read_log_lines(spark, tables_dir))
    return section_log_coverage(stats, section_results_latest_table(spark, tables_dir))


RECONCILE_SECTIONS_SQL = "WITH " + VOTE_EVENTS_CTE + "," + _LATEST_CTE + f""",
found AS (SELECT turno, uf, zona, secao, count(*) AS found_votes FROM vote_events
          WHERE operation = '{profile.CAST}' AND turno IS NOT NULL AND uf IS NOT NULL
            AND zona IS NOT NULL AND secao IS NOT NULL GROUP BY ALL)
SELECT f.turno, f.uf, f.zona, f.secao, found_votes, CAST(comparecimento AS BIGINT) AS official_votes,
  CAST(comparecimento AS BIGINT) - found_votes AS difference
FROM found f JOIN results_latest r ON f.turno = r.turno AND f.uf = r.uf AND f.zona = r.zona AND f.secao = r.secao"""

SECTION_LOG_COVERAGE_SQL = "WITH " + VOTE_STATISTICS_CTE + "," + _LATEST_CTE + """,
logs AS (SELECT DISTINCT CAST(NR_TURNO AS VARCHAR) AS turno, SG_UF AS uf, NR_ZONA AS zona, NR_SECAO AS secao
         FROM vote_statistics),
res AS (SELECT DISTINCT turno, uf, zona, secao FROM results_latest)
SELECT coalesce(l.turno, r.turno) AS turno, coalesce(l.uf, r.uf) AS uf, coalesce(l.zona, r.zona) AS zona,
  coalesce(l.secao, r.secao) AS secao,
  CASE WHEN l.uf IS NOT NULL AND r.uf IS NOT NULL THEN 'both' WHEN r.uf IS NOT NULL THEN 'results_only'
       ELSE 'logs_only' END AS status
FROM logs l FULL OUTER JOIN res r
  ON l.turno = r.turno AND l.uf = r.uf AND l.zona = r.zona AND l.secao = r.secao"""
