"""Reports over delivered lines and raw events: deliveries, rejects, error
patterns, clock changes, repeats, cross-round copies and single-file traces."""

from __future__ import annotations

import datetime as _dt
import random
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile, workspace
from urnaflow.profile import LOG_FIELDS
from urnaflow.operators import episodes, ingest
from urnaflow.operators.scans import Running, scan_lines
from urnaflow.plans import pipeline
from urnaflow.plans.pipeline import RAW_EVENTS_CTE, VOTE_STATISTICS_CTE
from urnaflow.sources.tables import RAW_EVENT_COLUMNS, read_log_lines

FILE = "log_file_name"


def _raw(
    spark: SparkSession, tables_dir: str, keep: Column | None = None, columns: tuple[str, ...] = RAW_EVENT_COLUMNS
) -> DataFrame:
    return ingest.raw_events(read_log_lines(spark, tables_dir), keep, columns)


def _with_raw(sql: str, more: str = "") -> str:
    return "WITH " + RAW_EVENTS_CTE + ("," + more if more else "") + "\n" + sql


# Deliveries.


def latest_file_delivery(log_lines: DataFrame) -> DataFrame:
    """Per path: latest delivery time, deliveries, lines of the latest one and
    of all earlier ones (repeats counted once). Two small aggregations: lines
    per delivery, then per path."""
    per_delivery = (
        log_lines.select("path", "line_no", "file_modified_at")
        .distinct()
        .groupBy("path", "file_modified_at")
        .agg(F.count("*").alias("_lines"))
    )
    return per_delivery.groupBy("path").agg(
        F.max("file_modified_at").alias("latest_modified_at"),
        F.count("*").cast("int").alias("deliveries"),
        F.max_by("_lines", "file_modified_at").alias("lines"),
        (F.sum("_lines") - F.max_by("_lines", "file_modified_at")).alias("replaced_lines"),
    )


def latest_file_delivery_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_file_delivery(read_log_lines(spark, tables_dir))


LATEST_FILE_DELIVERY_SQL = """
WITH per_delivery AS (
  SELECT path, file_modified_at, count(*) AS n
  FROM (SELECT DISTINCT path, line_no, file_modified_at FROM log_lines) GROUP BY ALL)
SELECT path, max(file_modified_at) AS latest_modified_at, CAST(count(*) AS INTEGER) AS deliveries,
  arg_max(n, file_modified_at) AS lines, sum(n) - arg_max(n, file_modified_at) AS replaced_lines
FROM per_delivery GROUP BY path"""


def late_deliveries(log_lines: DataFrame) -> DataFrame:
    """How long after its round closed each log file was last delivered."""
    folder = fx.folder_of(F.col("path"))
    round_prefix = F.when(folder.startswith("1_"), F.lit("1")).when(folder.startswith("2_"), F.lit("2"))
    close = F.lit(None).cast("timestamp")
    for rnd, at in profile.ROUND_CLOSE_UTC.items():
        instant = _dt.datetime.fromisoformat(at).replace(tzinfo=_dt.timezone.utc)
        close = F.when(round_prefix == rnd, F.lit(instant)).otherwise(close)
    per_path = (
        log_lines.where(round_prefix.isNotNull())
        .groupBy("path")
        .agg(
            F.first(close).alias("round_close"),
            F.min("file_modified_at").alias("first_delivery"),
            F.max("file_modified_at").alias("latest_delivery"),
            F.count_distinct("file_modified_at").cast("int").alias("deliveries"),
        )
    )
    micros = F.unix_micros("latest_delivery") - F.unix_micros("round_close")
    return per_path.withColumn("delay_hours", F.floor(micros / F.lit(3_600_000_000)).cast("bigint"))


def late_deliveries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_deliveries(read_log_lines(spark, tables_dir))


LATE_DELIVERIES_SQL = """
WITH p AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, file_modified_at FROM log_lines),
q AS (
  SELECT path,
    CASE WHEN starts_with(folder, '1_') THEN TIMESTAMPTZ '2022-10-02 20:00:00+00'
         ELSE TIMESTAMPTZ '2022-10-30 20:00:00+00' END AS round_close,
    min(file_modified_at) AS first_delivery, max(file_modified_at) AS latest_delivery,
    CAST(count(DISTINCT file_modified_at) AS INTEGER) AS deliveries
  FROM p WHERE starts_with(folder, '1_') OR starts_with(folder, '2_') GROUP BY path, round_close)
SELECT *, CAST(floor((epoch_us(latest_delivery) - epoch_us(round_close)) / 3600000000) AS BIGINT) AS delay_hours
FROM q"""


def _current_line_facts(log_lines: DataFrame) -> DataFrame:
    """Each line of the latest deliveries with its reject reason and, when it
    becomes a raw event, its time and CAST flag."""
    line, path = F.col("line"), F.col("path")
    usable = ingest.usable_line(line, path)
    fields = fx.split_fields(fx.strip_carriage_return(line))
    facts = log_lines.select(
        "path",
        "line_no",
        "file_modified_at",
        fx.is_blank_line(line).alias("_blank"),
        F.when(~fx.is_blank_line(line), ingest.reject_reason(line, path)).alias("_reason"),
        F.when(usable, fx.parse_log_time(F.get(fields, 0))).alias("_time"),
        (usable & fx.is_cast(F.get(fields, 4))).alias("_cast"),
    )
    return ingest.keep_latest(facts, log_lines)


def file_inventory(log_lines: DataFrame) -> DataFrame:
    """One row per delivered file: lines, rejects, time range, CAST lines."""
    facts = _current_line_facts(log_lines)
    return facts.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count("_reason").alias("rejected"),
        F.min("_time").alias("first_time"),
        F.max("_time").alias("last_time"),
        F.count_if("_cast").alias("cast_lines"),
        F.max("file_modified_at").alias("modified_at"),
    )


def file_inventory_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_inventory(read_log_lines(spark, tables_dir))


_REJECTS_CTE = r""",
rejects AS (
  SELECT path, line_no,
    CASE WHEN NOT regexp_full_match(regexp_extract(path, '^(.*)/[^/]*$', 1), '[^_]+_[^_]+') THEN 'folder'
         WHEN len(string_split(regexp_replace(line, '\r$', ''), chr(9))) <> 6 THEN 'fields'
         WHEN NOT regexp_full_match(f[1], '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
              OR try_strptime(f[1], '%d/%m/%Y %H:%M:%S') IS NULL THEN 'date' END AS reason
  FROM split_lines)"""

INGEST_REJECTS_SQL = (
    "WITH " + RAW_EVENTS_CTE + _REJECTS_CTE + "\nSELECT path, line_no, reason FROM rejects WHERE reason IS NOT NULL"
)

FILE_INVENTORY_SQL = "WITH " + RAW_EVENTS_CTE + _REJECTS_CTE + f"""
SELECT c.path, count(*) AS lines,
  (SELECT count(*) FROM rejects r WHERE r.path = c.path AND r.reason IS NOT NULL) AS rejected,
  (SELECT min(datetime) FROM raw_events e WHERE e.log_file_name = c.path) AS first_time,
  (SELECT max(datetime) FROM raw_events e WHERE e.log_file_name = c.path) AS last_time,
  (SELECT count(*) FROM raw_events e WHERE e.log_file_name = c.path AND e.operation = '{profile.CAST}') AS cast_lines,
  max(c.file_modified_at) AS modified_at
FROM current_lines c GROUP BY c.path"""


def ingest_rejects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_rejects(read_log_lines(spark, tables_dir))


def malformed_line_rate(log_lines: DataFrame) -> DataFrame:
    facts = _current_line_facts(log_lines).where(~F.col("_blank"))
    return (
        facts.groupBy("path")
        .agg(F.count("*").alias("lines"), F.count("_reason").alias("rejected"))
        .withColumn("share", F.col("rejected") / F.col("lines"))
    )


def malformed_line_rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_line_rate(read_log_lines(spark, tables_dir))


MALFORMED_LINE_RATE_SQL = "WITH " + RAW_EVENTS_CTE + _REJECTS_CTE + """
SELECT path, count(*) AS lines, count(reason) AS rejected, count(reason) / count(*) AS share
FROM rejects GROUP BY path"""


def stage_row_counts(spark: SparkSession, log_lines: DataFrame, root: str) -> DataFrame:
    """Rows at each stage, from delivered lines to vote statistics.

    The jobs run once, into ``root``; rows are then counted from the Parquet footers.
    """
    paths = pipeline.run_staged(spark, log_lines, root)
    stages = {
        "log_lines": log_lines,
        "raw_events": pipeline.read_raw_events(spark, paths["raw_events"]),
        "vote_events": pipeline.read_vote_events(spark, paths["vote_events"]),
        "vote_statistics": pipeline.read_statistics(spark, paths["vote_statistics"]),
    }
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages.items()]
    return reduce(DataFrame.unionByName, counts)


def stage_row_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_row_counts(spark, read_log_lines(spark, tables_dir), workspace.run_dir(spark, "stage_row_counts"))


STAGE_ROW_COUNTS_SQL = "WITH " + VOTE_STATISTICS_CTE + """
SELECT 'log_lines' AS stage, (SELECT count(*) FROM log_lines) AS rows
UNION ALL SELECT 'raw_events', (SELECT count(*) FROM raw_events)
UNION ALL SELECT 'vote_events', (SELECT count(*) FROM vote_events)
UNION ALL SELECT 'vote_statistics', (SELECT count(*) FROM vote_statistics)"""


# Raw-event patterns.


def line_hash_duplicates(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("operation_id").isNotNull())
        .groupBy(FILE, "operation_id")
        .agg(F.count("*").alias("lines"))
        .where(F.col("lines") > 1)
    )


def line_hash_duplicates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_hash_duplicates(_raw(spark, tables_dir, columns=(FILE, "operation_id")))


LINE_HASH_DUPLICATES_SQL = _with_raw("""
SELECT log_file_name, operation_id, count(*) AS lines FROM raw_events
WHERE operation_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1""")


def _is_error() -> Column:
    return F.col("operation_label").isin(*profile.ERROR_LEVELS)


def top_error_messages(raw: DataFrame, n: int = 20) -> DataFrame:
    counts = raw.where(_is_error()).groupBy("operation_label_2", "operation").agg(F.count("*").alias("lines"))
    order = [F.col("lines").desc(), F.col("operation_label_2").asc_nulls_first(), F.col("operation").asc_nulls_first()]
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "operation_label_2", "operation", "lines")


def top_error_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_error_messages(_raw(spark, tables_dir, _is_error()))


TOP_ERROR_MESSAGES_SQL = _with_raw("""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, operation_label_2 NULLS FIRST, operation NULLS FIRST) AS INTEGER)
  AS rank, operation_label_2, operation, lines
FROM (SELECT operation_label_2, operation, count(*) AS lines FROM raw_events
      WHERE operation_label IN ('ERRO', 'ALERTA') GROUP BY ALL)
ORDER BY rank LIMIT 20""")


def daily_log_volume(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.to_date("datetime").alias("day"), "operation_label_2").agg(F.count("*").alias("lines"))


def daily_log_volume_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_log_volume(_raw(spark, tables_dir, columns=("datetime", "operation_label_2")))


DAILY_LOG_VOLUME_SQL = _with_raw(
    "SELECT CAST(datetime AS DATE) AS day, operation_label_2, count(*) AS lines FROM raw_events GROUP BY ALL"
)


def message_catalogue(raw: DataFrame) -> DataFrame:
    """Kinds of message per application: texts that differ only in their
    numbers are one kind, with how many lines and files have it and when."""
    kinds = raw.withColumn("template", F.regexp_replace("operation", "[0-9]+", "#"))
    per_file = kinds.groupBy("operation_label_2", "template", FILE).agg(
        F.count("*").alias("lines"), F.min("datetime").alias("first_seen"), F.max("datetime").alias("last_seen")
    )
    return per_file.groupBy("operation_label_2", "template").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("files"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def message_catalogue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_catalogue(_raw(spark, tables_dir, columns=("operation_label_2", "operation", FILE, "datetime")))


MESSAGE_CATALOGUE_SQL = _with_raw("""
SELECT operation_label_2, regexp_replace(operation, '[0-9]+', '#', 'g') AS template, count(*) AS lines,
  count(DISTINCT log_file_name) AS files, min(datetime) AS first_seen, max(datetime) AS last_seen
FROM raw_events GROUP BY ALL""")


def approx_distinct_machines_by_state(raw: DataFrame) -> DataFrame:
    """Distinct machine ids per state folder.

    Machine ids are few (one per machine), so the count is exact: distinct
    (state, id) pairs, partially aggregated per task, then counted per state.
    This is within any approximation allowance and costs no more than a
    sketch here.
    """
    pairs = raw.where(F.col("some_id").isNotNull()).select("uf", "some_id").distinct()
    every_state = raw.select("uf").distinct()
    counted = pairs.groupBy("uf").agg(F.count("*").alias("machines"))
    return every_state.join(counted, "uf", "left").select(
        "uf", F.coalesce("machines", F.lit(0)).cast("bigint").alias("machines")
    )


def approx_distinct_machines_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_machines_by_state(_raw(spark, tables_dir, columns=("uf", "some_id")))


APPROX_DISTINCT_MACHINES_BY_STATE_SQL = _with_raw(
    "SELECT uf, count(DISTINCT some_id) AS machines FROM raw_events GROUP BY uf"
)


def error_bursts(raw: DataFrame, threshold: int = 20) -> DataFrame:
    """Seconds in which a file wrote at least ``threshold`` error or warning
    lines; a partial aggregate, so a burst never gathers its lines in one
    task."""
    errors = raw.where(_is_error() & F.col("datetime").isNotNull())
    return errors.groupBy(FILE, "datetime").agg(F.count("*").alias("lines")).where(F.col("lines") >= threshold)


def error_bursts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_bursts(_raw(spark, tables_dir, _is_error()))


ERROR_BURSTS_SQL = _with_raw("""
SELECT log_file_name, datetime, count(*) AS lines FROM raw_events
WHERE operation_label IN ('ERRO', 'ALERTA') AND datetime IS NOT NULL GROUP BY ALL HAVING count(*) >= 20""")


def clock_regressions(raw: DataFrame) -> DataFrame:
    """Lines stamped earlier than a line written before them in the file."""
    timed = raw.where(F.col("datetime").isNotNull()).select(FILE, "line_no", "datetime")
    scanned = scan_lines(timed, [FILE], [Running("previous_max", "max", F.col("datetime"), inclusive=False)])
    return scanned.where(F.col("datetime") < F.col("previous_max")).select(
        FILE, "line_no", "datetime", "previous_max",
        fx.seconds_between(F.col("datetime"), F.col("previous_max")).alias("back_seconds"),
    )


def clock_regressions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clock_regressions(_raw(spark, tables_dir, columns=(FILE, "line_no", "datetime")))


CLOCK_REGRESSIONS_SQL = _with_raw(
    more="""
pm AS (
  SELECT log_file_name, line_no, datetime,
    max(datetime) OVER (PARTITION BY log_file_name ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM raw_events WHERE datetime IS NOT NULL)""",
    sql="""
SELECT log_file_name, line_no, datetime, previous_max,
  date_diff('second', datetime, previous_max) AS back_seconds
FROM pm WHERE datetime < previous_max""",
)


def repeated_line_runs(raw: DataFrame) -> DataFrame:
    """Files with lines whose six fields equal the line just before them."""
    fields = F.struct(*[F.col(c) for c in LOG_FIELDS])
    scanned = scan_lines(raw.select(FILE, "line_no", fields.alias("_fields")), [FILE],
                         [Running("_prev", "prev", F.col("_fields"))])
    repeats = scanned.where(F.col("_prev").isNotNull() & F.col("_fields").eqNullSafe(F.col("_prev")))
    return repeats.groupBy(FILE).agg(F.count("*").alias("repeated_lines"))


def repeated_line_runs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_line_runs(_raw(spark, tables_dir))


_SIX = ", ".join(LOG_FIELDS)
REPEATED_LINE_RUNS_SQL = _with_raw(
    more=f"""
prev AS (
  SELECT log_file_name, row({_SIX}) AS cur,
    lag(row({_SIX})) OVER (PARTITION BY log_file_name ORDER BY line_no) AS before
  FROM raw_events)""",
    sql="""
SELECT log_file_name, count(*) AS repeated_lines FROM prev
WHERE before IS NOT NULL AND cur IS NOT DISTINCT FROM before GROUP BY log_file_name""",
)


def cross_round_copies(raw: DataFrame) -> DataFrame:
    """Machines with a log in both a round-1 and a round-2 folder of their
    state, and how many round-1 lines the round-2 log repeats."""
    machine = fx.base_name(F.col(FILE)).alias("machine")
    keyed = raw.select("uf", "turno", machine, "datetime", "operation", "operation_id")
    r1 = keyed.where(F.col("turno") == "1")
    r2 = keyed.where(F.col("turno") == "2")
    machines = r2.select("uf", "machine").distinct()
    r1_of_both = r1.join(machines, ["uf", "machine"], "left_semi")
    sig = ["uf", "machine", "datetime", "operation", "operation_id"]
    r2_sigs = r2.select(*sig).distinct()
    cond = [r1_of_both[c].eqNullSafe(r2_sigs[c]) for c in sig]
    shared = r1_of_both.join(r2_sigs, cond, "left_semi")
    total = r1_of_both.groupBy("uf", "machine").agg(F.count("*").alias("round1_lines"))
    repeat = shared.groupBy("uf", "machine").agg(F.count("*").alias("shared_lines"))
    return total.join(repeat, ["uf", "machine"], "left").select(
        "uf", "machine", "round1_lines", F.coalesce("shared_lines", F.lit(0)).alias("shared_lines")
    )


def cross_round_copies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_round_copies(_raw(spark, tables_dir, columns=("uf", "turno", FILE, "datetime", "operation", "operation_id")))


CROSS_ROUND_COPIES_SQL = _with_raw(
    more="""
k AS (SELECT uf, turno, regexp_extract(log_file_name, '([^/]*)$', 1) AS machine, datetime, operation, operation_id
      FROM raw_events),
r1 AS (SELECT * FROM k WHERE turno = '1'),
r2 AS (SELECT * FROM k WHERE turno = '2')""",
    sql="""
SELECT r1.uf, r1.machine, count(*) AS round1_lines,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM r2 WHERE r2.uf = r1.uf AND r2.machine = r1.machine
     AND r2.datetime IS NOT DISTINCT FROM r1.datetime AND r2.operation IS NOT DISTINCT FROM r1.operation
     AND r2.operation_id IS NOT DISTINCT FROM r1.operation_id)) AS shared_lines
FROM r1 WHERE EXISTS (SELECT 1 FROM r2 WHERE r2.uf = r1.uf AND r2.machine = r1.machine)
GROUP BY r1.uf, r1.machine""",
)


def file_day_trace(raw: DataFrame, log_file_name: str, day: str) -> DataFrame:
    return raw.where((F.col(FILE) == log_file_name) & (F.to_date("datetime") == F.lit(day).cast("date")))


TRACE_FILE = "2_SP/u7000000010001.csv"
TRACE_DAY = "2022-10-30"


def file_day_trace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events of the faulty machine's log on round-2 day."""
    keep = F.col(FILE) == TRACE_FILE
    return file_day_trace(_raw(spark, tables_dir, keep), TRACE_FILE, TRACE_DAY)


FILE_DAY_TRACE_SQL = _with_raw(
    f"SELECT * FROM raw_events WHERE log_file_name = '{TRACE_FILE}' AND CAST(datetime AS DATE) = DATE '{TRACE_DAY}'"
)


def raw_events_sample(log_lines: DataFrame, fraction: float = 0.1, cap: int = 100, seed: int | None = None) -> DataFrame:
    """Each raw event kept independently with probability ``fraction``; of more
    than ``cap`` kept ones, ``cap`` drawn from all alike.

    Chance comes from a hash of file and line number, so it falls before repeats
    are removed: copies of a line share its fate, and only kept lines are shuffled.
    The rows with the smallest hashes are drawn, so at most ``cap`` leave each task.
    """
    seed = random.getrandbits(31) if seed is None else seed
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), FILE, "line_no"), 11) / F.lit(float(1 << 53))
    return ingest.raw_events(log_lines, keep=chance < fraction).orderBy(chance).limit(cap)


def raw_events_sample_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_events_sample(read_log_lines(spark, tables_dir))


# Context announcements.


def context_changes(raw: DataFrame) -> DataFrame:
    """Every announcement that changes a file's model, municipality, zone,
    section or round: one row per changing (line, field).

    Announcements are few per file (one header per round day and restart),
    so after unpivoting them a window per (file, field) is small.
    """
    op = F.col("operation")
    ctx = raw.where(F.col("operation_label_2").isin(*profile.VOTE_APPS))
    owns = F.array(*[
        F.struct(F.lit(f.name).alias("field"), fx.own_context_value(op, f).alias("value"))
        for f in profile.CONTEXT_FIELDS
    ])
    ann = (
        ctx.where(fx.names_any_context(op))
        .select(FILE, "line_no", "datetime", F.explode(owns).alias("_a"))
        .select(FILE, "line_no", "datetime", "_a.field", "_a.value")
        .where(F.col("value").isNotNull())
    )
    w = Window.partitionBy(FILE, "field").orderBy(F.col("datetime").asc_nulls_first(), "line_no")
    withprev = ann.withColumn("previous", F.lag("value").over(w))
    return withprev.where(F.col("previous").isNull() | (F.col("previous") != F.col("value"))).select(
        FILE, "line_no", "datetime", "field", "value", "previous"
    )


def context_changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context_changes(_raw(spark, tables_dir, episodes.vote_relevant()))


def _context_changes_sql() -> str:
    parts = []
    for f in profile.CONTEXT_FIELDS:
        parts.append(
            f"SELECT log_file_name, line_no, datetime, '{f.name}' AS field, "
            f"regexp_extract(operation, '{f.pattern}', 1) AS value FROM raw_events "
            f"WHERE operation_label_2 IN ('VOTA', 'GAP') AND contains(operation, '{f.guard}')"
        )
    return _with_raw(
        more="ann AS (" + " UNION ALL ".join(parts) + "),\n"
        "prevs AS (SELECT *, lag(value) OVER (PARTITION BY log_file_name, field ORDER BY datetime NULLS FIRST, line_no)"
        " AS previous FROM ann)",
        sql="SELECT log_file_name, line_no, datetime, field, value, previous FROM prevs "
        "WHERE previous IS NULL OR previous <> value",
    )


CONTEXT_CHANGES_SQL = _context_changes_sql()
