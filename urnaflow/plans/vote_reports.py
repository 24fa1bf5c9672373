"""Reports over vote events: counts per state, round trace, opener
numbering, context coverage, hourly flow, abandoned attempts and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile
from urnaflow.functions.parsing import epoch_ntz
from urnaflow.operators import episodes, metrics
from urnaflow.operators.sizing import deal, tasks_for
from urnaflow.plans.pipeline import VOTE_EVENTS_CTE, vote_events_of
from urnaflow.sources.tables import read_log_lines

FILE = "log_file_name"
SECTION_COLS = ("turno", "uf", "zona", "secao")


def _votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_events_of(read_log_lines(spark, tables_dir))


def _with(sql: str, more: str = "") -> str:
    return "WITH " + VOTE_EVENTS_CTE + ("," + more if more else "") + "\n" + sql


def cast_votes_by_state(votes: DataFrame) -> DataFrame:
    """Recorded votes (CAST lines) per state and round, as they are."""
    casts = votes.where(fx.is_cast(F.col("operation")))
    return casts.groupBy("uf", "turno").agg(F.count("*").alias("votes"))


def cast_votes_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_votes_by_state(_votes(spark, tables_dir))


CAST_VOTES_BY_STATE_SQL = _with(
    f"SELECT uf, turno, count(*) AS votes FROM vote_events WHERE operation = '{profile.CAST}' GROUP BY ALL"
)


def events_missing_round(votes: DataFrame) -> DataFrame:
    return votes.where(F.col("turno").isNull())


def events_missing_round_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_missing_round(_votes(spark, tables_dir))


EVENTS_MISSING_ROUND_SQL = _with("SELECT * FROM vote_events WHERE turno IS NULL")


def ordered_trace(votes: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` vote lines lacking a round, in file and time order.

    ``orderBy().limit()`` plans as a top-n per task and a merge of at most
    ``n`` rows per task; the positions are numbered over those ``n`` rows.
    """
    order = [F.col(FILE).asc(), F.col("datetime").asc_nulls_first(), F.col("line_no").asc()]
    top = events_missing_round(votes).orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ordered_trace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_trace(_votes(spark, tables_dir))


ORDERED_TRACE_SQL = _with("""
SELECT *, CAST(row_number() OVER (ORDER BY log_file_name, datetime NULLS FIRST, line_no) AS INTEGER) AS position
FROM vote_events WHERE turno IS NULL
ORDER BY log_file_name, datetime NULLS FIRST, line_no LIMIT 500""")


def vote_events_by_opener(votes: DataFrame, tasks: int | None = None) -> DataFrame:
    return episodes.number_by_opener(votes, tasks)


def vote_events_by_opener_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    log_lines = read_log_lines(spark, tables_dir)
    tasks = tasks_for(log_lines)
    return vote_events_by_opener(vote_events_of(log_lines, tasks=tasks), tasks)


VOTE_EVENTS_BY_OPENER_SQL = _with(f"""
SELECT log_file_name, line_no, CAST(nullif(sum(CASE WHEN operation = '{profile.WAIT}' THEN 1 ELSE 0 END)
  OVER (PARTITION BY turno, uf, zona, secao ORDER BY datetime NULLS FIRST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS voto_id
FROM vote_events""")


def incomplete_episodes(votes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Votes (round, state, file, number) without exactly one CAST line."""
    key = ("turno", "uf", FILE, "vote_local_id")
    return (
        deal(votes, tasks, *key)
        .groupBy(*key)
        .agg(F.count_if(fx.is_cast(F.col("operation"))).alias("cast_lines"), F.count("*").alias("lines"))
        .where(F.col("cast_lines") != 1)
    )


def incomplete_episodes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    log_lines = read_log_lines(spark, tables_dir)
    tasks = tasks_for(log_lines)
    return incomplete_episodes(vote_events_of(log_lines, tasks=tasks), tasks)


INCOMPLETE_EPISODES_SQL = _with(f"""
SELECT turno, uf, log_file_name, vote_local_id,
  count(*) FILTER (WHERE operation = '{profile.CAST}') AS cast_lines, count(*) AS lines
FROM vote_events GROUP BY ALL HAVING count(*) FILTER (WHERE operation = '{profile.CAST}') <> 1""")


def model_mix_by_state(votes: DataFrame) -> DataFrame:
    """Distinct machine logs per state and machine model.

    The distinct count is two aggregations: (state, model, file) pairs, then
    their count; only one row per pair crosses each shuffle.
    """
    pairs = votes.select("uf", "modelo_urna", FILE).distinct()
    return pairs.groupBy("uf", "modelo_urna").agg(F.count("*").alias("files"))


def model_mix_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_mix_by_state(_votes(spark, tables_dir))


MODEL_MIX_BY_STATE_SQL = _with(
    "SELECT uf, modelo_urna, count(DISTINCT log_file_name) AS files FROM vote_events GROUP BY ALL"
)


def context_coverage(votes: DataFrame) -> DataFrame:
    known = {
        f: F.bool_or(F.col(f).isNotNull() & (F.col(f) != "")).alias(f"has_{f}")
        for f in ("modelo_urna", "municipio", "zona", "secao", "turno")
    }
    return votes.groupBy(FILE).agg(F.count("*").alias("vote_lines"), *known.values())


def context_coverage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context_coverage(_votes(spark, tables_dir))


CONTEXT_COVERAGE_SQL = _with(
    "SELECT log_file_name, count(*) AS vote_lines, "
    + ", ".join(
        f"coalesce(bool_or({f} IS NOT NULL AND {f} <> ''), false) AS has_{f}"
        for f in ("modelo_urna", "municipio", "zona", "secao", "turno")
    )
    + " FROM vote_events GROUP BY log_file_name"
)


def contingency_sections(votes: DataFrame) -> DataFrame:
    """Sections whose vote lines come from more than one machine log."""
    per_file = votes.groupBy(*SECTION_COLS, FILE).agg(
        F.count_if(fx.is_cast(F.col("operation"))).alias("_casts")
    )
    return (
        per_file.groupBy(*SECTION_COLS)
        .agg(F.count("*").alias("files"), F.sum("_casts").cast("bigint").alias("cast_lines"))
        .where(F.col("files") > 1)
    )


def contingency_sections_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contingency_sections(_votes(spark, tables_dir))


CONTINGENCY_SECTIONS_SQL = _with(f"""
SELECT turno, uf, zona, secao, count(DISTINCT log_file_name) AS files,
  count(*) FILTER (WHERE operation = '{profile.CAST}') AS cast_lines
FROM vote_events GROUP BY ALL HAVING count(DISTINCT log_file_name) > 1""")


def votes_per_hour(votes: DataFrame) -> DataFrame:
    casts = votes.where(fx.is_cast(F.col("operation")) & F.col("datetime").isNotNull())
    return casts.groupBy(
        "uf", "turno", F.to_date("datetime").alias("day"), F.hour("datetime").alias("hour")
    ).agg(F.count("*").alias("votes"))


def votes_per_hour_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return votes_per_hour(_votes(spark, tables_dir))


_VOTES_PER_HOUR = f"""
SELECT uf, turno, CAST(datetime AS DATE) AS day, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS votes
FROM vote_events WHERE operation = '{profile.CAST}' AND datetime IS NOT NULL GROUP BY ALL"""
VOTES_PER_HOUR_SQL = _with(_VOTES_PER_HOUR)


def turnout_curve(votes: DataFrame) -> DataFrame:
    """Running total of recorded votes by hour; a day has at most 24 rows."""
    hourly = votes_per_hour(votes)
    w = Window.partitionBy("uf", "turno", "day").orderBy("hour")
    return hourly.withColumn("cumulative_votes", F.sum("votes").over(w).cast("bigint"))


def turnout_curve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnout_curve(_votes(spark, tables_dir))


TURNOUT_CURVE_SQL = _with(
    more=f"hourly AS ({_VOTES_PER_HOUR})",
    sql="""
SELECT *, CAST(sum(votes) OVER (PARTITION BY uf, turno, day ORDER BY hour) AS BIGINT) AS cumulative_votes
FROM hourly""",
)


def abandoned_attempts(votes: DataFrame) -> DataFrame:
    """Voter attempts (WAIT lines) and those never recorded, per file and round.

    In (time, line) order a WAIT is abandoned when another WAIT, or the end
    of the file, comes before the next CAST. Counting the CASTs before each
    line (a two-level scan) groups each WAIT with the CAST that would close
    it; only the last WAIT of a group that holds a CAST was recorded.
    """
    op = F.col("operation")
    lines = votes.where(fx.is_wait(op) | fx.is_cast(op)).select(
        FILE, "turno", "line_no", "operation",
        episodes.time_key(F.col("datetime")).alias("_tkey"),
    )
    counted = _casts_before(lines)
    wait_order = F.struct("_tkey", "line_no")
    groups = counted.groupBy(FILE, "_group").agg(
        F.count_if(fx.is_cast(op)).alias("_casts"),
        F.max(F.when(fx.is_wait(op), wait_order)).alias("_last_wait"),
    )
    waits = counted.where(fx.is_wait(op)).join(groups, [FILE, "_group"])
    recorded = (F.col("_casts") > 0) & (F.struct("_tkey", "line_no") == F.col("_last_wait"))
    return waits.groupBy(FILE, "turno").agg(
        F.count("*").alias("attempts"), F.count_if(~recorded).alias("abandoned")
    )


def _casts_before(lines: DataFrame) -> DataFrame:
    """Add ``_group``: CAST lines strictly before each line, in (time, line)
    order within its file, as a per-(file, second) two-level scan."""
    flagged = lines.withColumn("_cast", fx.is_cast(F.col("operation")).cast("int"))
    per_second = flagged.groupBy(FILE, "_tkey").agg(F.sum("_cast").alias("_sec"))
    before = Window.partitionBy(FILE).orderBy("_tkey").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_second.select(FILE, "_tkey", F.coalesce(F.sum("_sec").over(before), F.lit(0)).alias("_carry"))
    in_second = Window.partitionBy(FILE, "_tkey").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    within = flagged.withColumn("_in", F.coalesce(F.sum("_cast").over(in_second), F.lit(0)))
    return within.join(carry, [FILE, "_tkey"]).withColumn("_group", F.col("_carry") + F.col("_in"))


def abandoned_attempts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return abandoned_attempts(_votes(spark, tables_dir))


ABANDONED_ATTEMPTS_SQL = _with(
    more=f"""
wc AS (
  SELECT log_file_name, turno, operation,
    lead(operation) OVER (PARTITION BY log_file_name ORDER BY datetime NULLS FIRST, line_no) AS next_op
  FROM vote_events WHERE operation IN ('{profile.WAIT}', '{profile.CAST}'))""",
    sql=f"""
SELECT log_file_name, turno, count(*) AS attempts,
  count(*) FILTER (WHERE next_op IS NULL OR next_op = '{profile.WAIT}') AS abandoned
FROM wc WHERE operation = '{profile.WAIT}' GROUP BY ALL""",
)


def vote_event_gaps(votes: DataFrame) -> DataFrame:
    gapped = metrics.with_gaps(votes)
    return gapped.select(
        FILE, "line_no", "turno", "uf", "zona", "secao", "vote_local_id",
        "datetime", "operation", "phase", "gap_seconds",
    )


def vote_event_gaps_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_event_gaps(_votes(spark, tables_dir))


VOTE_EVENT_GAPS_SQL = _with(
    "SELECT log_file_name, line_no, turno, uf, zona, secao, vote_local_id, datetime, operation, "
    + "CASE "
    + " ".join(
        "WHEN operation IN (" + ", ".join(f"'{m}'" for m in msgs) + f") THEN '{name}'"
        for name, msgs in profile.PHASES
    )
    + " ELSE 'OTHER' END AS phase, "
    + "date_diff('second', lag(datetime) OVER (PARTITION BY turno, uf, zona, secao, vote_local_id "
    + "ORDER BY datetime NULLS FIRST, log_file_name, line_no), datetime) AS gap_seconds FROM vote_events"
)


LIVE_TURNOUT_SQL = _with(f"""
SELECT time_bucket(INTERVAL 15 MINUTE, datetime) AS window_start,
  time_bucket(INTERVAL 15 MINUTE, datetime) + INTERVAL 15 MINUTE AS window_end, uf, turno, count(*) AS votes
FROM vote_events WHERE operation = '{profile.CAST}' AND datetime IS NOT NULL GROUP BY ALL""")


def vote_sequences(votes: DataFrame) -> DataFrame:
    """Every order of messages that votes went through, with its frequency,
    whether it is a complete vote, and its mean duration."""
    lines = F.sort_array(F.collect_list(F.struct("datetime", "line_no", "operation")))
    seconds = fx.seconds_between(F.min("datetime"), F.max("datetime"))
    per_vote = votes.groupBy("turno", "uf", "zona", "secao", "vote_local_id", "log_file_name").agg(
        F.array_join(F.transform(lines, lambda x: x["operation"]), " > ").alias("sequence"),
        ((F.count_if(fx.is_cast(F.col("operation"))) == 1) & fx.is_cast(F.element_at(lines, -1)["operation"])).alias("complete"),
        seconds.alias("seconds"),
    )
    found = per_vote.groupBy("sequence", "complete").agg(F.count("*").alias("votes"), F.avg("seconds").alias("mean_seconds"))
    everything = F.sum("votes").over(Window.partitionBy())
    return found.select("sequence", "votes", (F.col("votes") / everything).alias("share"), "complete", "mean_seconds")


def vote_sequences_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of all votes; machines delivered after both rounds count once."""
    return vote_sequences(vote_events_of(read_log_lines(spark, tables_dir), drop_round1_copies=True))


def section_utilisation(votes: DataFrame) -> DataFrame:
    """Seconds of each hour that a section spent identifying voters and taking
    votes.

    A line that identifies a voter or records a vote makes the time since the
    previous line of its vote and file busy. These spans are cut at full hours;
    of those that start in one second only the longest counts, so an hour of a
    section never has more than 3,600 to merge, however many machines and lines
    it has.
    """
    second = episodes.time_key(F.col("datetime"))
    in_vote = Window.partitionBy(*SECTION_COLS, "vote_local_id", FILE).orderBy("datetime", "line_no")
    spans = votes.where(F.col("datetime").isNotNull()).select(
        *SECTION_COLS, fx.phase_of(F.col("operation")).alias("phase"),
        F.lag(second).over(in_vote).alias("from"), second.alias("to"),
    ).where(F.col("phase").isin("BIOMETRIA", "VOTO") & (F.col("from") < F.col("to")))
    hour_of = lambda at: F.floor(at / 3600)
    hours = spans.select("*", F.explode(F.sequence(hour_of(F.col("from")), hour_of(F.col("to") - 1))).alias("at"))
    start = F.greatest("from", F.col("at") * 3600)
    end = F.least("to", (F.col("at") + 1) * 3600)
    longest = hours.groupBy(*SECTION_COLS, "at", start.alias("start")).agg(F.max(end).alias("end"))
    earlier = Window.partitionBy(*SECTION_COLS, "at").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.max("end").over(earlier))
    merged = longest.withColumn("busy", F.greatest(F.col("end") - covered, F.lit(0)))
    busy = merged.groupBy(*SECTION_COLS, "at").agg(F.sum("busy").alias("busy_seconds"))
    hour = epoch_ntz() + F.make_dt_interval(hours=F.col("at").cast("int"))
    return busy.select(*SECTION_COLS, hour.alias("hour"), "busy_seconds", (F.col("busy_seconds") / 3600).alias("busy_share"))


def section_utilisation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_utilisation(_votes(spark, tables_dir))


# Lists every busy second, which is simple and slow.
SECTION_UTILISATION_SQL = _with(
    more=f"""
followed AS (
  SELECT *, lag(datetime) OVER (
    PARTITION BY turno, uf, zona, secao, vote_local_id, log_file_name ORDER BY datetime, line_no) AS previous
  FROM vote_events WHERE datetime IS NOT NULL),
seconds AS (
  SELECT DISTINCT turno, uf, zona, secao, unnest(range(previous, datetime, INTERVAL 1 SECOND)) AS second
  FROM followed WHERE previous < datetime AND operation NOT IN ('{profile.WAIT}', '{profile.TYPED}'))""",
    sql="""
SELECT turno, uf, zona, secao, date_trunc('hour', second) AS hour, count(*) AS busy_seconds, count(*) / 3600 AS busy_share
FROM seconds GROUP BY ALL""",
)
