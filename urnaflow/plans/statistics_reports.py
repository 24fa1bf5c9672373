"""Reports and checks over the published vote statistics.

Each report is a DataFrame function of the statistics table, so it runs on
the staged table or on the fused plan alike; ``*_table`` functions build it
from a folder of delivered tables. Grouped reports are partial aggregates:
only one row per group and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow import workspace
from urnaflow.functions import seconds_between
from urnaflow.operators.sizing import deal, tasks_for
from urnaflow.plans.pipeline import VOTE_STATISTICS_CTE, VOTE_STATISTICS_DEDUP_COPIES_SQL, vote_statistics_of
from urnaflow.sources.tables import STATISTICS_COLUMNS, STATISTICS_KEY, read_log_lines

STATE_ROUND = ("SG_UF", "NR_TURNO")
SECTION = ("NR_TURNO", "SG_UF", "NR_ZONA", "NR_SECAO")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_statistics_of(read_log_lines(spark, tables_dir))


def _with(sql: str, more: str = "") -> str:
    """Reference SQL over the statistics chain, with ``more`` CTEs after it."""
    return "WITH " + VOTE_STATISTICS_CTE + ("," + more if more else "") + "\n" + sql


# Phase times per state and round.


def phase_time_by_state(stats: DataFrame) -> DataFrame:
    return stats.groupBy(*STATE_ROUND).agg(
        F.count("*").alias("votes"),
        F.count("TEMPO_TOTAL").alias("timed_votes"),
        F.avg("TEMPO_DIGITACAO").alias("avg_digitacao"),
        F.avg("TEMPO_BIOMETRIA").alias("avg_biometria"),
        F.avg("TEMPO_VOTO").alias("avg_voto"),
        F.avg("TEMPO_TOTAL").alias("avg_total"),
    )


def phase_time_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phase_time_by_state(_stats(spark, tables_dir))


PHASE_TIME_BY_STATE_SQL = _with("""
SELECT SG_UF, NR_TURNO, count(*) AS votes, count(TEMPO_TOTAL) AS timed_votes,
  avg(TEMPO_DIGITACAO) AS avg_digitacao, avg(TEMPO_BIOMETRIA) AS avg_biometria,
  avg(TEMPO_VOTO) AS avg_voto, avg(TEMPO_TOTAL) AS avg_total
FROM vote_statistics GROUP BY SG_UF, NR_TURNO""")


# Approximate quantiles of total time.


def vote_time_quantiles_by_state(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of TEMPO_TOTAL per state and round.

    ``percentile_approx`` keeps a mergeable sketch per group, so the shuffle
    moves sketches, not values; with ``accuracy`` 10,000 the rank error is
    at most n / 10,000, and each result is a value of the group.
    """
    timed = stats.where(F.col("TEMPO_TOTAL").isNotNull())
    q = F.percentile_approx("TEMPO_TOTAL", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy(*STATE_ROUND).agg(F.count("*").alias("n"), q.alias("_q")).select(
        *STATE_ROUND,
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def vote_time_quantiles_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_time_quantiles_by_state(_stats(spark, tables_dir))


# Exact quantiles by rank, the ranks the approximation is held to.
VOTE_TIME_QUANTILES_EXACT_SQL = _with(
    more="""
ranked AS (
  SELECT SG_UF, NR_TURNO, TEMPO_TOTAL,
    row_number() OVER (PARTITION BY SG_UF, NR_TURNO ORDER BY TEMPO_TOTAL) AS r,
    count(*) OVER (PARTITION BY SG_UF, NR_TURNO) AS n
  FROM vote_statistics WHERE TEMPO_TOTAL IS NOT NULL)""",
    sql="""
SELECT SG_UF, NR_TURNO, any_value(n) AS n,
  CAST(max(TEMPO_TOTAL) FILTER (WHERE r = ceil(0.5 * n)) AS INTEGER) AS p50,
  CAST(max(TEMPO_TOTAL) FILTER (WHERE r = ceil(0.9 * n)) AS INTEGER) AS p90,
  CAST(max(TEMPO_TOTAL) FILTER (WHERE r = ceil(0.99 * n)) AS INTEGER) AS p99
FROM ranked GROUP BY SG_UF, NR_TURNO""",
)


# Manual enabling shares.


def _failure(stats: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    asked = stats.where(F.col("IND_SUCESSO_BIOMETRIA").isNotNull())
    return (
        asked.groupBy(*keys)
        .agg(
            F.count("*").alias("attempted"),
            F.count_if(~F.col("IND_SUCESSO_BIOMETRIA")).alias("manual"),
        )
        .withColumn("manual_share", F.col("manual") / F.col("attempted"))
    )


def biometric_failure_by_model(stats: DataFrame) -> DataFrame:
    return _failure(stats, ("DS_MODELO_URNA", "NR_TURNO"))


def biometric_failure_by_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return biometric_failure_by_model(_stats(spark, tables_dir))


def biometric_failure_by_municipality(stats: DataFrame) -> DataFrame:
    return _failure(stats, ("SG_UF", "NR_MUNICIPIO", "NR_TURNO"))


def biometric_failure_by_municipality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return biometric_failure_by_municipality(_stats(spark, tables_dir))


def _failure_sql(keys: str) -> str:
    return _with(f"""
SELECT {keys}, count(*) AS attempted, count(*) FILTER (WHERE NOT IND_SUCESSO_BIOMETRIA) AS manual,
  count(*) FILTER (WHERE NOT IND_SUCESSO_BIOMETRIA) / count(*) AS manual_share
FROM vote_statistics WHERE IND_SUCESSO_BIOMETRIA IS NOT NULL GROUP BY {keys}""")


BIOMETRIC_FAILURE_BY_MODEL_SQL = _failure_sql("DS_MODELO_URNA, NR_TURNO")
BIOMETRIC_FAILURE_BY_MUNICIPALITY_SQL = _failure_sql("SG_UF, NR_MUNICIPIO, NR_TURNO")


# Section opening times and idle gaps.


def section_opening_times(stats: DataFrame) -> DataFrame:
    return stats.groupBy(*SECTION).agg(
        F.min("DT_INICIO_VOTO").alias("first_vote_start"),
        F.max("DT_FIM_VOTO").alias("last_vote_end"),
        F.count("*").alias("votes"),
    )


def section_opening_times_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return section_opening_times(_stats(spark, tables_dir))


SECTION_OPENING_TIMES_SQL = _with("""
SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, min(DT_INICIO_VOTO) AS first_vote_start,
  max(DT_FIM_VOTO) AS last_vote_end, count(*) AS votes
FROM vote_statistics GROUP BY NR_TURNO, SG_UF, NR_ZONA, NR_SECAO""")


def section_idle_gaps(stats: DataFrame, long_gap_seconds: int = 600, tasks: int | None = None) -> DataFrame:
    """Longest pause between consecutive votes of each section.

    A section holds at most a few hundred voters, so its votes are ordered
    in one window partition. Sections are dealt to ``tasks`` tasks.
    """
    timed = stats.where(F.col("DT_INICIO_VOTO").isNotNull() & F.col("DT_FIM_VOTO").isNotNull())
    w = Window.partitionBy(*SECTION).orderBy("DT_INICIO_VOTO", "NR_SEQ_VOTO")
    gaps = deal(timed, tasks, *SECTION).select(
        *SECTION, seconds_between(F.lag("DT_FIM_VOTO").over(w), F.col("DT_INICIO_VOTO")).alias("gap")
    ).where(F.col("gap").isNotNull())
    return gaps.groupBy(*SECTION).agg(
        F.max("gap").alias("max_gap_seconds"),
        F.count_if(F.col("gap") > long_gap_seconds).alias("gaps_over_600"),
    )


def section_idle_gaps_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    log_lines = read_log_lines(spark, tables_dir)
    return section_idle_gaps(vote_statistics_of(log_lines), tasks=tasks_for(log_lines))


SECTION_IDLE_GAPS_SQL = _with(
    more="""
idle_gaps AS (
  SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO,
    date_diff('second', lag(DT_FIM_VOTO) OVER (PARTITION BY NR_TURNO, SG_UF, NR_ZONA, NR_SECAO
      ORDER BY DT_INICIO_VOTO, NR_SEQ_VOTO), DT_INICIO_VOTO) AS gap
  FROM vote_statistics WHERE DT_INICIO_VOTO IS NOT NULL AND DT_FIM_VOTO IS NOT NULL)""",
    sql="""
SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, max(gap) AS max_gap_seconds,
  count(*) FILTER (WHERE gap > 600) AS gaps_over_600
FROM idle_gaps WHERE gap IS NOT NULL GROUP BY NR_TURNO, SG_UF, NR_ZONA, NR_SECAO""",
)


# Slowest votes.


def top_per_group(df: DataFrame, group: tuple[str, ...], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k.

    Spark cuts every task's rows to ``k`` per group before it shuffles them.
    """
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def slowest_votes_top(stats: DataFrame, k: int = 10) -> DataFrame:
    timed = stats.where(F.col("TEMPO_TOTAL").isNotNull())
    order = [F.col("TEMPO_TOTAL").desc(), F.col("NR_ZONA").asc_nulls_first(),
             F.col("NR_SECAO").asc_nulls_first(), F.col("NR_SEQ_VOTO").asc_nulls_first()]
    return top_per_group(timed, STATE_ROUND, order, k).select(
        *STATISTICS_COLUMNS, F.col("rank").cast("int")
    )


def slowest_votes_top_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slowest_votes_top(_stats(spark, tables_dir))


SLOWEST_VOTES_TOP_SQL = _with("""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY SG_UF, NR_TURNO ORDER BY TEMPO_TOTAL DESC,
    NR_ZONA ASC NULLS FIRST, NR_SECAO ASC NULLS FIRST, NR_SEQ_VOTO ASC NULLS FIRST) AS INTEGER) AS rank
  FROM vote_statistics WHERE TEMPO_TOTAL IS NOT NULL) WHERE rank <= 10""")


# Distributions.


def vote_duration_histogram(stats: DataFrame, width: int = 30) -> DataFrame:
    bucket = (F.floor(F.col("TEMPO_TOTAL") / width) * width).cast("int")
    return stats.groupBy("NR_TURNO", bucket.alias("bucket_start")).agg(F.count("*").alias("votes"))


def vote_duration_histogram_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_duration_histogram(_stats(spark, tables_dir))


VOTE_DURATION_HISTOGRAM_SQL = _with("""
SELECT NR_TURNO, CAST(floor(TEMPO_TOTAL / 30) * 30 AS INTEGER) AS bucket_start, count(*) AS votes
FROM vote_statistics GROUP BY ALL""")


def episodes_by_state(stats: DataFrame) -> DataFrame:
    return stats.groupBy(*STATE_ROUND).agg(F.count("*").alias("rows"))


def episodes_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes_by_state(_stats(spark, tables_dir))


EPISODES_BY_STATE_SQL = _with("SELECT SG_UF, NR_TURNO, count(*) AS rows FROM vote_statistics GROUP BY ALL")


def episodes_by_day(stats: DataFrame) -> DataFrame:
    day = F.date_format("DT_INICIO_VOTO", "yyyy-MM-dd").alias("day")
    return stats.groupBy(day).agg(F.count("*").alias("rows"))


def episodes_by_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes_by_day(_stats(spark, tables_dir))


EPISODES_BY_DAY_SQL = _with(
    "SELECT strftime(DT_INICIO_VOTO, '%Y-%m-%d') AS day, count(*) AS rows FROM vote_statistics GROUP BY ALL"
)


def null_profile(stats: DataFrame) -> DataFrame:
    """One row: the NULL count of every statistics column (0 on empty input)."""
    return stats.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in STATISTICS_COLUMNS])


def null_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(_stats(spark, tables_dir))


NULL_PROFILE_SQL = _with(
    "SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in STATISTICS_COLUMNS)
    + " FROM vote_statistics"
)


def attempts_histogram(stats: DataFrame) -> DataFrame:
    return (
        stats.groupBy("NR_TENTATIVAS_BIOMETRIA")
        .agg(F.count("*").alias("votes"))
        .orderBy("NR_TENTATIVAS_BIOMETRIA")
    )


def attempts_histogram_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts_histogram(_stats(spark, tables_dir))


ATTEMPTS_HISTOGRAM_SQL = _with(
    "SELECT NR_TENTATIVAS_BIOMETRIA, count(*) AS votes FROM vote_statistics GROUP BY ALL "
    "ORDER BY NR_TENTATIVAS_BIOMETRIA NULLS FIRST"
)


def success_distribution(stats: DataFrame) -> DataFrame:
    return stats.groupBy("IND_SUCESSO_BIOMETRIA").agg(F.count("*").alias("votes"))


def success_distribution_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return success_distribution(_stats(spark, tables_dir))


SUCCESS_DISTRIBUTION_SQL = _with(
    "SELECT IND_SUCESSO_BIOMETRIA, count(*) AS votes FROM vote_statistics GROUP BY ALL"
)


def attempts_by_state(stats: DataFrame) -> DataFrame:
    attempts = F.col("NR_TENTATIVAS_BIOMETRIA")
    return (
        stats.groupBy(*STATE_ROUND)
        .agg(
            F.count("*").alias("votes"),
            F.avg(attempts).alias("mean_attempts"),
            F.count_if(attempts >= 1).alias("_any"),
            F.count_if(attempts >= 5).alias("_five"),
        )
        .select(
            *STATE_ROUND,
            "votes",
            "mean_attempts",
            (F.col("_any") / F.col("votes")).alias("share_any"),
            (F.col("_five") / F.col("votes")).alias("share_five"),
        )
    )


def attempts_by_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts_by_state(_stats(spark, tables_dir))


ATTEMPTS_BY_STATE_SQL = _with("""
SELECT SG_UF, NR_TURNO, count(*) AS votes, avg(NR_TENTATIVAS_BIOMETRIA) AS mean_attempts,
  count(*) FILTER (WHERE NR_TENTATIVAS_BIOMETRIA >= 1) / count(*) AS share_any,
  count(*) FILTER (WHERE NR_TENTATIVAS_BIOMETRIA >= 5) / count(*) AS share_five
FROM vote_statistics GROUP BY SG_UF, NR_TURNO""")


def biometric_outcome_funnel(stats: DataFrame) -> DataFrame:
    ok = F.col("IND_SUCESSO_BIOMETRIA")
    outcome = (
        F.when(ok.isNull(), F.lit("none"))
        .when(~ok, F.lit("manual"))
        .when(F.col("NR_TENTATIVAS_BIOMETRIA") == 1, F.lit("first_try"))
        .otherwise(F.lit("retry"))
    )
    return stats.groupBy(*STATE_ROUND, outcome.alias("outcome")).agg(F.count("*").alias("votes"))


def biometric_outcome_funnel_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return biometric_outcome_funnel(_stats(spark, tables_dir))


BIOMETRIC_OUTCOME_FUNNEL_SQL = _with("""
SELECT SG_UF, NR_TURNO,
  CASE WHEN IND_SUCESSO_BIOMETRIA IS NULL THEN 'none' WHEN NOT IND_SUCESSO_BIOMETRIA THEN 'manual'
       WHEN NR_TENTATIVAS_BIOMETRIA = 1 THEN 'first_try' ELSE 'retry' END AS outcome,
  count(*) AS votes
FROM vote_statistics GROUP BY ALL""")


def model_phase_times(stats: DataFrame) -> DataFrame:
    return stats.groupBy("DS_MODELO_URNA", "NR_TURNO").agg(
        F.count("*").alias("votes"),
        F.avg("TEMPO_BIOMETRIA").alias("avg_biometria"),
        F.avg("TEMPO_VOTO").alias("avg_voto"),
    )


def model_phase_times_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_phase_times(_stats(spark, tables_dir))


MODEL_PHASE_TIMES_SQL = _with("""
SELECT DS_MODELO_URNA, NR_TURNO, count(*) AS votes, avg(TEMPO_BIOMETRIA) AS avg_biometria,
  avg(TEMPO_VOTO) AS avg_voto
FROM vote_statistics GROUP BY ALL""")


def vote_stats_rollup(stats: DataFrame) -> DataFrame:
    """Vote counts and mean total time from municipality up to all votes.

    ``rollup`` runs as one aggregation over an expanded row set; the level
    comes from ``grouping_id``, so a NULL value stays apart from a rolled-up
    column.
    """
    keys = ("NR_TURNO", "SG_UF", "NR_MUNICIPIO")
    rolled = stats.rollup(*keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.count("*").alias("votes"),
        F.avg("TEMPO_TOTAL").alias("avg_total"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), *keys, "votes", "avg_total")


def vote_stats_rollup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_stats_rollup(_stats(spark, tables_dir))


VOTE_STATS_ROLLUP_SQL = _with("""
SELECT CAST(3 - grouping(NR_TURNO) - grouping(SG_UF) - grouping(NR_MUNICIPIO) AS INTEGER) AS level,
  NR_TURNO, SG_UF, NR_MUNICIPIO, count(*) AS votes, avg(TEMPO_TOTAL) AS avg_total
FROM vote_statistics GROUP BY ROLLUP (NR_TURNO, SG_UF, NR_MUNICIPIO)""")


def statistics_preview(stats: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, not a full sort)."""
    order = [F.col(c).asc_nulls_first() for c in STATISTICS_KEY]
    return stats.orderBy(*order).limit(n)


def statistics_preview_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics_preview(_stats(spark, tables_dir))


STATISTICS_PREVIEW_SQL = _with(
    "SELECT * FROM vote_statistics ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in STATISTICS_KEY)
    + " LIMIT 20"
)


# Sanity checks: one row per section with a violates flag.


def check_section_cap(stats: DataFrame, cap: int = 500) -> DataFrame:
    return (
        stats.groupBy(*SECTION)
        .agg(F.count("NR_SEQ_VOTO").alias("votes"))
        .withColumn("violates", F.col("votes") > cap)
    )


def check_section_cap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_section_cap(_stats(spark, tables_dir))


CHECK_SECTION_CAP_SQL = _with("""
SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO, count(NR_SEQ_VOTO) AS votes, count(NR_SEQ_VOTO) > 500 AS violates
FROM vote_statistics GROUP BY ALL""")


def check_time_budget(stats: DataFrame) -> DataFrame:
    agg = stats.groupBy(*SECTION).agg(
        F.min("DT_INICIO_VOTO").alias("_start"),
        F.max("DT_FIM_VOTO").alias("_end"),
        F.sum("TEMPO_TOTAL").alias("total_seconds"),
    )
    span = seconds_between(F.col("_start"), F.col("_end"))
    return agg.select(
        *SECTION,
        span.alias("span_seconds"),
        F.col("total_seconds").cast("bigint").alias("total_seconds"),
        F.coalesce(span < F.col("total_seconds"), F.lit(False)).alias("violates"),
    )


def check_time_budget_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_time_budget(_stats(spark, tables_dir))


CHECK_TIME_BUDGET_SQL = _with("""
SELECT NR_TURNO, SG_UF, NR_ZONA, NR_SECAO,
  date_diff('second', min(DT_INICIO_VOTO), max(DT_FIM_VOTO)) AS span_seconds,
  CAST(sum(TEMPO_TOTAL) AS BIGINT) AS total_seconds,
  coalesce(date_diff('second', min(DT_INICIO_VOTO), max(DT_FIM_VOTO)) < sum(TEMPO_TOTAL), false) AS violates
FROM vote_statistics GROUP BY ALL""")


# What a further fingerprint attempt costs.


def attempt_time_cost(stats: DataFrame) -> DataFrame:
    """Seconds that each further fingerprint attempt adds to identifying a
    voter, per machine model.

    The slope of a least-squares fit with one intercept per section, so slow and
    fast sections don't blur it: the attempts' covariance with the time within
    each section, over their variance there, both summed over a model's sections.
    It is NULL where no section has votes with different numbers of attempts.
    """
    attempts, seconds = F.col("NR_TENTATIVAS_BIOMETRIA"), F.col("TEMPO_BIOMETRIA")
    per_section = stats.where(seconds.isNotNull()).groupBy("DS_MODELO_URNA", *SECTION).agg(
        F.count("*").alias("votes"),
        (F.covar_pop(attempts, seconds) * F.count("*")).alias("common"),
        (F.var_pop(attempts) * F.count("*")).alias("spread"),
    )
    spread = F.sum("spread")
    return per_section.groupBy("DS_MODELO_URNA").agg(
        F.sum("votes").alias("votes"), F.when(spread > 0, F.sum("common") / spread).alias("seconds_per_attempt")
    )


def attempt_time_cost_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of an attempt per machine model; machines delivered after both rounds count once."""
    return attempt_time_cost(vote_statistics_of(read_log_lines(spark, tables_dir), drop_round1_copies=True))


ATTEMPT_TIME_COST_SQL = VOTE_STATISTICS_DEDUP_COPIES_SQL.replace("SELECT * FROM vote_statistics", "") + """,
centred AS (
  SELECT DS_MODELO_URNA,
    NR_TENTATIVAS_BIOMETRIA - avg(NR_TENTATIVAS_BIOMETRIA) OVER section AS x,
    TEMPO_BIOMETRIA - avg(TEMPO_BIOMETRIA) OVER section AS y
  FROM vote_statistics WHERE TEMPO_BIOMETRIA IS NOT NULL
  WINDOW section AS (PARTITION BY DS_MODELO_URNA, NR_TURNO, SG_UF, NR_ZONA, NR_SECAO))
SELECT DS_MODELO_URNA, count(*) AS votes,
  CASE WHEN sum(x * x) > 1e-9 THEN sum(x * y) / sum(x * x) END AS seconds_per_attempt
FROM centred GROUP BY DS_MODELO_URNA"""


# Audit: sections whose timing or biometric pattern departs from their peers.

SECTION_METRICS = ("median_total", "manual_share", "mean_attempts", "untimed_share")


def section_profiles(stats: DataFrame) -> DataFrame:
    """Per section: votes and four metrics of its votes' timing and
    identification."""
    return stats.groupBy(*SECTION).agg(
        F.count("*").alias("votes"),
        F.percentile_approx("TEMPO_TOTAL", 0.5, 10_000).cast("double").alias("median_total"),
        F.try_divide(F.count_if(~F.col("IND_SUCESSO_BIOMETRIA")), F.count("IND_SUCESSO_BIOMETRIA")).alias("manual_share"),
        F.avg("NR_TENTATIVAS_BIOMETRIA").alias("mean_attempts"),
        (F.count_if(F.col("TEMPO_TOTAL").isNull()) / F.count("*")).alias("untimed_share"),
    )


def anomalous_sections(stats: DataFrame, threshold: float = 3.5, usual_votes: int = 20) -> DataFrame:
    """Sections whose metrics lie more than ``threshold`` robust z-scores from
    the sections of their state and round.

    The robust z-score is (x - median) / (1.4826 * MAD) within the state and
    round (1.2533 * mean absolute deviation when the MAD is 0). Metrics of a
    section with few votes scatter more, so its expected spread is widened by
    sqrt(1 + usual_votes / votes); no section is left out. A missing state or
    round is a group like any other. Medians and MADs come from
    ``percentile_approx`` sketches, so the peer statistics never gather a
    state's sections in one task.
    """
    workspace.shared_dir(stats.sparkSession)
    # One row per section, used three times: computed once and checkpointed
    # to the shared folder.
    prof = section_profiles(stats).checkpoint()

    def with_peers(rows: DataFrame, *columns: Column) -> DataFrame:
        peers = rows.groupBy(F.col("SG_UF").alias("_uf"), F.col("NR_TURNO").alias("_turno")).agg(*columns)
        same = F.col("SG_UF").eqNullSafe(F.col("_uf")) & F.col("NR_TURNO").eqNullSafe(F.col("_turno"))
        return rows.join(peers, same, "left").drop("_uf", "_turno")

    near = with_peers(prof, *[F.percentile_approx(m, 0.5, 10_000).alias(f"_med_{m}") for m in SECTION_METRICS])
    dev = near.select("*", *[F.abs(F.col(m) - F.col(f"_med_{m}")).alias(f"_dev_{m}") for m in SECTION_METRICS])
    scored = with_peers(
        dev,
        *[F.percentile_approx(f"_dev_{m}", 0.5, 10_000).alias(f"_mad_{m}") for m in SECTION_METRICS],
        *[F.avg(f"_dev_{m}").alias(f"_meanad_{m}") for m in SECTION_METRICS],
    )
    widened = F.sqrt(1 + usual_votes / F.col("votes"))

    def spread(m: str) -> Column:
        # Most peers equal give a zero MAD; then the mean absolute deviation
        # sets the scale instead.
        mad, mean_ad = F.col(f"_mad_{m}"), F.col(f"_meanad_{m}")
        return F.when(mad > 0, 1.4826 * mad).when(mean_ad > 0, 1.2533 * mean_ad) * widened

    zs = {m: (F.col(m) - F.col(f"_med_{m}")) / spread(m) for m in SECTION_METRICS}
    flagged = F.array_compact(
        F.array(*[F.when(F.abs(z) > threshold, F.lit(m)) for m, z in zs.items()])
    )
    return scored.select(
        *SECTION, "votes", *SECTION_METRICS,
        *[z.alias(f"z_{m}") for m, z in zs.items()],
        flagged.alias("reasons"),
    ).where(F.size("reasons") > 0)


def anomalous_sections_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalous_sections(_stats(spark, tables_dir))
