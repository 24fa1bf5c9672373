"""Per-vote timing: gaps between lines, phases, and the published statistics.

A line's gap is the whole seconds since the previous line of its vote and
belongs to the line's own phase.

Logs that never name their section or round pool their votes under NULL keys, so
that one vote can gather lines of any number of files. Such votes are cut into
stretches of one second, each a group of its own; the last time of a stretch is
handed to the next. All other votes are one stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile
from urnaflow.operators.episodes import time_key
from urnaflow.operators.sizing import deal

VOTE_KEY = ("turno", "uf", "zona", "secao", "vote_local_id")
FILE = "log_file_name"
STRETCH = "_stretch"


def vote_order(key: Sequence[str]) -> Window:
    """Lines of a vote in (time, file, line) order, a NULL time first."""
    return Window.partitionBy(*key).orderBy(
        F.col("datetime").asc_nulls_first(), F.col(FILE).asc(), F.col("line_no").asc()
    )


def stretch_of(key: Sequence[str]) -> Column:
    """The second of a line whose vote may pool many files, 0 for all other lines."""
    if FILE in key:
        return F.lit(0).cast("bigint")
    pooled = F.lit(False)
    for column in VOTE_KEY[:-1]:
        pooled = pooled | F.col(column).isNull()
    return F.when(pooled, time_key(F.col("datetime"))).otherwise(0)


def with_gaps(vote_events: DataFrame, key: Sequence[str] = VOTE_KEY) -> DataFrame:
    """Vote events with ``gap_seconds`` since the previous line of the vote
    and the line's ``phase``.

    The last time of a stretch joins the next one as a line of its own, which
    comes first and is dropped again.
    """
    lines = vote_events.withColumn(STRETCH, stretch_of(key))
    times = lines.where(F.col(STRETCH) != 0).select(*key, "datetime", STRETCH).distinct()
    handed = times.withColumn(STRETCH, F.lead(STRETCH).over(Window.partitionBy(*key).orderBy(STRETCH))).where(f"{STRETCH} is not null")
    both = lines.withColumn("_handed", F.lit(False)).unionByName(handed.withColumn("_handed", F.lit(True)), allowMissingColumns=True)
    w = vote_order([*key, STRETCH])
    return both.select(
        *vote_events.columns,
        fx.seconds_between(F.lag("datetime").over(w), F.col("datetime")).alias("gap_seconds"),
        fx.phase_of(F.col("operation")).alias("phase"),
        "_handed",
    ).where("not _handed").drop("_handed")


def _phase_sum(phase: str) -> Column:
    return F.sum(F.when(F.col("phase") == phase, F.col("gap_seconds")))


def _with_handed(sums: str, phase: str) -> Column:
    """A phase's seconds over all stretches of a vote: those within, and those up to a first line of that phase."""
    handed = F.when(F.col("_phase") == phase, F.col("_handed"))
    return F.sum(F.coalesce(F.col(sums) + handed, F.col(sums), handed)).alias(sums)


def vote_statistics(vote_events: DataFrame, per_file: bool = False, tasks: int | None = None) -> DataFrame:
    """One row per vote with attempts, biometric success, phase times, bounds
    and context, in the published 15 columns.

    A vote is (turno, uf, zona, secao, vote number), NULL a value, pooling
    the files of a section; ``per_file=True`` keeps each file apart and adds
    LOG_FILE_NAME. Lines, and then stretches, are dealt to ``tasks`` tasks.
    """
    key = list(VOTE_KEY) + ([FILE] if per_file else [])
    w = vote_order([*key, STRETCH])
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    op = F.col("operation")
    stretch = [] if per_file else [STRETCH]
    lined = deal(vote_events.withColumn(STRETCH, stretch_of(key)), tasks, *key, *stretch).select(
        *key,
        STRETCH,
        *([] if per_file else [FILE]),
        "datetime",
        "line_no",
        "operation",
        fx.seconds_between(F.lag("datetime").over(w), F.col("datetime")).alias("gap_seconds"),
        fx.phase_of(op).alias("phase"),
        F.first(fx.phase_of(op)).over(whole).alias("_phase"),
        F.first("modelo_urna", ignorenulls=True).over(whole).alias("_model"),
        F.first("municipio", ignorenulls=True).over(whole).alias("_municipio"),
    )
    stretches = lined.groupBy(*key, STRETCH).agg(
        F.count_if(fx.is_attempt(op)).alias("_attempts"),
        F.bool_or(op == profile.MANUAL).alias("_manual"),
        _phase_sum("DIGITACAO").alias("_digitacao"),
        _phase_sum("BIOMETRIA").alias("_biometria"),
        _phase_sum("VOTO").alias("_voto"),
        F.min("datetime").alias("_start"),
        F.max("datetime").alias("_end"),
        *[F.max(c).alias(c) for c in ("_phase", "_model", "_municipio")],
    )
    before = F.lag("_end").over(Window.partitionBy(*key).orderBy(STRETCH))
    agg = deal(stretches, tasks, *key).withColumn("_handed", fx.seconds_between(before, F.col("_start"))).groupBy(*key).agg(
        F.sum("_attempts").alias("_attempts"),
        F.bool_or("_manual").alias("_manual"),
        _with_handed("_digitacao", "DIGITACAO"),
        _with_handed("_biometria", "BIOMETRIA"),
        _with_handed("_voto", "VOTO"),
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(STRETCH))).alias(c) for c in ("_model", "_municipio")],
    )
    return publish(agg, per_file)


def publish(agg: DataFrame, per_file: bool = False) -> DataFrame:
    """Rename and type the aggregated columns as the published table."""
    total = F.col("_digitacao") + F.col("_biometria") + F.col("_voto")
    cols = [
        F.col("turno").try_cast("tinyint").alias("NR_TURNO"),
        F.col("uf").alias("SG_UF"),
        F.col("zona").alias("NR_ZONA"),
        F.col("secao").alias("NR_SECAO"),
        F.col("vote_local_id").alias("NR_SEQ_VOTO"),
        F.col("_attempts").cast("bigint").alias("NR_TENTATIVAS_BIOMETRIA"),
        F.when(F.col("_attempts") > 0, ~F.col("_manual")).alias("IND_SUCESSO_BIOMETRIA"),
        F.col("_digitacao").try_cast("int").alias("TEMPO_DIGITACAO"),
        F.col("_biometria").try_cast("int").alias("TEMPO_BIOMETRIA"),
        F.col("_voto").try_cast("int").alias("TEMPO_VOTO"),
        F.col("_start").alias("DT_INICIO_VOTO"),
        F.col("_end").alias("DT_FIM_VOTO"),
        F.col("_model").alias("DS_MODELO_URNA"),
        F.col("_municipio").alias("NR_MUNICIPIO"),
        total.try_cast("int").alias("TEMPO_TOTAL"),
    ]
    if per_file:
        cols.append(F.col(FILE).alias("LOG_FILE_NAME"))
    return agg.select(*cols)
