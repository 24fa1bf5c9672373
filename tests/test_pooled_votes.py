"""Votes that pool the lines of many files are timed as by one window, without one group for all."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile
from urnaflow.operators import metrics


def _votes(spark, files=60):
    """Made-up lines of files without header, some at equal or missing times, and of one placed section."""
    pick, rows = random.Random(4), []
    for file in range(files):
        placed = file < 2
        for n in range(12):
            time = None if pick.random() < 0.1 else dt.datetime(2022, 10, 30, 8) + dt.timedelta(seconds=pick.randrange(40))
            model = pick.choice([None, "UE2015", "UE2020"])
            rows.append((time, pick.choice(profile.VOTE_MESSAGES), f"2_RN/m{file}.csv", n, model, None, "0001" if placed else None, n % 2,
                         "2" if placed else None, "RN", "0001" if placed else None))
    schema = ("datetime timestamp_ntz, operation string, log_file_name string, line_no bigint, modelo_urna string, municipio string, "
              "secao string, vote_local_id bigint, turno string, uf string, zona string")
    return spark.createDataFrame(rows, schema)


def test_gaps_equal_those_of_one_window(spark):
    votes = _votes(spark)
    before = F.lag("datetime").over(metrics.vote_order(metrics.VOTE_KEY))
    expected = votes.withColumn("gap_seconds", fx.seconds_between(before, F.col("datetime")))
    got = metrics.with_gaps(votes).drop("phase")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_statistics_equal_those_of_one_window(spark):
    votes = _votes(spark)
    w = metrics.vote_order(metrics.VOTE_KEY)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lines = votes.select("*", fx.phase_of(F.col("operation")).alias("phase"), F.first("modelo_urna", ignorenulls=True).over(whole).alias("model"),
                         fx.seconds_between(F.lag("datetime").over(w), F.col("datetime")).alias("gap"))
    seconds = [F.sum(F.when(F.col("phase") == p, F.col("gap"))).cast("int") for p in ("DIGITACAO", "BIOMETRIA", "VOTO")]
    expected = lines.groupBy("zona", "vote_local_id").agg(*seconds, F.max("model"))
    got = metrics.vote_statistics(votes).select("NR_ZONA", "NR_SEQ_VOTO", "TEMPO_DIGITACAO", "TEMPO_BIOMETRIA", "TEMPO_VOTO", "DS_MODELO_URNA")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, expected.collect())))


def test_no_group_gathers_a_pooled_vote(spark):
    stretches = _votes(spark, files=300).where("datetime is not null").groupBy(*metrics.VOTE_KEY, metrics.stretch_of(metrics.VOTE_KEY)).count()
    assert stretches.agg(F.max("count")).first()[0] < 100
    plan = metrics.vote_statistics(_votes(spark))._jdf.queryExecution().executedPlan().toString()
    assert "vote_local_id#" in plan and metrics.STRETCH in plan.split("Exchange hashpartitioning(")[-1].split(")")[0]
