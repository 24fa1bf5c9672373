"""Two-level running scans against a plain per-file computation."""

import random
import re

from fixtures import MODIFIED
from pyspark.sql import functions as F

from urnaflow.operators.scans import Running, scan_lines
from urnaflow.plans import pipeline, statistics_reports, vote_reports


def test_scans_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for f in ("a", "b"):
        line_no = 0
        for _ in range(400):
            line_no += rnd.choice([1, 1, 2, 5])
            rows.append((f, line_no, rnd.choice([None, rnd.randint(0, 50)]), rnd.randint(0, 1)))
    df = spark.createDataFrame(rows, "f string, line_no bigint, v int, flag int")
    specs = [
        Running("run_max", "max", F.col("v"), inclusive=False),
        Running("run_sum", "sum", F.col("flag")),
        Running("last_v", "last", F.col("v")),
        Running("prev_v", "prev", F.col("v")),
    ]
    got = {(r.f, r.line_no): r for r in scan_lines(df, ["f"], specs, chunk_size=16).collect()}
    for f in ("a", "b"):
        seq = sorted((r for r in rows if r[0] == f), key=lambda r: r[1])
        best, total, last, prev = None, 0, None, None
        for i, (_, n, v, flag) in enumerate(seq):
            total += flag
            r = got[(f, n)]
            assert r.run_max == best
            assert r.run_sum == total
            last = v if v is not None else last
            assert r.last_v == last
            assert r.prev_v == (seq[i - 1][2] if i else None)
            if v is not None:
                best = v if best is None else max(best, v)


def _log_lines(spark, millions):
    return spark.range(millions * 1_000_000).select(
        F.format_string("2_RN/m%d.csv", F.col("id") % 2).alias("path"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("line"),
        F.lit(MODIFIED).alias("file_modified_at"),
    )


def test_a_task_gets_no_more_lines_of_a_longer_log(spark):
    for millions in (5, 6):
        lines = _log_lines(spark, millions)
        plan = pipeline.vote_events_of(lines)._jdf.queryExecution().executedPlan().toString()
        dealt = re.findall(r"hashpartitioning\(log_file_name.*, (\d+)\), REPARTITION", plan)
        assert len(dealt) == 3 and set(dealt) == {str(2 * millions)}


def test_votes_are_dealt_to_as_many_tasks_as_their_lines(spark):
    lines = _log_lines(spark, 5)
    votes = pipeline.vote_events_of(lines, tasks=10)
    made = {
        "statistics": pipeline.vote_statistics_of(lines),
        "per file": pipeline.vote_statistics_of(lines, per_file=True),
        "complete only": pipeline.vote_statistics_of(lines, complete_only=True),
        "by opener": vote_reports.vote_events_by_opener(votes, 10),
        "incomplete": vote_reports.incomplete_episodes(votes, 10),
        "idle gaps": statistics_reports.section_idle_gaps(pipeline.vote_statistics_of(lines), tasks=10),
    }
    for name, df in made.items():
        shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\), [A-Z]", df._jdf.queryExecution().executedPlan().toString())
        # One row per file is grouped by path; all other shuffles move lines or votes.
        other = [by for by, tasks in shuffles if not by.startswith("path#") and tasks != "10"]
        assert shuffles and not other, (name, other)
