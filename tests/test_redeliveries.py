"""Changes between deliveries, and votes placed by file name and date, against SQL and on made-up logs."""

import datetime as dt

from fixtures import MODIFIED, at, frame, log_rows, raw_rows
from oracle import assert_same, data_dir
from pyspark.sql import functions as F

from urnaflow.plans import redeliveries, results, unplaced_votes


def test_changes_match_sql(spark):
    tables = data_dir("sf0.1")
    assert assert_same(redeliveries.redelivery_changes_table(spark, tables), redeliveries.REDELIVERY_CHANGES_SQL, tables) > 0


def test_kept_removed_and_added_lines(spark):
    later = [MODIFIED + dt.timedelta(days=k) for k in range(4)]
    texts = [["a", "b", "a", "a"], ["a", "b", "a", "a", "c"], ["b", "a", "a", "c"], ["b", "a"]]
    rows = [row for time, lines in zip(later, texts, strict=True) for row in raw_rows("2_RN/m.csv", lines, time)]
    rows += raw_rows("2_RN/once.csv", ["a"]) + rows[:2]
    got = redeliveries.redelivery_changes(frame(spark, rows)).orderBy("modified_at").collect()
    assert [(r.kept_lines, r.removed_lines, r.added_lines, r.appended_only) for r in got] == [(4, 0, 1, True), (4, 1, 0, False), (2, 2, 0, False)]


def test_votes_are_placed_as_in_sql(spark, tables_dir):
    table, sql = unplaced_votes.unplaced_votes_recovery_table, unplaced_votes.UNPLACED_VOTES_RECOVERY_SQL
    assert_same(table(spark, tables_dir), sql, tables_dir)
    assert table(spark, tables_dir).agg(F.sum("recovered_votes")).first()[0] > 0


def test_votes_of_a_log_without_header(spark):
    votes = [(at(5), "VOTA", "CAST"), ("99:99:99", "VOTA", "CAST")]
    rows = log_rows("2_RN/u1234567890123456-7.csv", votes, header=False) + log_rows("2_RN/short12.csv", votes, header=False)
    official = spark.createDataFrame([(1, "2", "RN", "9012", "3456", "00001", 9, 2, MODIFIED)], results.SECTION_RESULTS_SCHEMA)
    got = {tuple(r) for r in unplaced_votes.recovered_votes(frame(spark, rows), official).collect()}
    assert got == {("2", "RN", "9012", "3456", 2, 0, 2), ("2", "RN", None, None, 2, 0, None)}


def test_votes_to_place_are_cut_from_the_logs_once(spark):
    rows = log_rows("2_RN/u1234567890123456-7.csv", [("99:99:99", "VOTA", "CAST")], header=False)
    official = spark.createDataFrame([], results.SECTION_RESULTS_SCHEMA)
    plan = unplaced_votes.recovered_votes(frame(spark, rows), official)._jdf.queryExecution().optimizedPlan().toString()
    assert "file_modified_at" not in plan
