"""Reports that explain time and missing votes: utilisation, attempts, gaps to official counts."""

import datetime as dt

import pytest
from fixtures import at, frame, log_rows
from oracle import assert_same, data_dir

from urnaflow.plans import pipeline, results, statistics_reports, vote_reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "table, sql",
    [
        (statistics_reports.attempt_time_cost_table, statistics_reports.ATTEMPT_TIME_COST_SQL),
        (vote_reports.section_utilisation_table, vote_reports.SECTION_UTILISATION_SQL),
        (results.missed_votes_breakdown_table, results.MISSED_VOTES_BREAKDOWN_SQL),
        (pipeline.vote_statistics_dedup_copies_table, pipeline.VOTE_STATISTICS_DEDUP_COPIES_SQL),
    ],
)
def test_against_sql(spark, scale, table, sql):
    tables = data_dir(scale)
    assert assert_same(table(spark, tables), sql, tables) > 0


def test_utilisation_counts_a_second_once_and_splits_hours(spark):
    vote = [(at(3500), "VOTA", "WAIT"), (at(3510), "VOTA", "TYPED"), (at(3520), "VOTA", "TRY1"), (at(3620), "VOTA", "CAST")]
    one = log_rows("2_RN/a.csv", vote)
    copy = log_rows("2_RN/b.csv", vote)
    found = vote_reports.section_utilisation(pipeline.vote_events_of(frame(spark, one + copy))).collect()
    assert sorted((r.hour, r.busy_seconds) for r in found) == [(dt.datetime(2022, 10, 30, 8), 90), (dt.datetime(2022, 10, 30, 9), 20)]


def test_breakdown_adds_up(spark, tables_dir):
    for r in results.missed_votes_breakdown_table(spark, tables_dir).collect():
        assert r.official_votes - r.found_votes == r.no_log + r.too_few - r.too_many - r.copied - r.unplaced - r.uncounted


def test_cost_ignores_how_slow_a_section_is(spark):
    schema = "DS_MODELO_URNA string, NR_TURNO int, SG_UF string, NR_ZONA string, NR_SECAO string, NR_TENTATIVAS_BIOMETRIA long, TEMPO_BIOMETRIA int"
    rows = [("A", 1, "RN", "0001", s, n, base + 7 * n) for s, base in (("1", 5), ("2", 500), (None, 90)) for n in (1, 2, 4)]
    rows += [("A", 1, "RN", "0001", "3", 2, 9), ("B", 1, "RN", "0001", "3", 2, 9), (None, 1, "RN", "0001", "3", 2, None)]
    found = statistics_reports.attempt_time_cost(spark.createDataFrame(rows, schema)).collect()
    assert {(r[0], r[1], r[2] and round(r[2], 9)) for r in found} == {("A", 10, 7.0), ("B", 1, None)}
