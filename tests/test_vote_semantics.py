"""Vote cutting, context and timing on hand-built logs, under the default
rules and the opt-in ones."""

import datetime as dt

from fixtures import GOLDEN, at, frame, log_rows

from urnaflow.operators import episodes
from urnaflow.plans import pipeline, statistics_reports, vote_reports
from urnaflow.plans.results import reconcile_counts


def _stats(spark, rows, **opts):
    df = pipeline.vote_statistics_of(frame(spark, rows), **opts)
    return sorted(df.collect(), key=lambda r: (str(r.NR_ZONA), str(r.NR_SECAO), r.NR_SEQ_VOTO))


def _ids(spark, rows, **opts):
    votes = pipeline.vote_events_of(frame(spark, rows), **opts)
    return [r.vote_local_id for r in votes.orderBy("line_no").collect()]


def test_golden_log(spark):
    rows = _stats(spark, log_rows("2_RN/m1.csv", GOLDEN))
    got = [
        (r.NR_SEQ_VOTO, r.NR_TENTATIVAS_BIOMETRIA, r.IND_SUCESSO_BIOMETRIA, r.TEMPO_DIGITACAO,
         r.TEMPO_BIOMETRIA, r.TEMPO_VOTO, r.TEMPO_TOTAL, r.DT_INICIO_VOTO.time(), r.DT_FIM_VOTO.time())
        for r in rows
    ]
    t = dt.time
    assert got == [
        (0, 1, True, 10, 5, 30, 45, t(8, 0, 0), t(8, 0, 45)),
        (1, 5, False, 30, 60, 40, 130, t(8, 0, 50), t(8, 3, 0)),
        (2, 0, None, 30, 4, 26, 60, t(8, 3, 0), t(8, 4, 0)),
        (3, 0, None, None, None, None, None, t(8, 4, 5), t(8, 4, 5)),
    ]
    for r in rows:
        assert (r.NR_TURNO, r.SG_UF, r.NR_ZONA, r.NR_SECAO) == (2, "RN", "0001", "0007")
        assert (r.DS_MODELO_URNA, r.NR_MUNICIPIO) == ("UE2020", "00001")
        if r.TEMPO_TOTAL is not None:
            assert r.TEMPO_TOTAL == (r.DT_FIM_VOTO - r.DT_INICIO_VOTO).total_seconds()


def test_golden_counts_and_checks(spark):
    log = frame(spark, log_rows("2_RN/m1.csv", GOLDEN))
    votes = pipeline.vote_events_of(log)
    stats = pipeline.vote_statistics_of(log)
    assert votes.count() == 19
    assert [tuple(r) for r in vote_reports.cast_votes_by_state(votes).collect()] == [("RN", "2", 3)]
    assert statistics_reports.episodes_by_state(stats).collect()[0].rows == 4
    budget = statistics_reports.check_time_budget(stats).collect()[0]
    assert (budget.span_seconds, budget.total_seconds, budget.violates) == (245, 235, False)
    complete = pipeline.vote_statistics_of(log, complete_only=True)
    assert sorted(r.NR_SEQ_VOTO for r in complete.collect()) == [0, 1, 2]
    official = spark.createDataFrame([("RN", "2", 4)], "uf string, turno string, comparecimento int")
    miss = reconcile_counts(vote_reports.cast_votes_by_state(votes), official).collect()[0]
    assert miss.miss_rate == 0.25


def test_tie_before_cast(spark):
    rows = log_rows("2_RN/m1.csv", [(at(0), "VOTA", "WAIT"), (at(5), "VOTA", "TYPED"),
                                     (at(9), "VOTA", "ENABLED"), (at(9), "VOTA", "CAST")])
    assert _ids(spark, rows) == [0, 0, 1, 0]
    assert _ids(spark, rows, ties="line") == [0, 0, 0, 0]


def test_two_casts_in_one_second(spark):
    rows = log_rows("2_RN/m1.csv", [(at(0), "VOTA", "WAIT"), (at(5), "VOTA", "CAST"), (at(5), "VOTA", "CAST")])
    assert _ids(spark, rows) == [0, 1, 1]
    assert _ids(spark, rows, ties="line") == [0, 0, 1]


def test_guard_without_value(spark):
    rows = log_rows("2_RN/m1.csv", [(at(0), "GAP", "Zona indefinida"), (at(5), "VOTA", "WAIT"), (at(9), "VOTA", "CAST")])
    zones = {r.zona for r in pipeline.vote_events_of(frame(spark, rows)).collect()}
    assert zones == {None}
    kept = {r.zona for r in pipeline.vote_events_of(frame(spark, rows), on_miss="skip").collect()}
    assert kept == {"0001"}


def test_round_change(spark):
    rows = log_rows("2_RN/m1.csv", [(at(0), "VOTA", "WAIT"), (at(5), "VOTA", "CAST"),
                                     (at(6), "GAP", "Turno da UE: 1"), (at(7), "VOTA", "WAIT"), (at(9), "VOTA", "CAST")])
    got = sorted({(r.turno, r.vote_local_id) for r in pipeline.vote_events_of(frame(spark, rows)).collect()})
    assert got == [("1", 1), ("2", 0)]


def test_abandoned_attempt(spark):
    rows = log_rows("2_RN/m1.csv", [(at(0), "VOTA", "WAIT"), (at(5), "VOTA", "TYPED"), (at(60), "VOTA", "WAIT"),
                                     (at(70), "VOTA", "TYPED"), (at(75), "VOTA", "ENABLED"), (at(90), "VOTA", "CAST")])
    (r,) = _stats(spark, rows)
    assert (r.TEMPO_DIGITACAO, r.TEMPO_BIOMETRIA, r.TEMPO_VOTO) == (70, 5, 15)
    votes = pipeline.vote_events_of(frame(spark, rows))
    opened = [x.voto_id for x in episodes.number_by_opener(votes).orderBy("line_no").collect()]
    assert opened == [1, 1, 2, 2, 2, 2]
    (a,) = vote_reports.abandoned_attempts(votes).collect()
    assert (a.attempts, a.abandoned) == (2, 1)


def test_missing_phase(spark):
    rows = log_rows("2_RN/m1.csv", [(at(0), "VOTA", "WAIT"), (at(5), "VOTA", "TYPED"), (at(20), "VOTA", "CAST")])
    (r,) = _stats(spark, rows)
    assert (r.TEMPO_DIGITACAO, r.TEMPO_BIOMETRIA, r.TEMPO_VOTO, r.TEMPO_TOTAL) == (5, None, 15, None)


def test_two_files_of_one_section(spark):
    entries = [(at(0), "VOTA", "WAIT"), (at(5), "VOTA", "CAST")]
    rows = log_rows("2_RN/m1.csv", entries) + log_rows("2_RN/m1c.csv", entries)
    assert len(_stats(spark, rows)) == 1
    assert len(_stats(spark, rows, per_file=True)) == 2


def test_no_header(spark):
    rows = log_rows("2_RN/m1.csv", [(at(0), "VOTA", "WAIT"), (at(5), "VOTA", "CAST")], header=False)
    votes = pipeline.vote_events_of(frame(spark, rows))
    assert all(r.turno is None and r.zona is None for r in votes.collect())
    assert vote_reports.events_missing_round(votes).count() == 2


def test_section_cap_and_time_budget(spark):
    def stat(secao, n):
        return [(2, "RN", "0001", secao, i) for i in range(n)]

    stats = spark.createDataFrame(stat("0001", 500) + stat("0002", 501),
                                  "NR_TURNO tinyint, SG_UF string, NR_ZONA string, NR_SECAO string, NR_SEQ_VOTO bigint")
    flagged = {r.NR_SECAO: r.violates for r in statistics_reports.check_section_cap(stats).collect()}
    assert flagged == {"0001": False, "0002": True}
    start, end = dt.datetime(2022, 10, 30, 8, 0, 0), dt.datetime(2022, 10, 30, 8, 1, 0)
    two = spark.createDataFrame(
        [(2, "RN", "0001", "0001", 0, start, end, 60), (2, "RN", "0001", "0001", 1, start, end, 60)],
        "NR_TURNO tinyint, SG_UF string, NR_ZONA string, NR_SECAO string, NR_SEQ_VOTO bigint, "
        "DT_INICIO_VOTO timestamp_ntz, DT_FIM_VOTO timestamp_ntz, TEMPO_TOTAL int",
    )
    (b,) = statistics_reports.check_time_budget(two).collect()
    assert (b.span_seconds, b.total_seconds, b.violates) == (60, 120, True)


def test_results_do_not_depend_on_partitioning(spark):
    log = frame(spark, log_rows("2_RN/m1.csv", GOLDEN) + log_rows("2_SP/m2.csv", GOLDEN))
    one = pipeline.vote_statistics_of(log.coalesce(1))
    many = pipeline.vote_statistics_of(log.repartition(7))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
