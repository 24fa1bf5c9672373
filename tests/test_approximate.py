"""Queries whose results are approximate or random, held to their bounds."""

import math

from urnaflow.operators import ingest
from urnaflow.plans import log_reports, pipeline, statistics_reports
from urnaflow.sources.tables import LOG_LINES_SCHEMA, read_log_lines


def test_quantiles_within_rank_error(spark, tables_dir):
    stats = pipeline.vote_statistics_of(read_log_lines(spark, tables_dir)).cache()
    got = {(r.SG_UF, r.NR_TURNO): r for r in statistics_reports.vote_time_quantiles_by_state(stats).collect()}
    groups = {}
    for r in stats.where("TEMPO_TOTAL IS NOT NULL").select("SG_UF", "NR_TURNO", "TEMPO_TOTAL").collect():
        groups.setdefault((r.SG_UF, r.NR_TURNO), []).append(r.TEMPO_TOTAL)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            target = math.ceil(p * n)
            lowest = values.index(v) + 1
            highest = n - values[::-1].index(v)
            assert lowest - 0.01 * n <= target <= highest + 0.01 * n


def test_sample_bounds(spark, tables_dir):
    log_lines = read_log_lines(spark, tables_dir)
    raw = ingest.raw_events(log_lines)
    n = raw.count()
    sample = log_reports.raw_events_sample(log_lines).collect()
    assert len(sample) == min(100, len(sample))
    if n >= 2000:
        assert len(sample) == 100
    keys = [(r.log_file_name, r.line_no) for r in sample]
    assert len(keys) == len(set(keys))
    every = {(r.log_file_name, r.line_no): tuple(r) for r in raw.collect()}
    assert all(every[(r.log_file_name, r.line_no)] == tuple(r) for r in sample)


def test_sample_favours_no_file(spark):
    import datetime as dt

    # Made-up lines of two equal files, which lie in different tasks.
    line = "30/10/2022 08:00:00\tINFO\t00000001\tVOTA\tx\tF0"
    rows = [(f"2_RN/m{k // 1000}.csv", k % 1000, line, dt.datetime(2022, 11, 1)) for k in range(2000)]
    lines = spark.createDataFrame(rows, LOG_LINES_SCHEMA).coalesce(2)
    files = [r.log_file_name for r in log_reports.raw_events_sample(lines, fraction=0.5, seed=3).collect()]
    assert len(files) == 100 and 25 < files.count("2_RN/m0.csv") < 75


def test_anomalous_sections_flags_a_planted_outlier(spark):
    import datetime as dt

    rows = []
    start = dt.datetime(2022, 10, 30, 8, 0, 0)
    for s in range(12):
        for v in range(40):
            slow = s == 0
            total = 300 if slow else 100 + (v % 7)
            rows.append((2, "RN", "0001", f"{s:04d}", v, 1, True, total, start, start + dt.timedelta(seconds=total)))
    # A section with 19 votes, and one of a group without round, are audited as well; no vote of one section has a fingerprint outcome.
    for turno, state, first, odd, votes in ((2, "PB", 100, 9000, 19), (None, "RN", 200, 900, 40)):
        for s in range(12):
            for v in range(votes if s == 3 else 40):
                total = odd if s == 3 else 100 + v % 7
                rows.append((turno, state, "0001", f"{s + first:04d}", v, 1, None if s == 5 else True, total, start, start))
    stats = spark.createDataFrame(
        rows,
        "NR_TURNO tinyint, SG_UF string, NR_ZONA string, NR_SECAO string, NR_SEQ_VOTO bigint, "
        "NR_TENTATIVAS_BIOMETRIA bigint, IND_SUCESSO_BIOMETRIA boolean, TEMPO_TOTAL int, "
        "DT_INICIO_VOTO timestamp_ntz, DT_FIM_VOTO timestamp_ntz",
    )
    flagged = statistics_reports.anomalous_sections(stats).collect()
    assert sorted((r.NR_SECAO, r.reasons) for r in flagged) == [(s, ["median_total"]) for s in ("0000", "0103", "0203")]
