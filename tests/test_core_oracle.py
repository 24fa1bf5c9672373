"""The three jobs against independent DuckDB SQL over the delivered tables."""

import pytest
from oracle import assert_same, data_dir

from urnaflow.operators import ingest
from urnaflow.plans import pipeline
from urnaflow.sources.tables import read_log_lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_events(spark, scale):
    d = data_dir(scale)
    assert assert_same(ingest.raw_events(read_log_lines(spark, d)), pipeline.RAW_EVENTS_SQL, d) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vote_events(spark, scale):
    d = data_dir(scale)
    assert assert_same(pipeline.vote_events_of(read_log_lines(spark, d)), pipeline.VOTE_EVENTS_SQL, d) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vote_statistics(spark, scale):
    d = data_dir(scale)
    df = pipeline.vote_statistics_of(read_log_lines(spark, d))
    assert assert_same(df, pipeline.VOTE_STATISTICS_SQL, d) > 0


def test_staged_equals_fused(spark, tables_dir):
    from urnaflow.sources.tables import STATISTICS_COLUMNS

    staged = pipeline.vote_statistics_table(spark, tables_dir)
    fused = pipeline.vote_statistics_of(read_log_lines(spark, tables_dir))
    assert staged.columns == list(STATISTICS_COLUMNS)
    assert staged.schema == fused.schema or [f.dataType for f in staged.schema] == [
        f.dataType for f in fused.schema
    ]
    assert staged.exceptAll(fused).count() == 0
    assert fused.exceptAll(staged).count() == 0
