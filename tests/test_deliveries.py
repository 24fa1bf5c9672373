"""Streams of deliveries. All logs are made up for the tests."""

import datetime as dt

import pytest
from fixtures import GOLDEN, HEADER, MODIFIED, frame, log_rows

from urnaflow.operators import ingest
from urnaflow.plans import pipeline
from urnaflow.streaming import deliveries

LATER = MODIFIED + dt.timedelta(days=1)


def log(path, modified=MODIFIED, zone="0001", votes=GOLDEN):
    """A machine's log; the zone in its header is ``zone``."""
    header = [(t, app, text.replace("Zona Eleitoral: 0001", f"Zona Eleitoral: {zone}")) for t, app, text in HEADER]
    return log_rows(path, [*header, *votes], header=False, modified=modified)


def assert_equal(left, right):
    assert sorted(map(str, left.collect())) == sorted(map(str, right.select(*left.columns).collect()))


def assert_current(spark, tables, rows):
    """The stream's tables equal those of a batch job over ``rows``."""
    lines = frame(spark, rows)
    assert_equal(deliveries.raw_events_table(spark, tables), ingest.raw_events(lines))
    assert_equal(deliveries.rejects_table(spark, tables), ingest.ingest_rejects(lines))
    assert_equal(deliveries.statistics_table(spark, tables), pipeline.vote_statistics_of(lines))
    recorded = deliveries.turnout_table(spark, tables).groupBy().sum("votes").first()[0]
    assert recorded == pipeline.vote_events_of(lines).where("operation like '%computado'").count()


class Stopped(Exception):
    pass


def test_batch_that_dies_between_writes_is_made_good_by_its_retry(spark, tmp_path, monkeypatch):
    tables = deliveries.Tables(str(tmp_path))
    first = log("2_SP/a.log") + log("2_SP/b.log") + log("2_SP/c.log", zone="0005")
    # File a moves to another zone, and file c comes back with no vote at all.
    second = log("2_SP/a.log", LATER, zone="0009") + log("2_SP/c.log", LATER, zone="0005", votes=[])
    deliveries.apply_batch(frame(spark, first), 0, tables)
    write = deliveries.overwrite_parquet
    for allowed in (2, 4, 5, 6, 7):
        left = iter(range(allowed))

        def write_or_stop(rows, path, left=left):
            if next(left, None) is None:
                raise Stopped
            write(rows, path)

        monkeypatch.setattr(deliveries, "overwrite_parquet", write_or_stop)
        try:
            deliveries.apply_batch(frame(spark, second), 1, tables)
        except Stopped:
            continue
        break
    else:
        pytest.fail("the batch never got through")
    assert_current(spark, tables, first + second)


def test_older_delivery_that_arrives_later_replaces_nothing(spark, tmp_path):
    tables = deliveries.Tables(str(tmp_path))
    new, old = log("2_SP/a.log", LATER, zone="0009"), log("2_SP/a.log", zone="0001")
    deliveries.apply_batch(frame(spark, new), 0, tables)
    deliveries.apply_batch(frame(spark, old), 1, tables)
    assert_current(spark, tables, new + old)


def test_compaction_changes_no_result(spark, tmp_path, monkeypatch):
    tables = deliveries.Tables(str(tmp_path))
    waves = [
        log("2_SP/a.log") + log("2_SP/b.log") + [("2_SP/b.log", 99, "bad line", MODIFIED)],
        log("2_SP/a.log", LATER, zone="0009") + log("2-SP/c.log"),
        # File a comes back to its zone, and an older delivery of file b arrives late.
        log("2_SP/a.log", LATER + dt.timedelta(days=1)) + log("2_SP/b.log", MODIFIED - dt.timedelta(days=1), votes=GOLDEN[:5]),
    ]
    for epoch, wave in enumerate(waves):
        deliveries.apply_batch(frame(spark, wave), epoch, tables)
        rows = sum(waves[: epoch + 1], [])
        if epoch == 1:
            with monkeypatch.context() as patch:
                patch.setattr(deliveries, "mark", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    deliveries.compact(spark, tables, epoch)
            assert tables.compacted(spark) == (-1, "")
            assert_current(spark, tables, rows)
        if epoch:
            deliveries.compact(spark, tables, epoch)
            assert tables.compacted(spark)[0] == epoch
            files = deliveries.raw_events_table(spark, tables).inputFiles()
            assert files and all("/compacted/" in name for name in files)
            assert_current(spark, tables, rows)


def test_stream_resumes_after_a_stop(spark, tmp_path):
    tables, landing = deliveries.Tables(str(tmp_path / "tables")), str(tmp_path / "landing")
    waves = [log("2_SP/a.log"), log("2_SP/b.log") + log("2_SP/a.log", LATER, votes=GOLDEN[:5]), []]
    for wave in waves:
        frame(spark, wave).coalesce(1).write.mode("append").parquet(landing)
        query = deliveries.start(spark, landing, tables)
        query.processAllAvailable()
        query.stop()
    assert_current(spark, tables, sum(waves, []))
