"""Ingest of delivered lines: parsing of dirty text, deliveries, rejects."""

import datetime as dt

from fixtures import MODIFIED, frame, line, raw_rows

from urnaflow.operators import ingest

# Made-up dirty lines of a machine log, for the tests.
GOOD = line("08:00:00", "VOTA", "WAIT", 1)


def test_malformed_text(spark):
    rows = raw_rows("2_RN/m1.csv", [
        "00/00/0000 00:00:00\tINFO\t00000001\tVOTA\tmsg\tAAAA",
        "30/10/2022 08:00:01\tINFO\t00000001",
        "30/10/2022 08:00:02\tINFO\t00000001\tVOTA\tmsg\tBBBB\textra",
        '30/10/2022 08:00:03\tINFO\t00000001\tVOTA\t"quoted msg\tCCCC',
        GOOD + "\r",
        "",
    ])
    raw = {r.line_no: r for r in ingest.raw_events(frame(spark, rows)).collect()}
    assert sorted(raw) == [0, 1, 2, 3, 4]
    assert raw[0].datetime is None
    assert (raw[1].operation_label_2, raw[1].operation, raw[1].operation_id) == (None, None, None)
    assert raw[2].operation_id == "BBBB"
    assert (raw[3].operation, raw[3].operation_id) == ("quoted msg\tCCCC", None)
    assert raw[4].operation_id == f"{1:016X}" and raw[4].datetime == dt.datetime(2022, 10, 30, 8, 0, 0)
    rejects = {r.line_no: r.reason for r in ingest.ingest_rejects(frame(spark, rows)).collect()}
    assert rejects == {0: "date", 1: "fields", 2: "fields"}


def test_misnamed_folder_and_latest_delivery(spark):
    early = MODIFIED - dt.timedelta(days=1)
    rows = (
        raw_rows("2_RN/m1.csv", [GOOD, GOOD], modified=early)
        + raw_rows("2_RN/m1.csv", [GOOD])
        + raw_rows("2_RN/m1.csv", [GOOD])
        + raw_rows("scratch/m9.csv", [GOOD])
    )
    raw = ingest.raw_events(frame(spark, rows)).collect()
    assert [(r.log_file_name, r.line_no, r.uf, r.turno) for r in raw] == [("2_RN/m1.csv", 0, "RN", "2")]
    rejects = ingest.ingest_rejects(frame(spark, rows)).collect()
    assert [(r.path, r.reason) for r in rejects] == [("scratch/m9.csv", "folder")]


def test_an_empty_first_field_keeps_its_place_before_a_quote(spark):
    from urnaflow import functions as fx

    lines = spark.createDataFrame([('\tINFO\t1\tVOTA\t"a\tb"\tF0',), ('"x\ty"\tz',), ('a\t"b',)], "line string")
    fields = [r[0] for r in lines.select(fx.split_fields(lines["line"])).collect()]
    assert fields == [["", "INFO", "1", "VOTA", "a\tb", "F0"], ["x\ty", "z"], ["a", "b"]]


def test_reports_do_not_shuffle_message_text(spark, tables_dir):
    from urnaflow.plans import log_reports

    for report in (log_reports.daily_log_volume_table, log_reports.ingest_rejects_table):
        plan = report(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate" in line]
        assert grouped and not any("line#" in line or "operation#" in line for line in grouped)


def test_rerunning_an_emptied_folder_removes_only_its_rows(spark, tmp_path):
    import datetime as dt

    from urnaflow.plans import pipeline

    line = "30/10/2022 08:00:00\tINFO\t00000001\tVOTA\tx\tF0"
    schema = "path string, line_no long, line string, file_modified_at timestamp"
    lines = spark.createDataFrame([(f"2_{state}/m.csv", 0, line, dt.datetime(2022, 11, 1)) for state in ("RN", "SP")], schema)
    out = str(tmp_path / "raw")
    pipeline.convert_logs(lines, out)
    untouched = sorted((tmp_path / "raw").glob("*/turno=2/uf=SP/*"))
    pipeline.convert_logs(lines.where("path like '2_SP%'"), out, folder="2_RN")
    assert [r.uf for r in pipeline.read_raw_events(spark, out).collect()] == ["SP"]
    assert untouched and sorted((tmp_path / "raw").glob("*/turno=2/uf=SP/*")) == untouched
