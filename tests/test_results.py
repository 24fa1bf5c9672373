"""The results table kept up to date from the official feed; all rows are made up."""

import datetime as dt

from oracle import assert_same, data_dir

from urnaflow.plans import results
from urnaflow.sources.tables import SECTION_RESULTS_SCHEMA, read_section_results


def published(day, hour=12):
    return dt.datetime(2022, 10, day, hour, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_correction_and_repeat_merge_into_one_row(spark, tmp_path):
    first = [(1, "2", "SP", "1", "7", "00001", 300, 250, published(30)), (2, "2", "SP", "1", "8", None, 200, 90, published(30))]
    second = [(3, "2", "SP", "0001", "0007", "00001", 300, 251, published(31)), first[1]]
    path = str(tmp_path / "results")
    batches = [spark.createDataFrame(rows, SECTION_RESULTS_SCHEMA) for rows in (first, second)]
    results.merge_results(spark, path, batches[0], "2022-10-30", None)
    for _ in range(2):
        results.merge_results(spark, path, batches[1], "2022-10-31", "2022-10-30")
        table = results.read_results(spark, path).where("batch_date = '2022-10-31'")
        assert sorted((r.secao, r.result_id, r.comparecimento) for r in table.collect()) == [("0007", 3, 251), ("0008", 2, 90)]


def test_table_after_each_day(spark, tmp_path):
    for scale in ("sf0.01", "odd"):
        feed, path = read_section_results(spark, data_dir(scale)), str(tmp_path / scale)
        days = results.merge_results_by_day(spark, feed, path)
        table = results.read_results(spark, path)
        assert assert_same(table, results.SECTION_RESULTS_UPSERT_SQL, data_dir(scale)) > 0
        last = table.where(f"batch_date = '{days[-1]}'").drop("batch_date")
        assert rows_of(last) == rows_of(results.latest_results(feed))
