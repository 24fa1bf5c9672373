"""The labelled log: against SQL, and as exported text."""

from fixtures import at, frame, log_rows
from oracle import assert_same, data_dir

from urnaflow.plans import notebook


def test_labels_and_context_match_sql(spark):
    for scale in ("sf0.01", "odd"):
        tables = data_dir(scale)
        assert assert_same(notebook.labelled_log_table(spark, tables), notebook.LABELLED_LOG_SQL, tables) > 0
        assert assert_same(notebook.file_context_table(spark, tables), notebook.FILE_CONTEXT_SQL, tables) > 0


def test_exported_text_reads_back(spark, tmp_path):
    lines = [(at(n), "VOTA", code) for n, code in enumerate(["CAST", "WAIT", "TYPED", "WAIT", "CAST", "WAIT"])]
    labelled = notebook.labelled_log(frame(spark, log_rows("2_RN/a.csv", lines)))
    notebook.export_tsv(labelled, str(tmp_path / "log.tsv"))
    back = spark.read.option("sep", "\t").option("header", True).schema(labelled.schema).csv(str(tmp_path / "log.tsv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, labelled.collect()))
    assert [r.op_id for r in back.orderBy("line_no").collect()] == [None, 1, 1, 2, 2, 1]
