"""Batches that different writers stored are read as one table."""

import datetime as dt

from pyspark.sql import types as T

from urnaflow.sources import batches


def test_common_types():
    text, whole, time = T.StringType(), T.LongType(), T.TimestampNTZType()
    assert batches.common_type({T.IntegerType(), whole}) == whole
    assert batches.common_type({T.FloatType(), whole}) == T.DoubleType()
    assert batches.common_type({text, time}) == time
    assert batches.common_type({text, whole}) == text and batches.common_type({time, whole}) == text


def test_batches_with_other_columns_and_types(spark, tmp_path):
    root, time = str(tmp_path), dt.datetime(2022, 10, 30, 8)
    old = spark.createDataFrame([("0007", "30/10/2022 08:00:00", 1), ("", "00/00/0000 00:00:00", 2)], "log_id string, datetime string, n int")
    new = spark.createDataFrame([("0008", time, 3)], "some_id string, datetime timestamp_ntz, n long")
    old.write.parquet(f"{root}/turno=1/uf=RN")
    new.write.parquet(f"{root}/turno=2/uf=A+%2520%2F")
    new.write.parquet(f"{root}/turno=2/uf=__HIVE_DEFAULT_PARTITION__")
    found = batches.find_batches(spark, root, ("turno", "uf"))
    schemas = batches.stored_schemas(spark, found)
    table = batches.read_batches(spark, schemas, ("turno", "uf"))
    assert {(x.name, x.dataType.simpleString()) for x in table.schema} == {
        ("log_id", "string"), ("some_id", "string"), ("datetime", "timestamp_ntz"), ("n", "bigint"), ("turno", "string"), ("uf", "string"),
    }
    rows = table.select("log_id", "some_id", "datetime", "n", "turno", "uf").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("0007", None, time, 1, "1", "RN"), ("", None, None, 2, "1", "RN"), (None, "0008", time, 3, "2", "A+%20/"), (None, "0008", time, 3, "2", None),
    ]))
    report = {(r.batch.split("uf=")[1], r.column): (r.stored, r.read_as) for r in batches.schema_differences(spark, schemas).collect()}
    assert report["RN", "some_id"] == (None, "string") and report["RN", "datetime"] == ("string", "timestamp_ntz") and report["RN", "n"] == ("int", "bigint")
    assert ("__HIVE_DEFAULT_PARTITION__", "datetime") not in report
