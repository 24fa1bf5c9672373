"""Parquet batches of different origin, read as one table by the schemas stored with them.

Each batch is a folder such as ``turno=1/uf=RN``. Nothing is declared beforehand:
the columns of all batches are put together, and where a column's type differs, a
common one is found. Values in folder names stay text, so a code keeps its zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urnaflow import functions as fx
from urnaflow.sources.versions import names_in

#: Batches whose stored schemas are read at the same time.
READERS = 16

NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
TIMES = (T.TimestampNTZType, T.TimestampType, T.DateType)
EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"


def find_batches(spark: SparkSession, root: str, levels: Sequence[str]) -> list[str]:
    """Folders below ``root`` that are named after a value of each of ``levels``."""
    folders = [root.rstrip("/")]
    for level in levels:
        folders = [f"{folder}/{name}" for folder in folders for name in names_in(spark, folder) if name.startswith(f"{level}=")]
    return folders


def stored_schemas(spark: SparkSession, batches: Sequence[str]) -> dict[str, T.StructType]:
    """The schema stored with each batch, taken over all its files."""
    with ThreadPoolExecutor(READERS) as pool:
        schemas = pool.map(lambda batch: spark.read.option("mergeSchema", True).parquet(batch).schema, batches)
        return dict(zip(batches, schemas, strict=True))


def common_type(types: set[T.DataType]) -> T.DataType:
    """The type that values of all ``types`` are read as: a time if texts meet times, the widest number, or else text."""
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(x, NUMBERS) for x in types):
        widest = max(types, key=lambda x: NUMBERS.index(type(x)))
        return T.DoubleType() if isinstance(widest, T.FloatType) else widest
    times = [x for kind in TIMES for x in types if isinstance(x, kind)]
    if times and all(isinstance(x, (*TIMES, T.StringType)) for x in types):
        return times[0]
    return T.StringType()


def common_columns(schemas: dict[str, T.StructType]) -> dict[str, T.DataType]:
    """Every column that some batch has, with its common type."""
    found: dict[str, set[T.DataType]] = {}
    for schema in schemas.values():
        for field in schema.fields:
            found.setdefault(field.name, set()).add(field.dataType)
    return {name: common_type(types) for name, types in found.items()}


def schema_differences(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """``batch``, ``column``, ``stored`` (its type there, NULL if it lacks the column) and ``read_as``, where these differ."""
    columns, rows = common_columns(schemas), []
    for batch, schema in schemas.items():
        stored = {field.name: field.dataType for field in schema.fields}
        rows += [
            (batch, name, stored[name].simpleString() if name in stored else None, kind.simpleString())
            for name, kind in columns.items()
            if stored.get(name) != kind
        ]
    return spark.createDataFrame(rows, "batch string, column string, stored string, read_as string")


def _read_as(stored: T.DataType | None, kind: T.DataType, name: str) -> Column:
    if stored is None:
        return F.lit(None).cast(kind).alias(name)
    if isinstance(stored, T.StringType) and isinstance(kind, TIMES):
        return fx.parse_log_time(F.col(name)).cast(kind).alias(name)
    return F.col(name).cast(kind).alias(name)


def read_batches(spark: SparkSession, schemas: dict[str, T.StructType], levels: Sequence[str] = ()) -> DataFrame:
    """All rows of the batches, each read by its own schema, with the common columns and those of folder names.

    Batches of equal schema are read together, so the plan grows with the number of
    schemas, not of batches. A column that a batch lacks is NULL in its rows. Text
    becomes a time by the logs' form, dd/MM/yyyy HH:mm:ss.
    """
    columns, alike = common_columns(schemas), {}
    for batch, schema in schemas.items():
        alike.setdefault(schema.json(), (schema, []))[1].append(batch)
    parts = []
    for schema, batches in alike.values():
        stored = {field.name: field.dataType for field in schema.fields}
        named = []
        for level in levels:
            folder = fx.path_decoded(F.regexp_extract("_metadata.file_path", f"/{level}=([^/]*)/", 1))
            named.append(F.when(folder != EMPTY_VALUE, fx.path_decoded(folder)).alias(level))
        rows = spark.read.schema(schema).parquet(*batches)
        parts.append(rows.select(*[_read_as(stored.get(name), kind, name) for name, kind in columns.items()], *named))
    return reduce(DataFrame.unionByName, parts)
