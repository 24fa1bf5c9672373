"""Readers for the delivered tables, always with a declared schema.

Declaring the schema skips inference and keeps codes such as zone '0007' as
text. Each reader takes the folder holding the tables, so the same code reads
a local copy or a cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_SCHEMA = "path string, line_no bigint, line string, file_modified_at timestamp"
SECTION_RESULTS_SCHEMA = (
    "result_id bigint, turno string, uf string, zona string, secao string, "
    "municipio string, aptos int, comparecimento int, published_at timestamp"
)

RAW_EVENTS_SCHEMA = (
    "datetime timestamp_ntz, operation_label string, some_id string, "
    "operation_label_2 string, operation string, operation_id string, "
    "uf string, turno string, log_file_name string, line_no bigint"
)
RAW_EVENT_COLUMNS = (
    "datetime",
    "operation_label",
    "some_id",
    "operation_label_2",
    "operation",
    "operation_id",
    "uf",
    "turno",
    "log_file_name",
    "line_no",
)

VOTE_EVENTS_SCHEMA = (
    "datetime timestamp_ntz, operation string, log_file_name string, line_no bigint, "
    "modelo_urna string, municipio string, secao string, vote_local_id bigint, "
    "turno string, uf string, zona string"
)
VOTE_EVENT_COLUMNS = (
    "datetime",
    "operation",
    "log_file_name",
    "line_no",
    "modelo_urna",
    "municipio",
    "secao",
    "vote_local_id",
    "turno",
    "uf",
    "zona",
)

VOTE_STATISTICS_SCHEMA = (
    "NR_TURNO tinyint, SG_UF string, NR_ZONA string, NR_SECAO string, NR_SEQ_VOTO bigint, "
    "NR_TENTATIVAS_BIOMETRIA bigint, IND_SUCESSO_BIOMETRIA boolean, TEMPO_DIGITACAO int, "
    "TEMPO_BIOMETRIA int, TEMPO_VOTO int, DT_INICIO_VOTO timestamp_ntz, "
    "DT_FIM_VOTO timestamp_ntz, DS_MODELO_URNA string, NR_MUNICIPIO string, TEMPO_TOTAL int"
)
STATISTICS_COLUMNS = (
    "NR_TURNO",
    "SG_UF",
    "NR_ZONA",
    "NR_SECAO",
    "NR_SEQ_VOTO",
    "NR_TENTATIVAS_BIOMETRIA",
    "IND_SUCESSO_BIOMETRIA",
    "TEMPO_DIGITACAO",
    "TEMPO_BIOMETRIA",
    "TEMPO_VOTO",
    "DT_INICIO_VOTO",
    "DT_FIM_VOTO",
    "DS_MODELO_URNA",
    "NR_MUNICIPIO",
    "TEMPO_TOTAL",
)
STATISTICS_KEY = ("NR_TURNO", "SG_UF", "NR_ZONA", "NR_SECAO", "NR_SEQ_VOTO")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the delivered machine logs."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(table_path(tables_dir, "log_lines"))


def read_section_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official per-section results feed."""
    return spark.read.schema(SECTION_RESULTS_SCHEMA).parquet(
        table_path(tables_dir, "section_results")
    )
