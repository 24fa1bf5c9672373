"""The three log jobs, fused in memory or staged through Parquet.

* convert: delivered log lines -> raw events, one folder per state and round;
* extract: raw events -> vote events with context and vote numbers,
  partitioned by round, state and zone;
* calculate: vote events -> one statistics row per vote.

The fused plans feed reports directly. The staged jobs write each table to
the shared folder and read it back with its declared schema, as a data team
runs them; staging also cuts the lineage between jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile, workspace
from urnaflow.operators import episodes, metrics
from urnaflow.operators.sizing import broadcast_if_small, tasks_for
from urnaflow.operators.ingest import current_events, raw_events, remove_repeats
from urnaflow.sources.tables import (
    RAW_EVENT_COLUMNS,
    RAW_EVENTS_SCHEMA,
    STATISTICS_COLUMNS,
    VOTE_EVENT_COLUMNS,
    VOTE_EVENTS_SCHEMA,
    VOTE_STATISTICS_SCHEMA,
    read_log_lines,
)
from urnaflow.sources.versions import read_version, write_version

RAW_PARTITIONS = ("turno", "uf")
VOTE_PARTITIONS = ("turno", "uf", "zona")


def vote_events_of(
    log_lines: DataFrame,
    ties: str = "peers",
    on_miss: str = "blank",
    drop_round1_copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Vote events straight from delivered log lines.

    Only vote messages and context lines leave the scan. They are shuffled
    once on (file, second); the latest-delivery filter is a broadcast join
    with the per-file table, and repeat removal, per-second aggregation and
    the join back all reuse that partitioning.

    ``drop_round1_copies=True`` drops the lines of a round-1 folder's file
    when the same machine's file (same state, same name) has raw events in
    the round-2 folder, whose delivery covers both rounds. ``tasks``: those
    that lines are dealt to, by default as many as their number asks for.
    """
    line = F.col("line")
    candidates = log_lines.where(~fx.is_blank_line(line) & episodes.may_be_vote_relevant(line))
    events = current_events(log_lines, candidates)
    if drop_round1_copies:
        events = without_round1_copies(events, log_lines)
    tasks = tasks or tasks_for(log_lines)
    prepared = episodes.cluster_by_second(episodes.prepare_lines(events, on_miss=on_miss), tasks)
    return episodes.number_votes(remove_repeats(prepared, flags=(episodes.KIND,)), tasks, ties)


def round2_machines(log_lines: DataFrame) -> DataFrame:
    """(uf, machine) of the log files in round-2 folders that have raw events.

    One aggregate over the paths: a file has raw events when its latest
    delivery holds a line that isn't blank.
    """
    folder, delivered = fx.folder_of(F.col("path")), F.col("file_modified_at")
    in_round2 = fx.folder_is_valid(folder) & (fx.folder_part(folder, 1) == "2")
    files = log_lines.where(in_round2).groupBy("path").agg(
        F.max(delivered).alias("latest"),
        F.max(F.when(~fx.is_blank_line(F.col("line")), delivered)).alias("latest_with_text"),
    )
    machine = fx.base_name(F.col("path")).alias("machine")
    return files.where("latest = latest_with_text").select(fx.folder_part(folder, 2).alias("uf"), machine).distinct()


def with_copy_flag(rows: DataFrame, log_lines: DataFrame) -> DataFrame:
    """``rows`` (with ``log_file_name``) and ``is_copy``: the file is in a round-1
    folder, and the same machine's file in the state's round-2 folder covers both
    rounds.

    The machines are one row per file, broadcast when their checked size allows.
    """
    folder = fx.folder_of(F.col("log_file_name"))
    machines = round2_machines(log_lines).select(F.struct("uf", "machine").alias("_again"))
    this = F.struct(fx.folder_part(folder, 2).alias("uf"), fx.base_name(F.col("log_file_name")).alias("machine"))
    flagged = rows.join(broadcast_if_small(machines), this == F.col("_again"), "left")
    is_copy = (fx.folder_part(folder, 1) == "1") & F.col("_again").isNotNull()
    return flagged.withColumn("is_copy", is_copy).drop("_again")


def without_round1_copies(parsed: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Parsed lines minus round-1 files whose machine also has a round-2 file."""
    return with_copy_flag(parsed, log_lines).where("NOT is_copy").drop("is_copy")


def vote_statistics_of(
    log_lines: DataFrame,
    ties: str = "peers",
    on_miss: str = "blank",
    per_file: bool = False,
    complete_only: bool = False,
    drop_round1_copies: bool = False,
) -> DataFrame:
    """Vote statistics straight from delivered log lines, with the opt-in
    variants of vote cutting (``ties``, ``on_miss``, ``complete_only``,
    ``drop_round1_copies``) and grouping (``per_file``)."""
    tasks = tasks_for(log_lines)
    votes = vote_events_of(log_lines, ties, on_miss, drop_round1_copies, tasks)
    if complete_only:
        votes = episodes.complete_votes(votes, tasks)
    return metrics.vote_statistics(votes, per_file, tasks)


# Staged jobs.


def convert_logs(log_lines: DataFrame, out: str, folder: str | None = None) -> None:
    """Write raw events partitioned by round and state.

    With ``folder`` (such as '2_SP') only that folder's lines are converted
    and only its partition is replaced; every other folder's files stay.
    """
    if folder is None:
        write_version(raw_events(log_lines), out, RAW_PARTITIONS, ("log_file_name", "line_no"))
        return
    one = raw_events(log_lines.where(fx.folder_of(F.col("path")) == folder))
    partition = dict(zip(RAW_PARTITIONS, folder.split("_"), strict=True))
    write_version(one, out, RAW_PARTITIONS, ("log_file_name", "line_no"), partition)


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path, RAW_EVENTS_SCHEMA).select(*RAW_EVENT_COLUMNS)


def extract_votes(spark: SparkSession, raw_path: str, out: str, ties: str = "peers", on_miss: str = "blank") -> None:
    """Write vote events of the staged raw events, partitioned by round,
    state and zone, replacing the whole output."""
    subset = (
        "datetime timestamp_ntz, operation_label_2 string, operation string, "
        "uf string, turno string, log_file_name string, line_no bigint"
    )
    raw = read_version(spark, raw_path, subset).drop("turno")
    votes = episodes.vote_events(raw, ties=ties, on_miss=on_miss)
    write_version(votes, out, VOTE_PARTITIONS, ("log_file_name", "line_no"))


def read_vote_events(spark: SparkSession, path: str) -> DataFrame:
    """Vote events read back from the root of their partitioned tree.

    The declared schema keeps codes as text (zone '0007' stays '0007') and
    brings NULL partition values back as NULL.
    """
    return read_version(spark, path, VOTE_EVENTS_SCHEMA).select(*VOTE_EVENT_COLUMNS)


def calculate_statistics(spark: SparkSession, votes_path: str, out: str) -> None:
    """Write the vote statistics of the staged vote events."""
    votes = read_vote_events(spark, votes_path)
    write_version(metrics.vote_statistics(votes, tasks=tasks_for(votes)), out)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path, VOTE_STATISTICS_SCHEMA).select(*STATISTICS_COLUMNS)


def run_staged(spark: SparkSession, log_lines: DataFrame, root: str, until: str = "statistics") -> dict[str, str]:
    """Run convert, extract and calculate into ``root``; return table paths."""
    paths = {"raw_events": f"{root}/raw_events"}
    convert_logs(log_lines, paths["raw_events"])
    if until == "raw_events":
        return paths
    paths["vote_events"] = f"{root}/vote_events"
    extract_votes(spark, paths["raw_events"], paths["vote_events"])
    if until == "vote_events":
        return paths
    paths["vote_statistics"] = f"{root}/vote_statistics"
    calculate_statistics(spark, paths["vote_events"], paths["vote_statistics"])
    return paths


# Queries over a folder of delivered tables.


def raw_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events, written per state-round folder and read back."""
    paths = run_staged(spark, read_log_lines(spark, tables_dir), workspace.run_dir(spark, "raw_events"), "raw_events")
    return read_raw_events(spark, paths["raw_events"])


def vote_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote events, staged through raw events and read back."""
    paths = run_staged(spark, read_log_lines(spark, tables_dir), workspace.run_dir(spark, "vote_events"), "vote_events")
    return read_vote_events(spark, paths["vote_events"])


def vote_statistics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published vote statistics, from all three staged jobs."""
    paths = run_staged(spark, read_log_lines(spark, tables_dir), workspace.run_dir(spark, "vote_statistics"))
    return read_statistics(spark, paths["vote_statistics"])


def reingest_folder_table(spark: SparkSession, tables_dir: str, folder: str = "2_SP") -> DataFrame:
    """Raw events after converting everything and then ``folder`` again."""
    log_lines = read_log_lines(spark, tables_dir)
    out = f"{workspace.run_dir(spark, 'reingest')}/raw_events"
    convert_logs(log_lines, out)
    convert_logs(log_lines, out, folder=folder)
    return read_raw_events(spark, out)


# Reference SQL (DuckDB) for the three jobs, written independently of the
# DataFrame plans above with plain windows over each file. The tables are
# views named log_lines, log_archives and section_results. Each constant is
# a chain of common table expressions that later queries extend.

CURRENT_LINES_CTE = r"""
current_lines AS (
  SELECT DISTINCT l.path, l.line_no, l.line, l.file_modified_at
  FROM log_lines l
  JOIN (SELECT path, max(file_modified_at) AS latest FROM log_lines GROUP BY path) d
    ON l.path = d.path AND l.file_modified_at = d.latest
)"""

RAW_EVENTS_CTE = CURRENT_LINES_CTE + r""",
split_lines AS (
  SELECT path, line_no, line,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         list_transform(
           regexp_extract_all(regexp_replace(line, '\r$', ''), '(?:^|\t)("[^"]*"?|[^\t]*)', 1),
           lambda t: CASE WHEN starts_with(t, '"') THEN regexp_extract(t, '^"([^"]*)"?$', 1) ELSE t END
         ) AS f
  FROM current_lines
  WHERE line <> '' AND line <> chr(13)
),
raw_events AS (
  SELECT
    CASE WHEN regexp_full_match(f[1], '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(f[1], '%d/%m/%Y %H:%M:%S') END AS datetime,
    f[2] AS operation_label, f[3] AS some_id, f[4] AS operation_label_2,
    f[5] AS operation, f[6] AS operation_id,
    regexp_extract(folder, '^([^_]+)_([^_]+)$', 2) AS uf,
    regexp_extract(folder, '^([^_]+)_([^_]+)$', 1) AS turno,
    path AS log_file_name, line_no
  FROM split_lines
  WHERE regexp_full_match(folder, '[^_]+_[^_]+')
)"""

RAW_EVENTS_SQL = "WITH " + RAW_EVENTS_CTE + "\nSELECT * FROM raw_events"


def _own_value_sql(guard: str, pattern: str, on_miss: str = "blank") -> str:
    test = f"contains(operation, '{guard}')"
    if on_miss == "skip":
        test += f" AND regexp_matches(operation, '{pattern}')"
    return f"CASE WHEN {test} THEN regexp_extract(operation, '{pattern}', 1) END"


def _vote_events_cte(
    on_miss: str = "blank", ties: str = "peers", prefix: str = RAW_EVENTS_CTE, raw_table: str = "raw_events"
) -> str:
    owns = ",\n    ".join(
        f"{_own_value_sql(f.guard, f.pattern, on_miss)} AS own_{f.name}" for f in profile.CONTEXT_FIELDS
    )
    messages = ", ".join(f"'{m}'" for m in profile.VOTE_MESSAGES)
    if ties == "peers":
        frame = "PARTITION BY log_file_name ORDER BY tk RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    else:
        frame = "PARTITION BY log_file_name ORDER BY tk, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    carried = ",\n    ".join(
        f"arg_max(own_{f.name}, {{'t': tk, 'l': line_no}}) FILTER (WHERE own_{f.name} IS NOT NULL) "
        f"OVER ({frame}) AS {f.name}"
        for f in profile.CONTEXT_FIELDS
    )
    return prefix + f""",
context_lines AS (
  SELECT datetime, operation, log_file_name, line_no, uf,
    coalesce(date_diff('second', TIMESTAMP '1970-01-01 00:00:00', datetime), -9223372036854775807) AS tk,
    CASE WHEN operation = '{profile.CAST}' THEN 1 ELSE 0 END AS is_cast,
    {owns}
  FROM {raw_table}
  WHERE operation_label_2 IN ('VOTA', 'GAP')
),
carried AS (
  SELECT datetime, operation, log_file_name, line_no, uf, is_cast,
    sum(is_cast) OVER ({frame}) AS casts,
    {carried}
  FROM context_lines
),
vote_events AS (
  SELECT datetime, operation, log_file_name, line_no, modelo_urna, municipio, secao,
    CAST(casts - is_cast AS BIGINT) AS vote_local_id,
    nullif(turno, '') AS turno, uf, nullif(zona, '') AS zona
  FROM carried
  WHERE operation IN ({messages})
)"""


VOTE_EVENTS_CTE = _vote_events_cte()
VOTE_EVENTS_SQL = "WITH " + VOTE_EVENTS_CTE + "\nSELECT * FROM vote_events"


def _vote_statistics_cte(source_cte: str, per_file: bool = False, table: str = "vote_events") -> str:
    key = "turno, uf, zona, secao, vote_local_id" + (", log_file_name" if per_file else "")
    order = "datetime NULLS FIRST, log_file_name, line_no"
    okey = "{'n': datetime IS NOT NULL, 't': coalesce(datetime, TIMESTAMP '1970-01-01'), 'f': log_file_name, 'l': line_no}"
    phase = "CASE " + " ".join(
        "WHEN operation IN (" + ", ".join(f"'{m}'" for m in msgs) + f") THEN '{name}'"
        for name, msgs in profile.PHASES
    ) + " ELSE 'OTHER' END"
    extra = ",\n    log_file_name AS LOG_FILE_NAME" if per_file else ""
    return source_cte + f""",
gaps AS (
  SELECT *,
    date_diff('second', lag(datetime) OVER (PARTITION BY {key} ORDER BY {order}), datetime) AS gap,
    {phase} AS phase
  FROM {table}
),
vote_statistics AS (
  SELECT
    TRY_CAST(turno AS TINYINT) AS NR_TURNO, uf AS SG_UF, zona AS NR_ZONA, secao AS NR_SECAO,
    vote_local_id AS NR_SEQ_VOTO,
    count(*) FILTER (WHERE starts_with(operation, '{profile.ATTEMPT_PREFIX}')) AS NR_TENTATIVAS_BIOMETRIA,
    CASE WHEN count(*) FILTER (WHERE starts_with(operation, '{profile.ATTEMPT_PREFIX}')) > 0
         THEN NOT bool_or(operation = '{profile.MANUAL}') END AS IND_SUCESSO_BIOMETRIA,
    CAST(sum(gap) FILTER (WHERE phase = 'DIGITACAO') AS INTEGER) AS TEMPO_DIGITACAO,
    CAST(sum(gap) FILTER (WHERE phase = 'BIOMETRIA') AS INTEGER) AS TEMPO_BIOMETRIA,
    CAST(sum(gap) FILTER (WHERE phase = 'VOTO') AS INTEGER) AS TEMPO_VOTO,
    min(datetime) AS DT_INICIO_VOTO, max(datetime) AS DT_FIM_VOTO,
    arg_min(modelo_urna, {okey}) FILTER (WHERE modelo_urna IS NOT NULL) AS DS_MODELO_URNA,
    arg_min(municipio, {okey}) FILTER (WHERE municipio IS NOT NULL) AS NR_MUNICIPIO,
    CAST(sum(gap) FILTER (WHERE phase = 'DIGITACAO') + sum(gap) FILTER (WHERE phase = 'BIOMETRIA')
         + sum(gap) FILTER (WHERE phase = 'VOTO') AS INTEGER) AS TEMPO_TOTAL{extra}
  FROM gaps
  GROUP BY {key}
)"""


VOTE_STATISTICS_CTE = _vote_statistics_cte(VOTE_EVENTS_CTE)
VOTE_STATISTICS_SQL = "WITH " + VOTE_STATISTICS_CTE + "\nSELECT * FROM vote_statistics"

VOTE_STATISTICS_PER_FILE_SQL = (
    "WITH " + _vote_statistics_cte(VOTE_EVENTS_CTE, per_file=True) + "\nSELECT * FROM vote_statistics"
)
VOTE_STATISTICS_LINE_TIES_SQL = (
    "WITH " + _vote_statistics_cte(_vote_events_cte(ties="line")) + "\nSELECT * FROM vote_statistics"
)
VOTE_EVENTS_KEEP_CONTEXT_SQL = "WITH " + _vote_events_cte(on_miss="skip") + "\nSELECT * FROM vote_events"
_COMPLETE_CTE = VOTE_EVENTS_CTE + f""",
complete_votes AS (
  SELECT * FROM vote_events v WHERE (
    SELECT count(*) FILTER (WHERE o.operation = '{profile.CAST}') FROM vote_events o
    WHERE o.turno IS NOT DISTINCT FROM v.turno AND o.uf IS NOT DISTINCT FROM v.uf
      AND o.log_file_name = v.log_file_name AND o.vote_local_id = v.vote_local_id) = 1)"""
VOTE_STATISTICS_COMPLETE_ONLY_SQL = (
    "WITH " + _vote_statistics_cte(_COMPLETE_CTE, table="complete_votes") + "\nSELECT * FROM vote_statistics"
)
_DEDUP_RAW_CTE = RAW_EVENTS_CTE + r""",
raw_kept AS (
  SELECT * FROM raw_events r
  WHERE NOT (r.turno = '1' AND EXISTS (
    SELECT 1 FROM raw_events t WHERE t.turno = '2' AND t.uf = r.uf
      AND regexp_extract(t.log_file_name, '([^/]*)$', 1) = regexp_extract(r.log_file_name, '([^/]*)$', 1))))"""
VOTE_STATISTICS_DEDUP_COPIES_SQL = (
    "WITH "
    + _vote_statistics_cte(_vote_events_cte(prefix=_DEDUP_RAW_CTE, raw_table="raw_kept"))
    + "\nSELECT * FROM vote_statistics"
)


# Variant queries over a folder of delivered tables.


def vote_statistics_per_file_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote statistics with each machine log kept apart."""
    return vote_statistics_of(read_log_lines(spark, tables_dir), per_file=True)


def vote_statistics_line_ties_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote statistics with same-second lines taken one at a time."""
    return vote_statistics_of(read_log_lines(spark, tables_dir), ties="line")


def vote_statistics_complete_only_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote statistics over votes with exactly one recorded-vote line."""
    return vote_statistics_of(read_log_lines(spark, tables_dir), complete_only=True)


def vote_events_keep_context_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote events where a context line without a value keeps the old one."""
    return vote_events_of(read_log_lines(spark, tables_dir), on_miss="skip")


def vote_statistics_dedup_copies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote statistics without the round-1 copies of machines delivered after
    both rounds."""
    return vote_statistics_of(read_log_lines(spark, tables_dir), drop_round1_copies=True)


def vote_events_readback_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote events written partitioned by round, state and zone, read back
    from the root with the declared schema."""
    return vote_events_table(spark, tables_dir)
