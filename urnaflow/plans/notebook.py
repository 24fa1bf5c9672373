"""Per-file context from early context lines, and the labelled vote log.

Unlike the vote-events job, which carries context line by line, this path
reads a file's context once, from the first context lines written after the
first round's start, and stamps it on every vote line of the file. Voters
are told apart by an alternating label on the lines that open each attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile, workspace
from urnaflow.operators import ingest
from urnaflow.operators.scans import Running, scan_lines
from urnaflow.operators.sizing import broadcast_if_small
from urnaflow.plans.pipeline import RAW_EVENTS_CTE
from urnaflow.sources import sinks
from urnaflow.sources.tables import read_log_lines

FILE = "log_file_name"
FIELDS = tuple(f.name for f in profile.FILE_CONTEXT_FIELDS)


def is_file_context_line() -> Column:
    op = F.col("operation")
    words = F.lit(False)
    for w in profile.FILE_CONTEXT_WORDS:
        words = words | op.contains(w)
    after = F.col("datetime") > F.lit(profile.FILE_CONTEXT_AFTER).cast("timestamp_ntz")
    return (F.col("operation_label_2") == profile.CONTEXT_APP) & after & words


def file_context(events: DataFrame) -> DataFrame:
    """One row per file with raw events: its state and five context values.

    Per field, the value comes from the context line with the lowest line
    number naming it; NULL when there is none, the pattern misses, or the
    value is ''. Lines that ``events`` repeats change nothing, so they needn't
    be removed first: only one row per file and task is shuffled.
    """
    op = F.col("operation")
    ctx = F.when(is_file_context_line(), F.lit(True))
    aggs = []
    for f in profile.FILE_CONTEXT_FIELDS:
        line = F.when(ctx & op.contains(f.guard), F.col("line_no"))
        aggs.append(F.min_by(F.regexp_extract(op, f.pattern, 1), line).alias(f"_{f.name}"))
    per_file = events.groupBy(FILE).agg(F.first("uf").alias("uf"), *aggs)
    return per_file.select(
        FILE, "uf", *[F.when(F.col(f"_{n}") != "", F.col(f"_{n}")).alias(n) for n in FIELDS]
    )


def file_context_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_context(ingest.current_events(read_log_lines(spark, tables_dir)))


FILE_CONTEXT_CTE = RAW_EVENTS_CTE + """,
ctx_lines AS (
  SELECT * FROM raw_events
  WHERE operation_label_2 = 'GAP' AND datetime > TIMESTAMP '2022-10-02 00:00:00' AND ("""
FILE_CONTEXT_CTE += " OR ".join(f"contains(operation, '{w}')" for w in profile.FILE_CONTEXT_WORDS) + ")),\n"
FILE_CONTEXT_CTE += "file_context AS (\n  SELECT f.log_file_name, any_value(f.uf) AS uf"
for _f in profile.FILE_CONTEXT_FIELDS:
    FILE_CONTEXT_CTE += (
        f",\n    nullif((SELECT regexp_extract(c.operation, '{_f.pattern}', 1) FROM ctx_lines c "
        f"WHERE c.log_file_name = f.log_file_name AND contains(c.operation, '{_f.guard}') "
        f"ORDER BY c.line_no LIMIT 1), '') AS {_f.name}"
    )
FILE_CONTEXT_CTE += "\n  FROM raw_events f GROUP BY f.log_file_name)"
FILE_CONTEXT_SQL = "WITH " + FILE_CONTEXT_CTE + "\nSELECT * FROM file_context"


def labelled_log(log_lines: DataFrame) -> DataFrame:
    """Vote lines stamped with their file's context and a voter label.

    WAIT lines are labelled 1, 2, 1, ... in line order per file; a line
    takes the label of the last WAIT at or before it, which follows from the
    number of WAITs so far (a two-level scan, so no task holds a whole file).
    A line whose line hash equals that of k labelled WAIT lines of its file
    appears once per such WAIT, with its label, as a join on the hash would give.
    """
    op = F.col("operation")
    columns = (FILE, "line_no", "datetime", "operation", "operation_id", "uf")
    votes = ingest.raw_events(log_lines, keep=fx.is_vote_message(op), columns=columns)
    counted = scan_lines(votes, [FILE], [Running("_waits", "sum", fx.is_wait(op).cast("int"))])
    label = F.when(F.col("_waits") > 0, (F.col("_waits") - 1) % 2 + 1).cast("int")
    lines = counted.select(*columns, label.alias("_carried"))
    wait_hashes = lines.where(fx.is_wait(op) & F.col("operation_id").isNotNull()).select(
        FILE, "operation_id", F.col("_carried").alias("_hash_label")
    )
    by_hash = lines.join(wait_hashes, [FILE, "operation_id"], "left")
    context = file_context(ingest.current_events(log_lines)).drop("uf")
    stamped = by_hash.join(broadcast_if_small(context), FILE, "left")
    return stamped.select(*columns, *FIELDS[:4], "turno", F.coalesce("_hash_label", "_carried").alias("op_id"))


def export_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text with a header."""
    df.write.mode("overwrite").option("sep", "\t").option("header", True).csv(path)


def labelled_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled log, computed once and exported as TSV to the shared folder."""
    out = f"{workspace.run_dir(spark, 'labelled_log')}/labelled_log"
    sinks.overwrite_parquet(labelled_log(read_log_lines(spark, tables_dir)), out)
    labelled = spark.read.parquet(out)
    export_tsv(labelled, f"{out}.tsv")
    return labelled


_WAIT = profile.WAIT
LABELLED_LOG_SQL = "WITH " + FILE_CONTEXT_CTE + f""",
vl AS (SELECT * FROM raw_events WHERE operation IN ({", ".join(f"'{m}'" for m in profile.VOTE_MESSAGES)})),
waits AS (
  SELECT log_file_name, line_no, operation_id,
    CAST((row_number() OVER (PARTITION BY log_file_name ORDER BY line_no) - 1) % 2 + 1 AS INTEGER) AS label
  FROM vl WHERE operation = '{_WAIT}'),
carried AS (
  SELECT v.*, (SELECT w.label FROM waits w WHERE w.log_file_name = v.log_file_name AND w.line_no <= v.line_no
               ORDER BY w.line_no DESC LIMIT 1) AS carried
  FROM vl v),
hashed AS (
  SELECT c.*, w.label AS hash_label FROM carried c
  LEFT JOIN waits w ON w.log_file_name = c.log_file_name AND w.operation_id = c.operation_id)
SELECT h.log_file_name, h.line_no, h.datetime, h.operation, h.operation_id, h.uf,
  x.modelo_urna, x.municipio, x.zona, x.secao, x.turno, coalesce(h.hash_label, h.carried) AS op_id
FROM hashed h LEFT JOIN file_context x ON x.log_file_name = h.log_file_name"""
