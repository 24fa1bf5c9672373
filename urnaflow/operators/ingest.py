"""From delivered log lines to typed raw events.

A log file may be delivered more than once under one path; only its latest
delivery counts, and a row read twice counts once. Each remaining line is
split into its six fields and stamped with the state and round of its
folder. Lines that cannot be used cleanly are reported, not silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow.operators.sizing import broadcast_if_small
from urnaflow.sources.tables import RAW_EVENT_COLUMNS


def latest_delivery_keys(log_lines: DataFrame) -> DataFrame:
    """(path, file_modified_at) of each path's latest delivery.

    A partial aggregate over two columns: one row per path leaves the shuffle.
    """
    return log_lines.groupBy("path").agg(F.max("file_modified_at").alias("file_modified_at"))


def keep_latest(
    rows: DataFrame,
    log_lines: DataFrame,
    path_col: str = "path",
    flags: tuple[str, ...] = (),
) -> DataFrame:
    """``rows`` that belong to their path's latest delivery, repeats removed.

    ``rows`` are derived from ``log_lines`` row by row (parsed, filtered) and
    keep ``path_col``, ``line_no`` and ``file_modified_at``. The latest-delivery
    table has one row per file, so it is broadcast when its checked size
    allows. Repeat removal shuffles on (path, line_no), which spreads even a
    very large file over many tasks; filter ``rows`` first so that only the
    lines a job needs are shuffled.

    Rows equal in path, line_no and file_modified_at are full copies, so
    repeats are removed by grouping on the whole row: a hash aggregate that
    reuses any partitioning the rows already have on some of their columns.
    Integer ``flags`` columns are aggregated (copies agree on them) rather
    than grouped, so a later filter on a flag stays above the shuffle and
    plans that branch on the flag share one exchange.
    """
    latest = broadcast_if_small(latest_delivery_keys(log_lines)).withColumnRenamed("path", path_col)
    current = rows.join(latest, [path_col, "file_modified_at"], "left_semi")
    return remove_repeats(current, flags)


def remove_repeats(rows: DataFrame, flags: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with full copies removed: a hash aggregate on the whole row,
    which reuses any partitioning the rows have on some of their columns.
    Integer ``flags`` columns are aggregated rather than grouped (see
    ``keep_latest``)."""
    if not flags:
        return rows.distinct()
    keys = [c for c in rows.columns if c not in flags]
    return rows.groupBy(*keys).agg(*[F.max(f).alias(f) for f in flags]).select(*rows.columns)


def latest_deliveries(log_lines: DataFrame, keep: Column | None = None) -> DataFrame:
    """Rows of each path's latest delivery, a row repeated in full counted once."""
    rows = log_lines if keep is None else log_lines.where(keep)
    return keep_latest(rows, log_lines)


def delivery_files(log_lines: DataFrame) -> DataFrame:
    """One row per path: its latest delivery time and, from its folder,
    whether the folder is ``{round}_{state}`` and its round and state.

    Everything derived from the path is computed here, once per file, not
    on every line.
    """
    folder = fx.folder_of(F.col("path"))
    return latest_delivery_keys(log_lines).select(
        "path",
        "file_modified_at",
        fx.folder_is_valid(folder).alias("folder_ok"),
        fx.folder_part(folder, 1).alias("turno"),
        fx.folder_part(folder, 2).alias("uf"),
    )


def parse_fields(lines: DataFrame) -> DataFrame:
    """The six fields of each (path, line_no, line) row; other input
    columns (such as ``file_modified_at``) are carried along.

    Fields past the sixth are dropped and missing ones are NULL; the time is
    parsed as zone-less local time, NULL when invalid.
    """
    extra = [c for c in lines.columns if c not in ("line_no", "line")]
    staged = lines.select(
        *extra, "line_no", fx.split_fields(fx.strip_carriage_return(F.col("line"))).alias("_f")
    )

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    return staged.select(
        fx.parse_log_time(field(0)).alias("datetime"),
        field(1).alias("operation_label"),
        field(2).alias("some_id"),
        field(3).alias("operation_label_2"),
        field(4).alias("operation"),
        field(5).alias("operation_id"),
        "line_no",
        *extra,
    )


def current_events(
    log_lines: DataFrame, lines: DataFrame | None = None, keep: Column | None = None
) -> DataFrame:
    """Parsed lines of each path's latest delivery in a well-named folder,
    with state and round, before repeat removal.

    ``lines`` is a pre-filtered subset of ``log_lines`` (default: all
    non-blank lines); ``keep`` is a condition on raw-event columns. The
    per-file table is joined by broadcast when its checked size allows, so
    parsing, the latest-delivery filter and ``keep`` all run before any
    shuffle of lines.
    """
    if lines is None:
        lines = log_lines.where(~fx.is_blank_line(F.col("line")))
    files = delivery_files(log_lines).where(F.col("folder_ok")).drop("folder_ok")
    parsed = parse_fields(lines.where(~fx.is_blank_line(F.col("line"))))
    joined = parsed.join(broadcast_if_small(files), ["path", "file_modified_at"])
    events = joined.withColumnRenamed("path", "log_file_name")
    return events if keep is None else events.where(keep)


def usable_line(line: Column, path: Column) -> Column:
    """A line that becomes a raw event: not blank, in a well-named folder."""
    return ~fx.is_blank_line(line) & fx.folder_is_valid(fx.folder_of(path))


def raw_events(
    log_lines: DataFrame, keep: Column | None = None, columns: tuple[str, ...] = RAW_EVENT_COLUMNS
) -> DataFrame:
    """Typed raw events of the latest deliveries, a line read twice counted
    once.

    ``keep`` is a condition on raw-event columns; it is applied before any
    shuffle, so a job that needs few lines moves few. Repeats are told by file,
    line number and delivery, so only these and the ``columns`` asked for are
    shuffled to remove them.
    """
    events = current_events(log_lines, keep=keep)
    wanted = dict.fromkeys([*columns, "log_file_name", "line_no", "file_modified_at"])
    return events.select(*wanted).distinct().select(*columns)


def reject_reason(line: Column, path: Column) -> Column:
    """Why a non-blank line cannot be used cleanly, NULL when it can.

    The first reason that applies: 'folder' for a folder that is not
    ``{round}_{state}``, 'fields' for a line without exactly six tab-separated
    fields, 'date' for a first field that is not a valid time.
    """
    body = fx.strip_carriage_return(line)
    first = F.get(fx.split_fields(body), 0)
    return (
        F.when(~fx.folder_is_valid(fx.folder_of(path)), F.lit("folder"))
        .when(fx.tab_field_count(body) != 6, F.lit("fields"))
        .when(fx.parse_log_time(first).isNull(), F.lit("date"))
    )


def ingest_rejects(log_lines: DataFrame) -> DataFrame:
    """(path, line_no, reason) of each rejected line of the latest deliveries."""
    reason = reject_reason(F.col("line"), F.col("path"))
    lines = log_lines.where(~fx.is_blank_line(F.col("line")))
    reasons = lines.select("path", "line_no", "file_modified_at", reason.alias("reason")).where("reason is not null")
    return keep_latest(reasons, log_lines).select("path", "line_no", "reason")
