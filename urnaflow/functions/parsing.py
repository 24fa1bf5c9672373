"""Column expressions that turn raw log text into typed fields.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One tab-separated field: a field starting with '"' runs to the next '"' (or
# the end of the line), tabs included; any other field runs to the next tab. Each
# field follows a tab, so the line is read with one put before it.
_FIELD_TOKEN = r'\t("[^"]*"?|[^\t]*)'
_QUOTED_BODY = r'^"([^"]*)"?$'
_LOG_TIME_WITH_OFFSET = "dd/MM/yyyy HH:mm:ss Z"
_FOLDER = r"^(.*)/[^/]*$"
_FOLDER_PARTS = r"^([^_]+)_([^_]+)$"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank_line(line: Column) -> Column:
    """True for an empty line, or one holding only a carriage return."""
    return (line == "") | (line == "\r")


def split_fields(body: Column) -> Column:
    """Array of the line's fields, quotes removed from quoted fields.

    Lines without a quote take a plain split at tabs; only the rare line
    holding a '"' goes through the tokenizing regular expression.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit("\t"), body), F.lit(_FIELD_TOKEN), 1)
    unquoted = F.transform(
        tokens,
        lambda t: F.when(t.startswith('"'), F.regexp_extract(t, _QUOTED_BODY, 1)).otherwise(t),
    )
    return F.when(body.contains('"'), unquoted).otherwise(F.split(body, "\t", -1))


def tab_field_count(body: Column) -> Column:
    """Number of fields when the line is split at every tab."""
    return F.size(F.split(body, "\t", -1))


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 on the zone-less clock."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_log_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` as a zone-less timestamp; NULL if invalid.

    The text is parsed as an instant at offset +0000 and placed on the
    zone-less clock by whole seconds from 1970, so the result does not depend
    on the session time zone.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(_LOG_TIME_WITH_OFFSET))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch_ntz())


def folder_of(path: Column) -> Column:
    """The path before its last '/', or '' when there is none."""
    return F.regexp_extract(path, _FOLDER, 1)


def folder_is_valid(folder: Column) -> Column:
    """True when the folder splits at '_' into exactly two non-empty parts."""
    return folder.rlike(_FOLDER_PARTS)


def folder_part(folder: Column, i: int) -> Column:
    """Part ``i`` (1 = round, 2 = state) of a ``{round}_{state}`` folder."""
    return F.when(folder_is_valid(folder), F.regexp_extract(folder, _FOLDER_PARTS, i))


def path_decoded(text: Column) -> Column:
    """Text from a URL-encoded path, where a plus sign stands for itself."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def base_name(path: Column) -> Column:
    """The path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, NULL if either is NULL.

    Works on zone-less timestamps without going through the session zone.
    """
    return F.timestamp_diff("SECOND", earlier, later)
