"""Small hand-built logs for the semantic tests.

All log content here is made up for the tests: machine ids, hashes and
messages follow the log format, not any real machine.
"""

from __future__ import annotations

import datetime as dt

from urnaflow import profile
from urnaflow.sources.tables import LOG_LINES_SCHEMA

CODES = {
    "WAIT": profile.WAIT,
    "TYPED": profile.TYPED,
    "TRY1": profile.TRY_MESSAGES[0],
    "TRY2": profile.TRY_MESSAGES[1],
    "TRY3": profile.TRY_MESSAGES[2],
    "TRY4": profile.TRY_MESSAGES[3],
    "MANUAL": profile.MANUAL,
    "ENABLED": profile.ENABLED,
    "CAST": profile.CAST,
}

HEADER = [
    ("07:00:00", "LOGD", "Início das operações do logd"),
    ("07:00:01", "GAP", "Modelo de Urna: UE2020"),
    ("07:00:02", "GAP", "Turno da UE: 2º turno"),
    ("07:00:03", "GAP", "Município: 00001"),
    ("07:00:04", "GAP", "Zona Eleitoral: 0001"),
    ("07:00:05", "GAP", "Seção Eleitoral: 0007"),
]

MODIFIED = dt.datetime(2022, 10, 31, 12, 0, tzinfo=dt.timezone.utc)


def line(time: str, app: str, message: str, n: int, day: str = "30/10/2022", machine: str = "00000001") -> str:
    return "\t".join([f"{day} {time}", "INFO", machine, app, CODES.get(message, message), f"{n:016X}"])


def at(seconds: int) -> str:
    """Local time ``seconds`` after 08:00:00."""
    t = dt.datetime(2022, 10, 30, 8, 0, 0) + dt.timedelta(seconds=seconds)
    return t.strftime("%H:%M:%S")


def log_rows(path: str, entries, header: bool = True, modified=MODIFIED) -> list[tuple]:
    """(path, line_no, line, file_modified_at) rows; entries are
    (time, app, message) with message codes from CODES allowed."""
    all_entries = (HEADER if header else []) + list(entries)
    return [(path, i, line(t, a, m, i), modified) for i, (t, a, m) in enumerate(all_entries)]


def raw_rows(path: str, lines: list[str], modified=MODIFIED) -> list[tuple]:
    return [(path, i, text, modified) for i, text in enumerate(lines)]


def frame(spark, rows):
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


# The golden log: four votes of one section.
GOLDEN = [
    ("08:00:00", "VOTA", "WAIT"),
    ("08:00:10", "VOTA", "TYPED"),
    ("08:00:12", "VOTA", "TRY1"),
    ("08:00:15", "VOTA", "ENABLED"),
    ("08:00:45", "VOTA", "CAST"),
    ("08:00:50", "VOTA", "WAIT"),
    ("08:01:20", "VOTA", "TYPED"),
    ("08:01:22", "VOTA", "TRY1"),
    ("08:01:30", "VOTA", "TRY2"),
    ("08:01:38", "VOTA", "TRY3"),
    ("08:01:46", "VOTA", "TRY4"),
    ("08:01:55", "VOTA", "MANUAL"),
    ("08:02:20", "VOTA", "ENABLED"),
    ("08:02:30", "VOTA", "Tecla pressionada"),
    ("08:03:00", "VOTA", "CAST"),
    ("08:03:00", "VOTA", "WAIT"),
    ("08:03:30", "VOTA", "TYPED"),
    ("08:03:34", "VOTA", "ENABLED"),
    ("08:04:00", "VOTA", "CAST"),
    ("08:04:05", "VOTA", "WAIT"),
]
