"""Text log files against the same lines delivered as a table."""

import random
import re
from datetime import datetime

import pytest
from oracle import assert_same, data_dir
from urnaflow.plans import log_reports, vote_reports


def put(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def whole_lines(content):
    lines = re.split("\r\n|\r|\n", content.decode("iso-8859-1"))
    return lines if lines[-1] else lines[:-1]


LINE = '30/10/2022 08:00:00\tINFO\t00000001\tVOTA\t"Seção\tdez"\tF0\r\n'.encode("iso-8859-1")  # made up: a quoted field with a tab


def test_message_catalogue(spark):
    tables = data_dir("odd")
    assert assert_same(log_reports.message_catalogue_table(spark, tables), log_reports.MESSAGE_CATALOGUE_SQL, tables) > 0


def test_vote_sequences_cover_every_vote_once(spark, tables_dir):
    rows = vote_reports.vote_sequences_table(spark, tables_dir).collect()
    assert abs(sum(r.share for r in rows) - 1) < 1e-9 and len({r.sequence for r in rows}) == len(rows)
    assert any(r.complete for r in rows) and all(r.sequence.endswith("computado") for r in rows if r.complete)
