"""Chat conversations as training windows of limited length.

A running sum of the turns' sizes cuts a conversation at turns. Every window
repeats the system turn and some of the turns before it, as context; only the
assistant turns that are new in a window count for the loss, so each is learnt
once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks of the template: before a turn's role, between role and text, after the text.
OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"

#: Beginnings of control strings, those of other common templates too, and how many backslashes part them.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|<?/?SYS>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|<?/?SYS>)")


def escape(text: str) -> str:
    """Text in which no control string stands: each gets a backslash after its first character."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def turn_size(text: str) -> int:
    """About how many tokens a turn takes: a quarter of its bytes, and its marks."""
    return len(text.encode("utf-8", "replace")) // 4 + 4


@dataclass
class Window:
    """One training example; `loss` has the start and end of each text to learn, in code points."""

    first_turn: int
    text: str = ""
    loss: list[int] = field(default_factory=list)
    new_turns: int = 0
    repeated_turns: int = 0

    def add(self, role: str, text: str, is_new: bool) -> None:
        head = f"{OPEN}{escape(role)}{MIDDLE}"
        body = escape(text)
        if is_new and role == "assistant":
            at = len(self.text) + len(head)
            self.loss += [at, at + len(body)]
        self.text += f"{head}{body}{CLOSE}"
        self.new_turns += is_new
        self.repeated_turns += not is_new


def windows_of(turns: Iterable[tuple[str, str]], budget: int, history: int) -> Iterator[Window]:
    """Cut a conversation's turns (role, text) into windows of about `budget` tokens.

    The first turn, if it is the system's, opens every window. Up to `history`
    tokens of the latest turns are repeated before the new ones. A turn that is
    longer than the budget stays whole and has a window of its own.
    """
    system, recent, window, size = None, [], None, 0
    for number, (role, text) in enumerate(turns):
        need = turn_size(text)
        if number == 0 and role == "system":
            system = role, text
        if window is None or (window.new_turns and size + need > budget):
            if window is not None:
                yield window
            window, size, context = Window(number), 0, []
            if system and number:
                size += turn_size(system[1])
                window.add(*system, False)
            for old in reversed(recent):
                more = turn_size(old[1])
                if sum(turn_size(x[1]) for x in context) + more > history or size + more + need > budget:
                    break
                context.append(old)
                size += more
            for old in reversed(context):
                window.add(*old, False)
        window.add(role, text, True)
        size += need
        if not (number == 0 and system):
            recent.append((role, text))
            while len(recent) > 1 and sum(turn_size(x[1]) for x in recent[1:]) >= history:
                recent.pop(0)
    if window is not None:
        yield window


def read_window(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted window, repeated ones included."""
    turns = [turn.split(MIDDLE, 1) for turn in text.split(CLOSE)[:-1]]
    return [(unescape(role.removeprefix(OPEN)), unescape(body)) for role, body in turns]


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of all conversations.

    `turns` has `conv_id`, `turn`, `role` and `text`. Returns `conv_id`, `window`
    (from 0), `text`, `loss` (start and end of each text to learn, in turn),
    `new_turns` and `repeated_turns`; the new turns stand last in the text. Null
    roles and texts are empty; turns with equal numbers go by role and text, null
    numbers first. Turns pass through a task in order, one window at a time, so a
    conversation may be of any length.
    """
    ordered = (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, part in by_conversation(batches):
            for number, window in enumerate(windows_of(((row[2], row[3]) for row in part), budget, history)):
                row = conversation, number, window.text, window.loss, window.new_turns, window.repeated_turns
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], kind) for value, kind in zip(row, WINDOW_TYPES.values(), strict=True)], list(WINDOW_TYPES)
                )

    return ordered.mapInArrow(
        run, "conv_id long, window long, text string, loss array<long>, new_turns long, repeated_turns long"
    )


WINDOW_TYPES = {
    "conv_id": pa.int64(), "window": pa.int64(), "text": pa.string(), "loss": pa.list_(pa.int64()),
    "new_turns": pa.int64(), "repeated_turns": pa.int64(),
}


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Group sorted rows by their first column, without holding a group."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    Returns `conv_id`, `n_turns`, `turns_sha256` (role, line feed, text and line
    feed of each turn once), `loss_chars` and `loss_sha256` (all texts to learn),
    and `formatted_chars`.
    """
    ordered = windows.select("conv_id", "window", "text", "loss", "new_turns").repartition("conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, part in by_conversation(batches):
            turns, learnt, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, text, loss, new in part:
                chars += len(text)
                for role, body in read_window(text)[-new:]:
                    turns.update(f"{role}\n{body}\n".encode("utf-8", "replace"))
                    n_turns += 1
                for first, end in zip(loss[::2], loss[1::2], strict=True):
                    body = unescape(text[first:end])
                    loss_chars += len(body)
                    learnt.update(body.encode("utf-8", "replace"))
            row = conversation, n_turns, turns.hexdigest(), loss_chars, learnt.hexdigest(), chars
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string() if isinstance(x, str) else pa.int64()) for x in row], names)

    return ordered.sortWithinPartitions("conv_id", "window").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
