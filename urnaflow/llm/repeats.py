"""Removal of long passages that occur more than once, copies within a text included.

A suffix array would sort every position of the corpus. Here only passages around
anchors are compared: an anchor is the position whose first bytes have the
smallest hash in a window, so equal passages have equal anchors. Passages that
start within a window before an anchor form a block with two names, that of the
bytes that all of them share, and that of all bytes that any of them covers. A
block whose shared bytes occur nowhere else holds no repeat; one whose covered
bytes occur elsewhere consists of repeats. What remains is split into smaller
blocks that are named and compared anew, down to single passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.llm import substrings
from urnaflow.llm.staging import cut

#: Starts of passages in a block, from the first comparison to the last.
BLOCK_STARTS = (128, 16, 1)

#: Bytes of text whose positions are named at once.
CHUNK_BYTES = 1_000_000

#: Bytes of blocks or spans that are sent to all executors, at most; for more, texts are shuffled.
MOST_SENT_BYTES = 128_000_000

#: Bytes that a row takes besides the numbers in its array, about.
ROW_BYTES = 48


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the bytes of their texts (the second column) and each one's length."""
    for batch in batches:
        texts, first, size = [], 0, 0
        for at, text in enumerate(batch.column(1)):
            texts.append(text.as_py().encode("utf-8", "replace") if text.is_valid else b"")
            size += len(texts[-1])
            if size >= CHUNK_BYTES or at == batch.num_rows - 1:
                lengths = np.array([len(x) for x in texts], np.int64)
                yield batch.slice(first, at + 1 - first), np.frombuffer(b"".join(texts), np.uint8), lengths
                texts, first, size = [], at + 1, 0


def _anchored(data: np.ndarray, grams: np.ndarray, starts: np.ndarray, lengths: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, anchor, and smallest and largest distance to it, of each run of passages with one anchor."""
    ends = np.repeat(starts + lengths, lengths)
    first = np.flatnonzero(np.arange(len(data)) + length <= ends)
    anchor = substrings.anchors(grams, BLOCK_STARTS[0])[first]
    run = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(run, len(first))[1:] - 1
    at = anchor[run]
    return np.searchsorted(starts + lengths, first[run], side="right"), at, at - first[last], at - first[run]


def _block_rows(rows: DataFrame, length: int, size: int, split: bool) -> DataFrame:
    """Blocks of `size` starts with their names.

    `rows` has `key` and `text`, and with `split` also `blocks`, those to be
    split. A block is one number: its anchor, and the smallest and largest
    distance of its starts from it (7 bits each).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, lengths in _chunks(batches):
            if not len(data):
                continue
            starts = np.cumsum(lengths) - lengths
            grams, names = substrings.block_names(data)
            if split:
                column = part.column(2)
                blocks = column.flatten().to_numpy(zero_copy_only=False)
                document = np.repeat(np.arange(len(lengths)), np.diff(column.offsets.to_numpy()))
                anchor, near, far = (blocks >> 14) + starts[document], blocks >> 7 & 127, blocks & 127
            else:
                document, anchor, near, far = _anchored(data, grams, starts, lengths, length)
            pieces = far // size - near // size + 1
            row = np.repeat(np.arange(len(anchor)), pieces)
            base = (near // size)[row] * size + size * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            document, anchor = document[row], anchor[row]
            near, far = np.maximum(near[row], base), np.minimum(far[row], base + size - 1)
            core = substrings.longer_names(names, anchor - base, length - size + 1)
            left = anchor - base - size + 1
            whole = (left >= starts[document]) & (anchor - base + length <= (starts + lengths)[document])
            cover = substrings.longer_names(names, np.where(whole, left, 0), length + size - 1) if whole.any() else core
            block = (anchor - starts[document]) << 14 | near << 7 | far
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(core.view(np.int64)), pa.array(cover.view(np.int64), mask=~whole),
                    part.column(0).take(pa.array(document)), pa.array(block),
                ],
                ["core", "cover", "key", "block"],
            )

    return rows.mapInArrow(run, "core long, cover long, key long, block long")


def _with_texts(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """`texts` joined with `found`, a key and an array, by key; a small `found` goes to the texts instead of being shuffled with them."""
    numbers = F.size(next(name for name in found.columns if name != "key")).cast("long")
    size = found.agg(F.sum(ROW_BYTES + 8 * numbers)).first()[0] or 0
    return texts.join(F.broadcast(found) if size <= MOST_SENT_BYTES else found.hint("shuffle_hash"), "key", how)


def repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """Where passages of `length` bytes that occur more than once start: `key`, `first` and `last`.

    `texts` has `key` and `text`.
    """
    rows, found = _block_rows(texts, length, BLOCK_STARTS[0], split=False), None
    for size, smaller in zip(BLOCK_STARTS, (*BLOCK_STARTS[1:], None), strict=True):
        # Kept apart from the join, so that Spark can split a very common passage over several tasks there.
        several = cut(rows.groupBy("core").count().where("count > 1").select("core"))
        shared = cut(rows.join(several, "core", "left_semi"))
        copies = shared.where("cover is not null").groupBy("cover").agg(
            F.count("*").alias("n"), F.min(F.struct("key", "block")).alias("one"), F.min("core").alias("core")
        ).where("n > 1")
        if smaller:
            copies = cut(copies)
            marked = shared.join(copies.select("cover", F.lit(True).alias("again")), "cover", "left")
        else:
            marked = shared.withColumn("again", F.lit(True))
        anchor, near, far = F.shiftright("block", 14), F.shiftright("block", 7).bitwiseAND(127), F.col("block").bitwiseAND(127)
        repeats = marked.where("again").select("key", (anchor - far).alias("first"), (anchor - near).alias("last"))
        found = repeats if found is None else found.union(repeats)
        if not smaller:
            return found
        # Passages of an open block may recur in a settled one, so one of each kind of those is split as well.
        open_blocks = marked.where("again is null")
        others = copies.join(open_blocks.select("core").distinct(), "core", "left_semi").select("one.*")
        blocks = cut(open_blocks.select("key", "block").union(others).groupBy("key").agg(F.collect_set("block").alias("blocks")))
        rows = _block_rows(_with_texts(texts, blocks), length, smaller, split=True)


def _merged(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joined spans of those that touch or overlap."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(end[order])
    opens = np.append(True, first[1:] > reach[:-1])
    return first[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(first) - 1)]


def _spans(found: DataFrame, length: int) -> DataFrame:
    """`key` and `spans`: starts and ends in turn of all bytes that repeated passages cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for runs in batch.column(1):
                packed = runs.values.to_numpy(zero_copy_only=False)
                first = packed >> 8
                spans.append(np.stack(_merged(first, first + (packed & 255) + length), axis=1).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.int64()))], ["key", "spans"])

    packed = F.shiftleft("first", 8).bitwiseOR(F.col("last") - F.col("first"))
    return found.groupBy("key").agg(F.collect_set(packed).alias("runs")).mapInArrow(run, "key long, spans array<long>")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a passage of `length` UTF-8 bytes found elsewhere too.

    Elsewhere is any other start, in the same or another document; passages don't
    cross documents, and are compared as they were before anything was removed.
    Returns one row per row of `docs`: `id_col`, `n_bytes`, `n_removed`, `n_spans`
    (removed runs) and `kept`, the bytes that remain, which may begin or end
    within a character. Null counts as an empty text. `length` is 383 to 641.
    """
    if not 383 <= length <= 641:
        raise ValueError("length must be 383 to 641 bytes")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    texts = docs.select(F.xxhash64(docs[id_col], text).alias("key"), text.alias("text"), docs[id_col].alias("id"))
    spans = cut(_spans(repeated_passages(texts.select("key", "text"), length), length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(0), batch.column(2), strict=True):
                data, at, kept = text.as_py().encode("utf-8", "replace"), 0, []
                cuts = spans.as_py() or []
                for first, end in zip(cuts[::2], cuts[1::2], strict=True):
                    kept.append(data[at:first])
                    at = end
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(cuts) // 2, kept))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), KEPT_TYPES, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(1), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    id_type = texts.schema["id"].dataType.simpleString()
    joined = _with_texts(texts, spans, "left").select("text", "id", "spans")
    schema = f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInArrow(run, schema).withColumnRenamed("id", id_col)


KEPT_TYPES = pa.int64(), pa.int64(), pa.int64(), pa.binary()


def documents_without_repeats(spark, tables: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
