"""64-bit SimHash fingerprints of texts, from hashes of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

#: Bytes of A to Z in lower case, all others as they are.
LOWER = bytes(range(256)).lower()

#: For each byte value, its eight bits spread over the eight byte lanes of a 64-bit word.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def shingle_hashes(text: str | None, shingle_words: int) -> list[int]:
    """XXH64 (seed 42) of each run of `shingle_words` words, repeats included.

    Words lie between ASCII white space and are lower-cased in A to Z. A text
    with fewer words has one shingle of all its words, one without words none.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return []
    line = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return [digest(line, 42)]
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [start - 1 for start in starts[shingle_words:]] + [len(line)]
    return [digest(line[a:b], 42) for a, b in zip(starts, ends, strict=False)]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of hashes, the word whose bits are set in over half of the run.

    Bits are counted in byte lanes, over at most 255 hashes at a time; an
    empty run gives zero.
    """
    result = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return result
    counts = lengths[full]
    starts = np.cumsum(counts) - counts
    pieces = -(-counts // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for octet in range(8):
        lanes = np.add.reduceat(LANES[octets[:, octet]], cuts)
        bits = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        high = np.packbits(2 * bits > counts[:, None], axis=1, bitorder="little").ravel()
        result[full] |= high.astype(np.uint64) << np.uint64(8 * octet)
    return result


def fingerprint_texts(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per row of `docs`: `id_col` and `fingerprint` (the 64 bits as a signed long)."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [np.array(shingle_hashes(text.as_py(), shingle_words), np.uint64) for text in part.column(1)]
                prints = majority_bits(np.concatenate(found), np.array([len(x) for x in found], np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, fingerprint long").withColumnRenamed("id", id_col)
