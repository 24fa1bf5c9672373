"""Near-duplicate documents by SimHash, found with fuzzy keys from a Golay code.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most three bits, then at least two of the segments differ in at most one bit
each. The perfect binary Golay code has one codeword within three bits of any
23-bit word, so of two segments that differ in one bit, the codeword next to the
first lies within four bits of the second. Every fingerprint is therefore stored
under the codewords next to its segments, one key for each pair of segments, and
looked up under all codewords within four bits, at most six a segment. The join
tests the exact bit distance of what meets under a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.components import connected_components
from urnaflow.llm.fingerprints import fingerprint_texts
from urnaflow.llm.staging import cut

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code of length 23.
GENERATOR = 0b101011100011

#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Bits in which linked fingerprints may differ, at most, for the keys to find them all.
MAX_DISTANCE = 3


def _remainders() -> np.ndarray:
    """Remainder on division by the generator, for the upper 12 bits of a 23-bit word."""
    table = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        table ^= np.where(table >> bit & 1, GENERATOR << bit - 11, 0)
    return table


REMAINDERS = _remainders()


def _remainder(words: np.ndarray) -> np.ndarray:
    return REMAINDERS[words >> 11] ^ (words & 2047)


def _leaders() -> np.ndarray:
    """For each remainder, the only error of at most three bits that leaves it."""
    errors = [sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(23), n)]
    table = np.zeros(1 << 11, np.int64)
    table[_remainder(np.array(errors))] = errors
    return table


LEADERS = _leaders()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit word."""
    return (words ^ LEADERS[_remainder(words)]) >> 11


def nearby_codewords(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords nearest to each word or to it with one of `width` bits flipped; a mask leaves repeats out."""
    flips = np.array([0, *(1 << bit for bit in range(width))])
    found = np.sort(nearest_codeword(words[:, None] ^ flips), axis=1)
    return found, np.diff(found, axis=1, prepend=-1) != 0


def _keys(prints: np.ndarray, fuzzy: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `prints`, and a key of each; a row has one key for each pair of segments, or many if `fuzzy`."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    near = [nearby_codewords(part, width) for part, (_, width) in zip(parts, SEGMENTS, strict=True)] if fuzzy else []
    for n, (i, j) in enumerate(combinations(range(3), 2)):
        if not fuzzy:
            rows.append(np.arange(len(prints)))
            keys.append(n << 24 | nearest_codeword(parts[i]) << 12 | nearest_codeword(parts[j]))
            continue
        row, left = np.nonzero(near[i][1])
        pair, right = np.nonzero(near[j][1][row])
        row, left = row[pair], left[pair]
        rows.append(row)
        keys.append(n << 24 | near[i][0][row, left] << 12 | near[j][0][row, right])
    return np.concatenate(rows), np.concatenate(keys)


def golay_keys(prints: DataFrame, fuzzy: bool) -> DataFrame:
    """`key` and `fingerprint` for each key of the column `fingerprint`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.column(0).slice(at, 2000).to_numpy(zero_copy_only=False)
                rows, keys = _keys(part.astype(np.int64).view(np.uint64), fuzzy)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs `a` < `b` of the distinct values of `fingerprint` that differ in at most `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")
    stored = golay_keys(prints, fuzzy=False).withColumnRenamed("fingerprint", "a")
    sought = golay_keys(prints, fuzzy=True).withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    met = sought.join(stored.hint("shuffle_hash"), (sought["key"] == stored["key"]) & (F.col("a") < F.col("b")) & close)
    return met.select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of `docs`: `id_col`, `fingerprint` (16 hex digits)
    and `component_id`, the smallest id that can be reached. Texts that are null
    or without words have fingerprint zero and are linked like any other.
    Repeated rows stay repeated; rows without id can join a group but never name
    it, and have no component if no row of the group has an id.
    """
    prints = cut(fingerprint_texts(docs, id_col, text_col, shingle_words))
    firsts = cut(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    linked = connected_components(fingerprint_links(firsts, max_distance))
    groups = (
        linked.join(firsts, linked["node"] == firsts["fingerprint"])
        .groupBy("component")
        .agg(F.min("first").alias("component_id"))
    )
    linked = linked.join(groups, "component").select(F.col("node").alias("fingerprint"), "component_id")
    named = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select(id_col, digits.alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the near-duplicates of a document with a smaller id; of repeated rows with one id, all stay."""
    groups = near_duplicates(docs, id_col, text_col)
    return docs.join(groups.where(F.col(id_col) > F.col("component_id")).select(id_col), id_col, "left_anti").select(docs.columns)


def near_duplicate_groups(spark, tables: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
