"""Benchmark items that stand in documents, found by SimHash of item-sized windows.

A window has as many words as an item, or all words of a shorter document.
Windows that share too few shingles with the items to reach the similarity asked
for are left out; the others get a 128-bit SimHash. A table of fingerprint blocks finds every item within the
radius: of ten blocks, one differs in at most a tenth of the radius, so items are
stored under all block values that near. Whatever it finds is verified by the
weighted similarity of the shingles, repeats counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A to Z and blanks out ASCII punctuation and controls, so words lie between the blanks.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: First bit and width of the blocks in each of a fingerprint's two 64-bit words.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))

#: Bits in which an item may differ from a window's fingerprint, at most, to be found.
RADIUS = 29

#: Odd factor that makes one number out of those of a shingle's words.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES).split()


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _shingles(numbers: np.ndarray, width: int) -> np.ndarray:
    """One number for each run of `width` words; 0 where a word's number is 0."""
    size = len(numbers) - width + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    parts = [numbers[at : at + size] for at in range(width)]
    total = reduce(lambda a, b: a * FACTOR + b, parts)
    return np.where(np.logical_and.reduce([part != 0 for part in parts]), _mixed(total) | np.uint64(1), np.uint64(0))


def simhash(windows: np.ndarray) -> np.ndarray:
    """Two 64-bit words for each row of shingles: the bits that are set in over half of the shingles' hashes."""
    hashes = np.stack([_mixed(windows), _mixed(windows + FACTOR)], axis=-1)
    bits = np.unpackbits(hashes.view(np.uint8), axis=-1, bitorder="little")
    most = 2 * bits.sum(axis=1, dtype=np.int64) > windows.shape[1]
    return np.packbits(most, axis=-1, bitorder="little").view(np.uint64)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    """The ten block values of each fingerprint."""
    parts = [fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1) for at, width in BLOCKS]
    return np.concatenate(parts, axis=1).astype(np.int64)


def similarity(a: Counter, b: Counter) -> float:
    """Shared shingles over all shingles, each with the number of times it occurs."""
    return (a & b).total() / max(1, (a | b).total())


class ItemIndex:
    """Benchmark items by their shingles and by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str | None]], shingle_words: int, least: float):
        self.least = least
        self.numbers: dict[bytes, int] = {}
        self.items, self.sizes, self.known = [], {}, {}
        self.table: dict[tuple[int, int, int], list[int]] = {}
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            width = min(shingle_words, len(words))
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
            shingles = _shingles(np.array([self.numbers[word] for word in words], np.uint64), width)
            fingerprint = simhash(shingles[None, :])
            for block, value in enumerate(_blocks(fingerprint)[0].tolist()):
                for n in range(RADIUS // (2 * len(BLOCKS)) + 1):
                    for bits in combinations(range(BLOCKS[block // 2][1]), n):
                        self.table.setdefault((len(words), block, value ^ sum(1 << b for b in bits)), []).append(len(self.items))
            self.items.append((item, fingerprint[0], Counter(shingles.tolist())))
            self.sizes.setdefault(width, set()).add(len(shingles))
            self.known.setdefault(width, set()).update(shingles.tolist())
        self.known = {width: np.array(sorted(found), np.uint64) for width, found in self.known.items()}

    def candidates(self, size: int, fingerprints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each fingerprint's row with each item of `size` words within the radius."""
        for row, values in enumerate(_blocks(fingerprints).tolist()):
            met = {k for block, value in enumerate(values) for k in self.table.get((size, block, value), ())}
            for k in sorted(met):
                if np.bitwise_count(self.items[k][1] ^ fingerprints[row]).sum() <= RADIUS:
                    yield row, k

    def search(self, documents: list[list[bytes]]) -> Iterator[tuple[int, int, float, int, int]]:
        """Document, item, similarity, first word and number of words of each item's best window in each document."""
        lengths = np.array([len(words) for words in documents], np.int64)
        number = self.numbers.get
        numbers = np.fromiter((number(word, 0) for words in documents for word in words), np.uint64, lengths.sum())
        starts = np.cumsum(lengths) - lengths
        for width, known in self.known.items():
            shingles = _shingles(numbers, width)
            nonzero = np.flatnonzero(shingles)
            at = nonzero[known[np.minimum(np.searchsorted(known, shingles[nonzero]), len(known) - 1)] == shingles[nonzero]]
            owner = np.searchsorted(starts, at, side="right") - 1
            inside = at + width <= starts[owner] + lengths[owner]
            at, owner = at[inside], owner[inside]
            for document in np.unique(owner):
                hits = at[owner == document] - starts[document]
                part = numbers[starts[document] : starts[document] + lengths[document]]
                yield from ((int(document), *found) for found in self._best_windows(part, hits, width))

    def _best_windows(self, numbers: np.ndarray, hits: np.ndarray, width: int) -> Iterator[tuple[int, float, int, int]]:
        runs = _shingles(numbers, width)
        # Shingles with a word that no item has get numbers of their own.
        odd = runs == 0
        runs = np.where(odd, np.arange(len(runs), dtype=np.uint64) * np.uint64(2), runs)
        is_hit = np.zeros(len(runs) + 1, np.int64)
        is_hit[hits + 1] = 1
        before = np.cumsum(is_hit)
        best: dict[int, tuple[float, int, int]] = {}
        for size in self.sizes[width]:
            if size > len(runs):
                # The document is shorter than the item, so all of it is the window.
                if before[-1] >= self.least * size:
                    for _, k in self.candidates(size + width - 1, simhash(runs[None, :])):
                        found = similarity(Counter(runs.tolist()), self.items[k][2])
                        if found >= self.least and found > best.get(k, (0,))[0]:
                            best[k] = found, 0, len(numbers)
                continue
            shared = before[size:] - before[: len(before) - size]
            firsts = np.flatnonzero(shared >= self.least * size)
            for at in range(0, len(firsts), 500):
                windows = runs[firsts[at : at + 500, None] + np.arange(size)]
                for row, k in self.candidates(size + width - 1, simhash(windows)):
                    found = similarity(Counter(windows[row].tolist()), self.items[k][2])
                    if found >= self.least and found > best.get(k, (0,))[0]:
                        best[k] = found, int(firsts[at + row]), size + width - 1
        for k, found in sorted(best.items()):
            yield self.items[k][0], *found


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least_similarity: float = 0.8, items_per_pass: int = 5000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Benchmark items that stand in documents, whole or nearly so.

    Returns a row per document row and item found: `id_col`, `item_id`,
    `similarity`, `first_word` and `n_words` of the most similar window, the
    first one on ties. Texts are compared in lower case without punctuation.
    Null, empty and wordless texts match nothing; an item with fewer words than
    a shingle is one shingle of all its words. The documents are read once for
    each `items_per_pass` items, which is all that executors hold of them.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, similarity double, first_word long, n_words long"
    ordered = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    passes = max(1, -(-ordered.count() // items_per_pass))

    def matches(part: int) -> DataFrame:
        chosen = ordered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow().sort_by("item_id")
        items = list(zip(*(column.to_pylist() for column in chosen.columns), strict=True))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, shingle_words, least_similarity)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    found = list(index.search([words_of(text) for text in part.column(1).to_pylist()]))
                    if found:
                        document, *columns = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(document)), *map(pa.array, columns)],
                            ["id", "item_id", "similarity", "first_word", "n_words"],
                        )

        return rows.mapInArrow(run, schema)

    return reduce(DataFrame.union, map(matches, range(passes))).withColumnRenamed("id", id_col)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    found = benchmark_matches(docs, benchmark, id_col=id_col, text_col=text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def leaked_benchmark_items(spark, tables: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return benchmark_matches(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
