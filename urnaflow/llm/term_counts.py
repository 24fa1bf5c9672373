"""Count terms per group of documents by packing them into machine words.

A term is a run of letters A to Z or characters beyond ASCII, so in UTF-8 it is
a run of bytes from a fixed set, and no byte of it is zero. Terms of up to eight
bytes become one unsigned 64-bit word, those of up to sixteen two words; both are
sorted by radix and counted as runs. Longer terms are sorted as bytes, in buckets
by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: For each byte, the byte as part of a term (A to Z in lower case), or 0.
TERM_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 0 for b in range(256)], np.uint8)

#: Bytes of text that are counted at a time; a longer text is taken alone.
CHUNK_BYTES = 8 << 20

#: Groups that are counted at a time: they are sorted as one 16-bit digit.
CHUNK_GROUPS = 1 << 16


def radix_order(words: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """The stable order of unsigned `words`, sorted by 16 bits at a time from the lowest on; ties as in `order`."""
    order = np.arange(len(words)) if order is None else order
    for shift in range(0, 8 * words.itemsize, 16):
        digits = (words >> np.array(shift, words.dtype)).astype(np.uint16)
        if len(digits) and (digits != digits[0]).any():
            order = order[np.argsort(digits[order], kind="stable")]
    return order


def term_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of `data` start and end; no term reaches over one of the `offsets`."""
    part = data != 0
    starts, ends = part.copy(), np.append(part, False)
    starts[1:] &= ~part[:-1]
    ends[1:], ends[0] = part & ~np.append(part[1:], False), False
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    borders = borders[part[borders] & part[borders - 1]]
    starts[borders], ends[borders] = True, True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _runs(keys: list[np.ndarray], order: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First member, length and number of different owners of each run of equal `keys` in `order`."""
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    changes = new.copy()
    changes[1:] |= owner[order[1:]] != owner[order[:-1]]
    return order[first], np.diff(first, append=len(order)), np.add.reduceat(changes.astype(np.int64), first)


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of the texts that lie in `data` between `offsets`, counted in each of the `groups` of texts.

    Yields groups, terms, occurrences and numbers of texts, for each class of term length.
    """
    data = TERM_BYTES[data]
    starts, ends = term_places(data, offsets)
    if not len(starts):
        return
    lengths, text = ends - starts, np.searchsorted(offsets, starts, side="right") - 1
    group = groups[text].astype(np.uint16)
    width, longest = 8, int(lengths.max())
    padded = np.append(data, np.zeros(2 * max(8, longest), np.uint8))
    while width < 2 * longest:
        chosen = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 8 else 0)))
        if len(chosen):
            octets = np.lib.stride_tricks.sliding_window_view(padded, width)[starts[chosen]]
            octets[np.arange(width) >= lengths[chosen, None]] = 0
            terms = octets.view(f"S{width}").ravel()
            if width <= 16:
                keys = list(octets.view(">u8").astype(np.uint64).T)
                order = None
                for key in reversed(keys):
                    order = radix_order(key, order)
            else:
                keys = [terms]
                order = np.argsort(terms, kind="stable")
            keys.append(group[chosen])
            first, count, texts = _runs(keys, radix_order(keys[-1], order), text[chosen])
            yield keys[-1][first], terms[first], count, texts
        width *= 2


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """`batch` in parts of about `CHUNK_BYTES` of text, and fewer rows than `CHUNK_GROUPS`."""
    ends = np.cumsum(np.array(pa.compute.binary_length(batch.column(2)).to_numpy(zero_copy_only=False), np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        to = min(to, at + CHUNK_GROUPS)
        yield batch.slice(at, to - at)
        at = to


def terms_by_group(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`lang`, `source`, `term`, `n` (occurrences) and `docs` (rows of `docs` with the term); null counts as ''."""
    rows = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "source", "term", "n", "docs"]
        for batch in batches:
            for part in _pieces(batch):
                keys = pa.StructArray.from_arrays([part.column(0), part.column(1)], ["lang", "source"])
                pairs = {}
                groups = np.array([pairs.setdefault((k["lang"], k["source"]), len(pairs)) for k in keys.to_pylist()], np.int64)
                langs, sources = (pa.array([pair[k] for pair in pairs]) for k in range(2))
                text = part.column(2).cast(pa.large_string())
                offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
                data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                for group, terms, count, texts in count_terms(data, offsets - offsets[0], groups):
                    group = pa.array(group.astype(np.int64))
                    found = pa.array(terms.tolist(), pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([langs.take(group), sources.take(group), found, pa.array(count), pa.array(texts)], names)

    counted = rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
