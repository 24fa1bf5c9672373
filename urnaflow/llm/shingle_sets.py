"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash

#: For each byte, the byte as part of a word (A to Z in lower case), or 0 for white space; other zero bytes become 1.
WORD_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else max(1, ord(chr(b).lower()) if b < 128 else b) for b in range(256)], np.uint8)

#: Bytes of text that are hashed at a time; a longer text is taken alone.
CHUNK_BYTES = 4 << 20

#: Words up to this length are hashed 16 bytes at a time, all at once; longer ones one by one.
SHORT_WORD = 256

#: An odd number whose powers weigh the words of a shingle, and one that mixes bits.
WEIGHT, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mixed(words: np.ndarray) -> np.ndarray:
    """Each 64-bit word, one to one, with every bit depending on all."""
    for _ in range(2):
        words = (words ^ words >> np.uint64(32)) * np.uint64(MIX)
    return words ^ words >> np.uint64(32)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the texts that lie in `data` between `offsets`, and the number of words of each text."""
    spaced = np.zeros(len(data) + len(offsets) + 16 + SHORT_WORD, np.uint8)
    moved = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
    spaced[moved] = WORD_BYTES[data]
    part = spaced != 0
    starts = np.flatnonzero(part[1:] & ~part[:-1]) + 1
    lengths = np.flatnonzero(part[:-1] & ~part[1:]) + 1 - starts
    hashes, left = lengths.astype(np.uint64), np.arange(len(starts))
    windows = np.lib.stride_tricks.sliding_window_view(spaced, 16)
    for at in range(0, SHORT_WORD, 16):
        left = left[lengths[left] > at]
        octets = windows[starts[left] + at]
        octets[np.arange(at, at + 16) >= lengths[left, None]] = 0
        first, second = octets.view(np.uint64).T
        hashes[left] = mixed(mixed(hashes[left] ^ first) + second)
    for k in left[lengths[left] > SHORT_WORD]:
        hashes[k] = xxhash.xxh64_intdigest(spaced[starts[k] : starts[k] + lengths[k]].tobytes())
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different shingles of `words` words.

    Words lie between ASCII white space and are lower-cased in A to Z. A text with
    fewer words has one shingle of all its words; one without words, or null, has none.
    """
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES, side="right")))
        yield from _chunk_sets(pa.compute.fill_null(texts.slice(at, to - at), ""), words)
        at = to


def _chunk_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    hashes, counts = word_hashes(data, offsets - offsets[0])
    weights = [np.uint64(pow(WEIGHT, k + 1, 1 << 64)) for k in range(words)]
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k, weight in enumerate(weights):
        joined += hashes[k : k + len(joined)] * weight
    joined, start = mixed(joined), 0
    for count in counts.tolist():
        if count >= words:
            found = np.sort(joined[start : start + count - words + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            few = hashes[start : start + count]
            yield mixed((few * np.array(weights[:count], np.uint64)).sum(keepdims=True, dtype=np.uint64)) if count else few
        start += count
