"""Names for substrings, and places in texts that depend on the wording alone.

Substrings of eight bytes are the first buckets. The bucket of twice the length
follows from the buckets at an offset and at the later one where the first ends,
so five refinements name all substrings of 256 bytes, and overlapping ones name
any longer length. Equal substrings have equal names everywhere.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the names from `block_names` cover.
BLOCK = 256

#: Odd factors that mix two names.
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: Bits that hold a position beside the hash of its gram, and positions that are searched at once, which need fewer.
POSITION_BITS = 26
PIECE = 1 << 24


def refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The bucket of two adjoining or overlapping substrings from their buckets."""
    mixed = first * FACTORS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed += later
    mixed *= FACTORS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def block_names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 8 and of the `BLOCK` bytes from each position of `data`; the last ones reach into zeros."""
    padded = np.concatenate([data, np.zeros(BLOCK + 8, np.uint8)])
    grams = np.empty(len(data) + BLOCK, np.uint64)
    for at in range(8):
        part = grams[at::8]
        part[:] = padded[at : at + 8 * len(part)].view(np.uint64)
    names, size = grams, 8
    while size < BLOCK:
        names = refine(names[:-size], names[size:])
        size *= 2
    return grams[: len(data)], names[: len(data)]


def longer_names(names: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Names of the `size` bytes from the positions `at`; `size` is `BLOCK` to three times that."""
    found = names[at]
    if size > 2 * BLOCK:
        found = refine(found, names[at + BLOCK])
    return refine(found, names[at + size - BLOCK])


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """For each position, the one of the smallest hashed gram among the next `window` (a power of two) positions.

    Long texts are searched piece by piece, as a position within a piece has `POSITION_BITS` bits.
    """
    found = np.empty(len(grams), np.int64)
    for first in range(0, len(grams), PIECE):
        found[first : first + PIECE] = first + _anchors_of_piece(grams[first : first + PIECE + window - 1], window)[:PIECE]
    return found


def _anchors_of_piece(grams: np.ndarray, window: int) -> np.ndarray:
    order = refine(grams, grams)
    low = np.uint64((1 << POSITION_BITS) - 1)
    order = (order & ~low) | np.arange(len(order), dtype=np.uint64)
    step = 1
    while step < window:
        order = np.minimum(order, np.concatenate([order[step:], np.full(min(step, len(order)), ~np.uint64(0))])[: len(order)])
        step *= 2
    return (order & low).astype(np.int64)
