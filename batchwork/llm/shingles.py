"""Hashed word shingles of whole texts, computed with numpy over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Odd multipliers with well-spread bits; the last two are those of the splitmix64 finaliser.
STEP, JOIN, MIX_A, MIX_B = (U64(x) for x in (
    0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
# Texts are hashed in slices of about this many bytes, which bounds the working memory.
SLICE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * MIX_A
    x = (x ^ (x >> U64(27))) * MIX_B
    return x ^ (x >> U64(31))


def _byte_values() -> np.ndarray:
    """One random-looking value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=U64))
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse modulo 2**64, 2**bits of each."""
    out = []
    for base in (int(STEP), pow(int(STEP), -1, 1 << 64)):
        row = np.full(1 << bits, base, dtype=U64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about SLICE_BYTES: (index of the first, bytes, offsets).

    Null texts come out empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a slice of texts, and the number of words of each text."""
    inside = ~IS_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    power, inverse = _powers(max(18, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, U64), np.cumsum(BYTE_VALUES[data] * power[:len(data)], dtype=U64)))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    Words are compared after lower-casing A-Z.  A text with fewer words has
    its whole word sequence as its only shingle; one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        hashes, counts = word_hashes(data, offsets)
        used = np.minimum(counts, width)
        of = np.repeat(np.arange(len(counts)), counts)
        position = np.arange(len(hashes))
        ends = np.cumsum(counts)
        at = position[position + used[of] <= ends[of]]
        length = used[of[at]]
        rows = np.zeros(len(at), U64)
        for step in range(width):
            rows = np.where(step < length, mix(rows * JOIN + hashes[np.minimum(at + step, len(hashes) - 1)]), rows)
        cuts = np.concatenate(([0], np.cumsum(np.where(counts > 0, counts - used + 1, 0))))
        for i in range(len(counts)):
            yield np.unique(rows[cuts[i]:cuts[i + 1]])
