"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

A word is a run of bytes other than the space and the control characters
0x09-0x0D; A-Z count as a-z.  Everything is computed for a block of texts at
once on their UTF-8 bytes: the hash of a word is a difference of two prefix
sums of ``code(byte) * BASE**position``, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Bytes of text handled at once; the working arrays take about 40 times as much.
BLOCK_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C17 | 3  # odd, and 3 modulo 4, so that swapped bytes stay apart
_SEED = 20260302


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of text blocks; equal words get equal hashes in every process."""

    def __init__(self) -> None:
        codes = np.random.default_rng(_SEED).integers(1, 2**63, 256, dtype=np.uint64)
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        self.codes = codes
        self.inside = np.ones(256, bool)
        self.inside[[0x20, *range(0x09, 0x0E)]] = False
        self.factors = np.random.default_rng(_SEED + 1).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(n, BASE, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = pow(BASE, -1, 2**64)
            self.inverses = np.multiply.accumulate(steps)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and the index of each text's first word."""
        inside = self.inside[data]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before = np.concatenate(([False], inside[:-1]))
        before[edges] = False
        after = np.concatenate((inside[1:], [False]))
        after[edges - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word, and the index of each text's first word."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._grow(len(data))
        starts, ends, first = self.spans(data, offsets)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts]), first

    def shingle_sets(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """For each text its sorted distinct shingle hashes.

        A text of fewer words than a shingle has its whole sequence as its only
        shingle; a text without words has none.
        """
        words, first = self.words(data, offsets)
        n = len(words) - SHINGLE_WORDS + 1
        rolled = np.zeros(max(n, 0), np.uint64)
        for k in range(SHINGLE_WORDS if n > 0 else 0):
            rolled += words[k:k + n] * self.factors[k]
        rolled = mixed(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                yield mixed((words[a:b] * self.factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield rolled[:0]


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows: first row, end row, bytes, row offsets.

    Null texts count as empty.  A run exceeds ``most`` bytes only if one text does.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end
