"""Words, lines and their 64-bit hashes for whole batches of texts, computed with NumPy.

Every function works on the UTF-8 bytes of many texts at once, so a task handles about a
megabyte per step whatever the number or length of the texts in them.  Words are runs of
bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16
WHITE_SPACE = b" \t\n\v\f\r"


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(size)]
        for start, end in pairwise(cuts):
            if end > start:
                yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes any spans of a byte buffer from one running polynomial sum."""

    def __init__(self, seed: int = 1) -> None:
        base = 0x9E3779B97F4A7C15 + 16 * seed
        inverse = pow(base, -1, 1 << 64)
        self.byte = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95 + 2 * seed))
        self.power, self.undo = self._powers(base), self._powers(inverse)
        self.jump, self.jump_back = pow(base, BLOCK, 1 << 64), pow(inverse, BLOCK, 1 << 64)

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        factors = np.full(BLOCK, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def _sums(self, buffer: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """The running sum before each of some positions; those of each array ascend."""
        out = [np.zeros(len(at), dtype=np.uint64) for at in places]
        before, scale = 0, 1
        for start in range(0, len(buffer), BLOCK):
            part = self.byte[buffer[start : start + BLOCK]]
            part *= self.power[: len(part)]
            np.cumsum(part, out=part)
            for at, total in zip(places, out):
                low, high = np.searchsorted(at, [start + 1, start + BLOCK + 1])
                total[low:high] = part[at[low:high] - (start + 1)] * np.uint64(scale) + np.uint64(before)
            before, scale = (int(part[-1]) * scale + before) % (1 << 64), scale * self.jump % (1 << 64)
        return out

    def __call__(self, buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per span; ``starts`` and ``ends`` each ascend."""
        blocks = np.full(len(buffer) // BLOCK + 1, self.jump_back, dtype=np.uint64)
        blocks[0] = 1
        blocks = np.cumprod(blocks, dtype=np.uint64)
        before, after = self._sums(buffer, starts, ends)
        return mix((after - before) * self.undo[starts & (BLOCK - 1)] * blocks[starts // BLOCK] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hasher: SpanHasher
    buffer: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``marks``, which has one value per byte of the buffer."""
        return np.add.reduceat(marks, self.begins[:-1], dtype=np.int64)

    def sums_of_words(self, marks: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``marks``, which has one value per word."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]


def words(texts: pa.Array, hasher: SpanHasher, lower: bool = False) -> Words:
    """Find and hash the words of all ``texts`` (null counts as empty); ``lower`` maps A-Z to a-z first."""
    rows = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
    data = b"\n".join([b"", *rows, b""])
    if lower:
        data = data.lower()
    buffer = np.frombuffer(data, dtype=np.uint8)
    begins = np.concatenate([[1], 1 + np.cumsum([len(r) + 1 for r in rows], dtype=np.int64)])
    blank = np.zeros(256, dtype=bool)
    blank[list(WHITE_SPACE)] = True
    edges = np.flatnonzero(np.diff(blank[buffer])) + 1
    starts, ends = edges[0::2], edges[1::2]
    return Words(hasher, buffer, begins, starts, ends, hasher(buffer, starts, ends), np.searchsorted(starts, begins))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` successive words within a text, and the index of each run's first word."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + found.hashes[k : k + n]
    text = found.text_of_word()
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[at]), at


def as_long(x: np.ndarray) -> pa.Array:
    """Hashes as the signed 64-bit integers that Spark stores."""
    return pa.array(x.view(np.int64))
