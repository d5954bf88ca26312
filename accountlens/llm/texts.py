"""Text columns as byte arrays inside Spark tasks: blocks, words, shingles and hashes.

An Arrow string column is one buffer of UTF-8 bytes plus offsets, so numpy can
look at all texts of a batch at once without making a Python string per row.
Everything here works on a :class:`Block`, a run of whole texts of about
:data:`BLOCK_BYTES`; one longer text is a block of its own.

Hashes are 64-bit and the same in every process. A run of bytes is hashed from
prefix sums of a polynomial, so any substring costs a subtraction and a product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one block holds, unless a single text is longer.
BLOCK_BYTES = 1 << 19

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all bits depend on all bits (the splitmix64 finaliser)."""
    h = np.asarray(h, U64)
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


#: A random-looking value for each byte, with and without telling A-Z from a-z.
_BYTE = mix(np.arange(1, 257, dtype=U64))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_LOWER = _BYTE[_LOWER]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = (np.ones(1, U64), np.ones(1, U64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse modulo 2**64, to the powers 0..n-1; kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        tables = []
        for b in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(size, b & _MASK, U64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = (tables[0], tables[1])
    return _powers


@dataclass
class Block:
    """Whole texts of consecutive rows: ``data[starts[i]:ends[i]]`` is the i-th text."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string or binary column in blocks; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    n = len(column)
    if not n:
        return
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
                                  else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        start = offsets[lo]
        yield Block(lo, data[start:offsets[hi]], offsets[lo:hi] - start, offsets[lo + 1:hi + 1] - start)
        lo = hi


class Hasher:
    """Hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        powers, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every substring of ``width`` bytes, by its start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:width + n] - self.sums[:n]) * self.inverse[:n])


@dataclass
class Words:
    """Words of a block in text order: where they lie, their hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Words ``first[i]:first[i + 1]`` belong to the i-th text.
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block, hasher: Hasher | None = None) -> Words:
    """Words split at ASCII white space, hashed with A-Z in lower case."""
    empty = np.zeros(0, np.int64)
    if not len(block.data):
        return Words(empty, empty, np.zeros(0, U64), np.zeros(len(block) + 1, np.int64))
    solid = ~_IS_SPACE[block.data]
    filled = block.ends > block.starts
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    at = block.starts[filled]
    opens[at] = solid[at]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    at = block.ends[filled] - 1
    closes[at] = solid[at]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = (hasher or Hasher(block.data, lower=True))(starts, ends)
    first = np.append(np.searchsorted(starts, block.starts), len(starts))
    # An empty text at the end of the block starts where the data ends.
    return Words(starts, ends, hashes, np.minimum(first, len(starts)))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle. Repeats are kept.
    """
    n = np.diff(w.first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(w.first[:-1] - first[:-1], counts)
    long = np.repeat(n >= size, counts)
    padded = np.concatenate([w.hashes, np.zeros(size, U64)])
    out = np.zeros(len(at), U64)
    short = np.flatnonzero(~long)
    left = np.repeat(n, counts)[short]
    for k in range(size):
        h = padded[at + k]
        if len(short):
            h[short] = np.where(left > k, h[short], U64(0))
        out = (out ^ h) * U64(0xD6E8FEB86659FD93) + U64(k + 1)
    return mix(out), first


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct values of each text."""
    out = []
    for a, b in zip(first[:-1], first[1:]):
        v = np.sort(values[a:b])
        out.append(v[np.concatenate([[True], v[1:] != v[:-1]])] if len(v) else v)
    return out


def free_names(taken: list[str], *names: str) -> list[str]:
    """``names``, each with underscores behind it until no column of ``taken`` is called so in any case of letters."""
    taken, free = {t.lower() for t in taken}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def binary_column(arrays: list[np.ndarray]) -> pa.Array:
    """Numpy arrays as a binary column."""
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Numpy arrays as a list column."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
