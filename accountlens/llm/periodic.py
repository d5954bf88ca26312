"""Periodic runs in texts: stretches of words that repeat themselves at least twice in a row.

A run with period ``q`` holds some aligned block of about ``q / 2`` words again ``q``
words later. So the text is cut into blocks of 3, 6, 12, ... words, and for each block its
next occurrences are looked up in the windows that follow it. Equal blocks are neighbours in
the suffix array, and a wavelet tree over that array tells the first of them at or behind
a position. Occurrences in a window no longer than the block form an arithmetic progression, so
three of them stand for all, however many there are, and give a few candidate
periods. Each candidate is extended to both sides as far as the period holds, which
is exact.

All texts of a block of a megabyte are searched at once. Words are compared by
64-bit hashes of their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.texts import U64, Block, Hasher, Words, blocks, mix, words

#: Words in the shortest run that counts.
MIN_LENGTH = 12


class WaveletTree:
    """Finds the smallest value at or above a bound in any range of an array."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(values.max(initial=0)).bit_length()) - 1, -1, -1):
            one = (values >> bit) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - one)])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[one == 0], values[one == 1]])

    def _below(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than its bound."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            a, b, up = zeros[lo], zeros[hi], (bound >> bit) & 1 == 1
            found += np.where(up, b - a, 0)
            lo, hi = np.where(up, zeros[-1] + lo - a, a), np.where(up, zeros[-1] + hi - b, b)
        return found

    def successor(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of each range that isn't below its bound, or ``none``."""
        top = 1 << len(self.levels)
        k = np.where(bound < top, self._below(lo, hi, np.minimum(bound, top - 1)), hi - lo)
        there = k < hi - lo
        lo, hi, k = lo[there], hi[there], k[there]
        value = np.zeros(len(lo), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[lo], zeros[hi]
            up = k >= b - a
            value |= up.astype(np.int64) << bit
            k = np.where(up, k - (b - a), k)
            lo, hi = np.where(up, zeros[-1] + lo - a, a), np.where(up, zeros[-1] + hi - b, b)
        out = np.full(len(there), none)
        out[there] = value
        return out


class RepeatIndex:
    """Suffix array of the repeated parts of several texts, with the blocks that occur more than once.

    Ranks of blocks double in length from round to round. Only blocks that have an
    equal one in the same text take part in the next round.
    """

    def __init__(self, w: Words, base: int):
        n = self.n = len(w.hashes)
        owner = w.owners()
        self.first, self.end = w.first[owner], w.first[owner + 1]
        self.hashes = w.hashes
        whole = np.flatnonzero(np.arange(n) + base <= self.end)
        key = mix(owner[whole].astype(U64))
        for k in range(base):
            key = (key ^ w.hashes[whole + k]) * U64(0xD6E8FEB86659FD93) + U64(k + 1)
        key = mix(key)
        order = np.argsort(key, kind="stable")
        key = key[order]
        equal = key[1:] == key[:-1]
        again = np.concatenate([equal, [False]]) | np.concatenate([[False], equal])
        self.suffixes = whole[order][again]
        #: Per length: the rank of every position; equal ranks mean equal blocks. The last one is no position.
        self.ranks: list[tuple[int, np.ndarray]] = []
        #: Start of each aligned block with an equal one, the range of its equals, and its length.
        found = []
        size, slots, key = base, np.arange(len(self.suffixes)), key[again]
        rank = len(slots) + np.arange(n + 1)
        while len(slots):
            # Slots of equal keys are neighbours; classes of one block have nothing left to find.
            opens = np.concatenate([[True], key[1:] != key[:-1]])
            number = np.cumsum(opens) - 1
            bounds = np.append(np.flatnonzero(opens), len(slots))
            several = np.diff(bounds)[number] > 1
            at = self.suffixes[slots]
            rank = rank.copy()
            rank[at] = np.where(several, slots[bounds[number]], len(self.suffixes) + at)
            if not several.any():
                break
            self.ranks.append((size, rank))
            begin, stop = slots[bounds[number]], slots[bounds[number + 1] - 1] + 1
            pick = several & (at % size == 0)
            found.append(np.stack([at[pick], begin[pick], stop[pick], np.full(pick.sum(), size)]))
            slots, at = slots[several], at[several]
            behind = np.where(at + size < self.end[at], at + size, n)
            follows = np.where(behind < n, rank[behind], len(self.suffixes) + n + 1 + at)
            key = rank[at] * (len(self.suffixes) + 2 * n + 2) + follows
            order = np.argsort(key, kind="stable")
            self.suffixes[slots], key = at[order], key[order]
            size *= 2
        self.blocks = np.concatenate(found, axis=1) if found else np.zeros((4, 0), int)

    def run(self, i: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretch around each position, first word and end, in which words ``period`` apart are equal."""
        base = self.ranks[0][0]
        right, left = i.copy(), i.copy()
        for size, rank in reversed(self.ranks):
            right += size * (rank[np.minimum(right, self.n)] == rank[np.minimum(right + period, self.n)])
            back = left - size
            left = np.where((back >= self.first[i]) & (rank[back] == rank[back + period]), back, left)
        for _ in range(base - 1):
            there = right + period < self.end[i]
            right += there & (self.hashes[right * there] == self.hashes[(right + period) * there])
            there = left > self.first[i]
            left -= there & (self.hashes[(left - 1) * there] == self.hashes[(left - 1 + period) * there])
        return left, right + period


def candidates(index: RepeatIndex, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances such that every run has its period among those of a position in it."""
    tree = WaveletTree(index.suffixes)
    start, lo, hi, size = index.blocks
    shortest = size == base
    # Periods from 1 for the shortest blocks, and from where the shorter ones end for others, a block's length at a time.
    windows = [(shortest, 1 + 0 * size, size), (shortest, size + 1, 2 * size - 2),
               (size > 0, 2 * size - 1, 3 * size - 2), (size > 0, 3 * size - 1, 4 * size - 2)]
    begin = np.concatenate([(start + a)[used] for used, a, _ in windows])
    stop = np.concatenate([(start + b)[used] for used, _, b in windows])
    start, lo, hi, size = (np.concatenate([c[used] for used, _, _ in windows]) for c in (start, lo, hi, size))
    stop = np.minimum(stop, index.end[start] - 1)
    one = tree.successor(lo, hi, begin, index.n)
    hit = one <= stop
    start, lo, hi, size, stop, one = (c[hit] for c in (start, lo, hi, size, stop, one))
    two = tree.successor(lo, hi, one + 1, index.n)
    three = tree.successor(lo, hi, two + 1, index.n)
    many = three <= stop
    pairs = [(start, one - start)]
    second = ~many & (two <= stop)
    pairs.append((start[second], two[second] - start[second]))
    if many.any():
        # A progression: block and occurrences lie in two stretches of the same short period, whose ends or
        # beginnings are a longer period apart; only where the stretches touch can each occurrence count.
        start, one, size, stop, step = (c[many] for c in (start, one, size, stop, two - one))
        left, right = index.run(start, step)
        left_2, right_2 = index.run(one, step)
        pairs += [(start, right_2 - right), (start, left_2 - left)]
        touch = (left_2 <= right) & (left_2 > left)
        start, one, size, stop, step, right_2 = (c[touch] for c in (start, one, size, stop, step, right_2))
        n = np.maximum((np.minimum(stop, right_2 - size) - one) // step + 1, 0)
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pairs.append((np.repeat(start, n), np.repeat(one - start, n) + k * np.repeat(step, n)))
    at, period = (np.concatenate(c) for c in zip(*pairs))
    fits = (period > 0) & (at + period < index.end[at])
    return at[fits], period[fits]


def find_runs(w: Words, min_length: int = MIN_LENGTH) -> np.ndarray:
    """First word, end and smallest period of every run, by start and then period, as three rows."""
    base = max(1, min_length // 4)
    none = np.zeros((3, 0), np.int64)
    if not len(w.hashes):
        return none
    index = RepeatIndex(w, base)
    if not index.blocks.shape[1]:
        return none
    at, period = candidates(index, base)
    start, end = index.run(at, period)
    long = end - start >= np.maximum(min_length, 2 * period)
    found = np.unique(np.stack([start[long], end[long], period[long]]), axis=1)
    # The same stretch also has the multiples of its period.
    least = np.concatenate([[True], (found[:2, 1:] != found[:2, :-1]).any(axis=0)])[:found.shape[1]]
    found = found[:, least]
    return found[:, np.lexsort([found[2], found[0]])]


def collapsed(block: Block, w: Words, runs: np.ndarray) -> pa.Array:
    """The texts with one space between words and only the first period of each run."""
    start, end, period = runs
    n = len(w.hashes)
    depth = np.bincount(start + period, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    kept = np.flatnonzero(np.cumsum(depth)[:n] == 0)
    per_text = np.diff(np.searchsorted(kept, w.first))
    # One more byte behind each word holds the space; the last word of a text has none.
    sizes = (w.ends - w.starts)[kept] + 1
    sizes[np.cumsum(per_text)[per_text > 0] - 1] -= 1
    stops = np.cumsum(sizes)
    total = int(stops[-1]) if len(stops) else 0
    data = np.append(block.data, np.uint8(32))
    out = data[np.arange(total) + np.repeat(w.starts[kept] - stops + sizes, sizes)]
    spaces = np.ones(len(kept), bool)
    spaces[np.cumsum(per_text)[per_text > 0] - 1] = False
    out[stops[spaces] - 1] = 32
    offsets = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(per_text)])].astype(np.int32)
    return pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(out))


def periodic_runs(documents: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text without their repetitions.

    A run is a stretch of at least ``min_length`` words in which words ``period`` apart are
    equal, at least two periods long, that can't be extended; ``period`` is its smallest.
    Words are what lies between ASCII white space, compared byte by byte. Returns, per
    row, ``id_col``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in
    words, by start and period) and ``collapsed``: the words joined by single spaces, without those
    that any run holds behind its first period. A null text has no words. Rows with equal ids are
    searched each on its own; other columns are ignored. A text is held in memory as a whole, with about 300
    bytes for each of its words.
    """
    def run(batches):
        for batch in batches:
            for b in blocks(batch.column("text")):
                w = words(b, Hasher(b.data))
                found = find_runs(w, min_length)
                start, end, period = found
                text = np.searchsorted(w.first, start, "right") - 1
                entries = pa.StructArray.from_arrays(
                    [pa.array(start - w.first[text]), pa.array(end - start), pa.array(period)],
                    names=["start", "length", "period"])
                offsets = pa.array(np.searchsorted(text, np.arange(len(b) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[b.first:b.first + len(b)], pa.array(np.diff(w.first)),
                     pa.ListArray.from_arrays(offsets, entries), collapsed(b, w, found)],
                    names=["id", "n_words", "runs", "collapsed"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(run, f"id {kind}, n_words long, "
                                  "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
