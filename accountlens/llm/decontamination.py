"""Find benchmark passages in training texts, also where some words were replaced.

A seed is the hash of some words out of a short span; the positions that a mask
leaves out may hold anything. Several masks with different gaps find a passage
even if every fifth word or so was replaced. Each hit is then verified: the item
is laid over the text at that place and the longest stretch is taken in which at
least ``identity`` of the words agree.

Benchmarks are small beside the corpus, so their seeds travel to the texts, in
blocks of bounded size; a larger benchmark takes more passes. No text is shuffled.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.texts import U64, Block, Hasher, Words, blocks, mix, words

#: Word positions that count (1) or are ignored (0).
#: Any eight words or more of which four fifths agree hold one of these, wherever the others lie.
MASKS = ("11111", "111011", "1101011", "11001101", "10110011")
#: A stretch counts from this share of an item's words on, in which this share agrees.
MIN_SHARE = 0.5
IDENTITY = 0.8
#: So many words count however long the item is: a part of a long passage gives it away too.
ENOUGH_WORDS = 13
#: Fewer words count only if they are the whole of an item.
LEAST_WORDS = 8
#: Items with fewer words are left out: they'd match by chance.
MIN_WORDS = 5
#: Benchmark items sent to the tasks at once.
ITEMS_PER_PASS = 50_000

_TABLE = 1 << 22


def units(block: Block) -> Words:
    """The words of a block, where each character of a script without spaces (kana, Chinese characters) is one."""
    hasher = Hasher(block.data, lower=True)
    w = words(block, hasher)
    # In UTF-8 these characters have three bytes, of which the first is one of seven.
    wide = np.flatnonzero((block.data >= 0xE3) & (block.data <= 0xE9))
    if not len(wide):
        return w
    inside = np.setdiff1d(wide + 3, w.ends)
    starts = np.union1d(np.union1d(w.starts, wide), inside)
    own_end = w.ends[np.searchsorted(w.starts, starts, "right") - 1]
    ends = np.minimum(np.append(starts[1:], len(block.data)), own_end)
    first = np.minimum(np.append(np.searchsorted(starts, block.starts), len(starts)), len(starts))
    return Words(starts, ends, hasher(starts, ends), first)


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hashes of the words under a mask, for each start at which it fits."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.full(n, hash_of_mask(mask), U64)
    for k, c in enumerate(mask):
        if c == "1":
            out = (out ^ hashes[k:k + n]) * U64(0x9FB21C651E98DF25)
            out ^= out >> U64(29)
    return out


def hash_of_mask(mask: str) -> np.uint64:
    return mix(np.array([int("1" + mask, 2)], U64))[0]


class SeedIndex:
    """The seeds of benchmark items with the item and place that each comes from."""

    def __init__(self, items: list[tuple[int, str]], masks: tuple[str, ...], min_words: int):
        self.ids, self.words, self.masks = [], [], set()
        found = []
        for item, text in items:
            h = next((units(b).hashes for b in blocks(pa.array([text], pa.string()))), np.zeros(0, U64))
            if len(h) < min_words:
                continue
            fitting = [m for m in masks if len(m) <= len(h)] or ["1" * len(h)]
            for m in fitting:
                s = seeds(h, m)
                found.append((s, np.full(len(s), len(self.ids)), np.arange(len(s))))
            self.masks.update(fitting)
            self.ids.append(item)
            self.words.append(h)
        joined = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, U64)] * 3
        order = np.argsort(joined[0], kind="stable")
        self.seeds, self.items, self.places = (x[order] for x in joined)
        self.items, self.places = self.items.astype(np.int64), self.places.astype(np.int64)
        # A coarse table first: one look-up rules out nearly all seeds of a text.
        self.maybe = np.zeros(_TABLE, bool)
        self.maybe[self.seeds % U64(_TABLE)] = True

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the word positions at which their first word would lie."""
        items, starts = [], []
        for m in sorted(self.masks):
            s = seeds(hashes, m)
            at = np.flatnonzero(self.maybe[s % U64(_TABLE)])
            lo, hi = np.searchsorted(self.seeds, s[at], "left"), np.searchsorted(self.seeds, s[at], "right")
            n = hi - lo
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)
            items.append(self.items[k])
            starts.append(np.repeat(at, n) - self.places[k])
        return np.concatenate(items), np.concatenate(starts)


def longest_stretch(same: np.ndarray, identity: float) -> tuple[int, int]:
    """The longest stretch of a match mask in which at least ``identity`` of the words agree."""
    # A stretch qualifies if the sum of (agrees - identity) isn't lower at its end than at its start.
    sums = np.concatenate([[0], np.cumsum(same)]) - identity * np.arange(len(same) + 1)
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-6, "left")
    end = int(np.argmax(np.arange(len(sums)) - starts))
    return int(starts[end]), end


def matches(index: SeedIndex, hashes: np.ndarray, first: np.ndarray, min_share: float, identity: float,
            enough_words: int) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first word, words, agreeing words) of the best verified match of each item in each text."""
    if not index.masks or not len(hashes):
        return []
    items, starts = index.hits(hashes)
    if not len(items):
        return []
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    # A hit may begin before its text does, so the text is that of the item's first word inside.
    for item, start in np.unique(np.stack([items, starts], axis=1), axis=0):
        own = index.words[item]
        needed = min(max(min_share * len(own), LEAST_WORDS), len(own), enough_words)
        lo, hi = max(0, start), min(len(hashes), start + len(own))
        for text in range(np.searchsorted(first, lo, "right") - 1, np.searchsorted(first, hi, "left")):
            a, b = max(lo, first[text]), min(hi, first[text + 1])
            if b - a < needed:
                continue
            same = hashes[a:b] == own[a - start:b - start]
            s, e = longest_stretch(same, identity)
            agree = int(same[s:e].sum())
            if e - s >= needed and e - s > found.get((text, item), (0, 0, 0))[1]:
                found[text, item] = (int(a + s - first[text]), int(e - s), agree)
    return [(int(text), index.ids[item], *m) for (text, item), m in sorted(found.items())]


def _passes(benchmark: DataFrame, id_col: str, text_col: str, masks, min_words: int, size: int) -> list[SeedIndex]:
    items = benchmark.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text")).dropna()
    n = max(1, -(-items.count() // size))
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) if n > 1 else items
        yield SeedIndex(sorted(tuple(r) for r in part.collect()), tuple(masks), min_words)


def find_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", masks: tuple[str, ...] = MASKS,
                  min_share: float = MIN_SHARE, identity: float = IDENTITY, min_words: int = MIN_WORDS,
                  items_per_pass: int = ITEMS_PER_PASS, enough_words: int = ENOUGH_WORDS) -> DataFrame:
    """One row per document and benchmark item that occurs in it.

    Columns: ``id_col``, ``item_id``, ``first_word``, ``n_words`` and
    ``n_agree`` of the longest match. A text matches an item where at least
    ``min_share`` of the item's words and eight at least (all, if it has fewer), or ``enough_words`` of a longer item, lie
    on a stretch with ``identity`` of the words equal, in any case of A-Z, and
    five equal ones lie as in one of the ``masks``. Null and empty texts match
    nothing; items that are null or have fewer than ``min_words`` words are left
    out; repeated documents or items give repeated rows. With ``min_words=1``
    the shortest items are looked for too, word for word.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, item_id long, first_word long, n_words long, n_agree long"

    def find(index: SeedIndex, batches):
        for batch in batches:
            ids = batch.column(0)
            for b in blocks(batch.column(1)):
                w = units(b)
                rows = matches(index, w.hashes, w.first, min_share, identity, enough_words)
                if rows:
                    text, *rest = (np.array(x, np.int64) for x in zip(*rows))
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(text + b.first)), *map(pa.array, rest)],
                                                     names=[id_col, "item_id", "first_word", "n_words", "n_agree"])

    texts = documents.select(id_col, text_col)
    parts = [texts.mapInArrow(functools.partial(find, index), schema)
             for index in _passes(benchmark, item_col, item_text_col, masks, min_words, items_per_pass)]
    return functools.reduce(DataFrame.unionByName, parts)


def without_passages(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text", masks: tuple[str, ...] = MASKS, min_share: float = MIN_SHARE,
                     identity: float = IDENTITY, min_words: int = MIN_WORDS,
                     items_per_pass: int = ITEMS_PER_PASS, enough_words: int = ENOUGH_WORDS) -> DataFrame:
    """The documents in which :func:`find_passages` finds nothing, with all their columns."""
    def clean(index: SeedIndex, batches):
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for b in blocks(batch.column(text_col)):
                w = units(b)
                for text, *_ in matches(index, w.hashes, w.first, min_share, identity, enough_words):
                    keep[b.first + text] = False
            yield batch.filter(pa.array(keep))

    for index in _passes(benchmark, item_col, item_text_col, masks, min_words, items_per_pass):
        documents = documents.mapInArrow(functools.partial(clean, index), documents.schema)
    return documents
