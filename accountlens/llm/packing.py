"""Packing of documents into training sequences of a fixed length, in their order.

The tokens of a task's documents form one stream, which is cut into windows of at
most ``length`` tokens. A cut between documents is free, one after a sentence costs
as much as a few tokens of padding and one elsewhere as much as many. Dynamic
programming finds the cuts with the least padding and penalties in total: the best
way to end a window at a cut extends the best way to end one at an earlier cut, and
a monotone queue keeps the earlier cuts that can still win, so each cut is looked at
once.

A window of ``2**k`` tokens needs no padding, as such lengths have batches of their
own. Documents aren't shuffled: each task packs the rows it reads, as a stream.
"""

from __future__ import annotations

import os
from collections import deque
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.texts import Block, blocks, words

#: Tokens that are planned together, and how many of them at the end are planned again with what follows.
PLAN_TOKENS, OPEN_TOKENS = 1 << 20, 1 << 16
#: Distinct words, and their tokens, that a process remembers at most before it starts anew.
WORDS_KEPT, TOKENS_KEPT = 2_000_000, 12_000_000
#: Tokens between two places to cut where no sentence ends.
STRIDE = 128
#: What a token is followed by.
INSIDE, SENTENCE_END, DOCUMENT_END = 0, 1, 2


@dataclass(frozen=True)
class Costs:
    """Prices in tokens of padding: a cut after a sentence, a cut inside one, and a sequence of its own."""

    sentence: float = 2
    inside: float = 16
    sequence: float = 16


class WordTokens:
    """Token ids of texts, with each distinct word encoded once.

    Right for tokenizers that treat the words between ASCII white space one by one.
    """

    def __init__(self, tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        size = tokenizer.get_vocab_size()
        self.closes = np.zeros(size, bool)
        for token, number in tokenizer.get_vocab().items():
            self.closes[number] = any(c in token for c in ".!?")
        self.clear()

    def clear(self) -> None:
        #: Tables of sorted word hashes with where their tokens lie; each at least twice as long as the next.
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.flat = np.full(1 << 16, self.end_id, np.uint32)
        self.used = 1

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        n = np.array([len(ids) for ids in found])
        total = int(n.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.used:self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        table = hashes, self.used + np.cumsum(n) - n, n
        self.used += total
        while self.tables and len(self.tables[-1][0]) < 2 * len(table[0]):
            both = [np.concatenate(c) for c in zip(self.tables.pop(), table)]
            order = np.argsort(both[0], kind="stable")
            table = tuple(c[order] for c in both)
        self.tables.append(table)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens of each word begin, and how many it has; -1 for unknown words."""
        start, n = np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        for known, starts, counts in self.tables:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            start[hit], n[hit] = starts[at[hit]], counts[at[hit]]
        return start, n

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of a block's texts, each closed by the end id; what follows each token; tokens per text."""
        if self.used > TOKENS_KEPT or sum(len(t[0]) for t in self.tables) > WORDS_KEPT:
            self.clear()
        w = words(block)
        distinct, one, which = np.unique(w.hashes, return_index=True, return_inverse=True)
        start, n = self._find(distinct)
        new = np.flatnonzero(n < 0)
        if len(new):
            self._learn(distinct[new], [block.data[a:b].tobytes().decode("utf-8", "replace")
                                        for a, b in zip(w.starts[one[new]], w.ends[one[new]])])
            start, n = self._find(distinct)
        # The end id is the token of one more word, which closes each text.
        which = np.insert(which, w.first[1:], len(distinct))
        start, n = np.append(start, 0)[which], np.append(n, 1)[which]
        last = np.cumsum(n)
        tokens = self.flat[np.arange(last[-1]) + np.repeat(start - last + n, n)]
        follows = np.zeros(len(tokens), np.int8)
        filled = last[n > 0] - 1
        follows[filled] = np.where(self.closes[tokens[filled]], SENTENCE_END, INSIDE)
        ends = last[w.first[1:] + np.arange(len(block))]
        follows[ends - 1] = DOCUMENT_END
        return tokens, follows, np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def word_tokens(definition: str, end_id: int) -> WordTokens:
    """An encoder that later tasks of the same process use again, with the words that it knows."""
    from tokenizers import Tokenizer
    return WordTokens(Tokenizer.from_str(definition), end_id)


def places_to_cut(follows: np.ndarray, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may begin or end, and what a cut there costs."""
    ends = np.flatnonzero(follows) + 1
    price = np.where(follows[ends - 1] == DOCUMENT_END, 0.0, costs.sentence)
    gaps = np.diff(ends, prepend=0)
    more = (gaps - 1) // STRIDE
    before = np.repeat(ends - gaps, more)
    inside = before + STRIDE * (1 + np.arange(len(before)) - np.repeat(np.cumsum(more) - more, more))
    at = np.concatenate([[0], ends, inside])
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate([[0], price, np.full(len(inside), float(costs.inside))])[order]


def best_cuts(at: np.ndarray, price: np.ndarray, length: int, costs: Costs) -> list[int]:
    """The positions, first and last included, that cut the stream at the least cost in total."""
    # Windows of 2**k tokens, as pairs of places; they are free of padding.
    pairs = []
    for size in (1 << k for k in range(length.bit_length()) if 1 << k < length):
        i = np.minimum(np.searchsorted(at, at - size), len(at) - 1)
        j = np.flatnonzero(at[i] == at - size)
        pairs.append(np.stack([j, i[j]]))
    exact = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
    exact = exact[:, np.argsort(exact[0], kind="stable")]
    ends, begins, seen = exact[0].tolist() + [-1], exact[1].tolist(), 0

    positions, price = at.tolist(), (price + costs.sequence).tolist()
    total, came = [0.0] * len(positions), [0] * len(positions)
    queue = deque([(0.0, 0)])  # (cost so far + position, place), both rising
    for j in range(1, len(positions)):
        here = positions[j]
        while positions[queue[0][1]] < here - length:
            queue.popleft()
        least, i = queue[0]
        least += length - here
        while ends[seen] == j:
            if total[begins[seen]] < least:
                i = begins[seen]
                least = total[i]
            seen += 1
        total[j], came[j] = least + price[j], i
        key = total[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [positions[-1]], len(positions) - 1
    while j:
        j = came[j]
        cuts.append(positions[j])
    return cuts[::-1]


class Packer:
    """Packs a stream of documents; :meth:`take` gives the pieces of all windows that are settled."""

    def __init__(self, id_type: pa.DataType, length: int, costs: Costs, first_sequence: int):
        self.length, self.costs, self.sequence = length, costs, first_sequence
        self.ids = pa.array([], id_type)
        self.tokens, self.follows = np.zeros(0, np.uint32), np.zeros(0, np.int8)
        self.sizes = np.zeros(0, np.int64)
        self.done = 0  # tokens of the first document that have been packed
        self.waiting: list[tuple] = []

    def add(self, ids: pa.Array, tokens: np.ndarray, follows: np.ndarray, sizes: np.ndarray) -> bool:
        """Append documents; says whether there is enough to plan."""
        self.waiting.append((ids, tokens, follows, sizes))
        return len(self.tokens) + sum(len(w[1]) for w in self.waiting) >= PLAN_TOKENS

    def take(self, last: bool) -> pa.RecordBatch | None:
        if self.waiting:
            ids, tokens, follows, sizes = zip(*self.waiting)
            self.ids = pa.concat_arrays([self.ids, *ids])
            self.tokens = np.concatenate([self.tokens, *tokens])
            self.follows = np.concatenate([self.follows, *follows])
            self.sizes = np.concatenate([self.sizes, *sizes])
            self.waiting = []
        if not len(self.tokens):
            return None
        cuts = np.array(best_cuts(*places_to_cut(self.follows, self.costs), self.length, self.costs))
        if not last:
            cuts = cuts[:max(2, np.searchsorted(cuts, len(self.tokens) - OPEN_TOKENS, "right"))]
        return self._pieces(cuts)

    def _pieces(self, cuts: np.ndarray) -> pa.RecordBatch:
        end = cuts[-1]
        doc_ends = np.cumsum(self.sizes) - self.done
        starts = np.union1d(cuts[:-1], doc_ends[doc_ends < end])
        stops = np.append(starts[1:], end)
        doc = np.searchsorted(doc_ends, starts, "right")
        window = np.searchsorted(cuts, starts, "right") - 1
        data = self.tokens.astype("<u4", copy=False)
        batch = pa.RecordBatch.from_arrays(
            [self.ids.take(pa.array(doc)), pa.array(starts - (doc_ends - self.sizes)[doc]), pa.array(stops - starts),
             pa.array([data[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()), pa.array(self.sizes[doc]),
             pa.array(self.sequence + window), pa.array(starts - cuts[window])],
            names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts) - 1
        left = int(np.searchsorted(doc_ends, end, "right"))
        self.done = int(end - (doc_ends - self.sizes)[left]) if left < len(doc_ends) else 0
        self.ids, self.sizes = self.ids[left:], self.sizes[left:]
        self.tokens, self.follows = self.tokens[end:], self.follows[end:]
        return batch


def pack(documents: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, costs: Costs = Costs(),
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into pieces and put these into sequences of at most ``length`` tokens.

    One row per piece: ``id_col``, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (its tokens as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Every document is closed by ``end_id``, so a
    null or empty text is one token. Rows with equal ids, or none, are packed each on
    its own; other columns are ignored. ``tokenizer_file`` is read once, by the caller,
    and has to treat words between ASCII white space one by one. A text is held in memory as
    a whole, with about ten bytes for each of its tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, packer = word_tokens(definition.value, end_id), None
        for batch in batches:
            ids = batch.column("id")
            packer = packer or Packer(ids.type, length, costs, TaskContext.get().partitionId() << 33)
            for block in blocks(batch.column("text")):
                if packer.add(ids[block.first:block.first + len(block)], *encode(block)):
                    yield packer.take(last=False)
        if packer and (rest := packer.take(last=True)):
            yield rest

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    packed = texts.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
