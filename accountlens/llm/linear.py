"""Linear text classifiers over hashed features, fitted on a bounded sample of labelled rows.

A text's features are the distinct words it holds, their first four bytes (which
catch inflected forms) and a few bins for its style: how often a word follows
itself, how many bytes are capitals or exclamation marks. Fitting keeps the features that
tell the classes apart best and gives them weights by logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.texts import U64, Block, Hasher, binary_column, blocks, mix, words
from accountlens.session import written

#: Most labelled rows that a fit looks at.
MAX_LABELLED = 12_000
#: Most features with a weight.
MAX_FEATURES = 2000

#: Labelled texts that must hold a feature for it to count.
_FEWEST = 3
#: Texts that a round of fitting looks at together.
_FIT_ROWS = 1024
_BUCKETS = 1 << 22
_STYLES = 3
_BINS = 11


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature ids with the text that each belongs to, repeats included, and each text's number of words."""
    if not len(block.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(block), np.int64)
    hasher = Hasher(block.data, lower=True)
    w = words(block, hasher)
    n, owner = np.diff(w.first), w.owners()
    heads = mix(hasher(w.starts, np.minimum(w.starts + 4, w.ends)) + U64(1))
    again = np.zeros(len(owner), bool)
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & (owner[1:] == owner[:-1])
    per_byte = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[np.append(block.starts, len(mask))])
    size = np.maximum(block.ends - block.starts, 1)
    style = (np.bincount(owner[again], minlength=len(n)) / np.maximum(n, 1),
             per_byte((block.data >= 65) & (block.data <= 90)) / size,
             np.minimum(1, 10 * per_byte(block.data == 33) / size))
    some = np.flatnonzero(n)
    bins = [_BUCKETS * 2 + k * _BINS + np.round(x[some] * (_BINS - 1)).astype(np.int64) for k, x in enumerate(style)]
    ids = [(w.hashes % U64(_BUCKETS)).astype(np.int64), (heads % U64(_BUCKETS)).astype(np.int64) + _BUCKETS]
    return np.concatenate([*ids, *bins]), np.concatenate([owner, owner, *[some] * len(style)]), n


@dataclass
class Model:
    """Weights of the kept features, one column per class; classes in sorted order."""

    classes: list
    kept: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        self._table = None

    def __getstate__(self):
        return {**self.__dict__, "_table": None}

    def probabilities(self, ids: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Class probabilities of ``n`` texts from :func:`features`; a text without any has the classes' bias."""
        out = np.tile(self.bias, (n, 1))
        if len(self.kept):
            if self._table is None:
                self._table = np.full(2 * _BUCKETS + _STYLES * _BINS, -1, np.int16)
                self._table[self.kept] = np.arange(len(self.kept))
            at = self._table[ids]
            hit = np.flatnonzero(at >= 0)
            once = np.unique(owner[hit] * len(self.kept) + at[hit])
            text, at = np.divmod(once, len(self.kept))
            for c in range(len(self.classes)):
                out[:, c] += np.bincount(text, self.weights[at, c], n)
        return softmax(out)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def labelled_features(documents: DataFrame, labelled: DataFrame, id_col: str, text_col: str, label_col: str,
                      most: int = MAX_LABELLED) -> DataFrame:
    """``label`` and features (``found``) of at most ``most`` labelled texts, taken in a repeatable hash order."""
    chosen = (labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    # At most ``most`` short rows, so every task can hold them.
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches):
        for batch in batches:
            for b in blocks(batch.column("text")):
                ids, owner, _ = features(b)
                order = np.argsort(owner, kind="stable")
                ends = np.cumsum(np.bincount(owner, minlength=len(b)))
                found = [np.unique(x).astype(np.int32) for x in np.split(ids[order], ends[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(b.first, len(b)), binary_column(found)],
                                                 names=["label", "found"])

    kind = chosen.schema["label"].dataType.simpleString()
    return written(texts.select("label", "text").mapInArrow(run, f"label {kind}, found binary"), "labelled_features")


def best_features(rows: DataFrame, sizes: dict) -> np.ndarray:
    """The features that say most about the class, in rising order; ``sizes`` has the texts of each class."""
    def run(batches):
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for label in set(labels):
                own = [np.frombuffer(f.as_py(), np.int32) for f, x in zip(batch.column("found"), labels) if x == label]
                ids, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(ids), batch.column("label").type), pa.array(ids),
                                                  pa.array(n)], names=["label", "feature", "n"])

    kind = rows.schema["label"].dataType.simpleString()
    counts = rows.mapInArrow(run, f"label {kind}, feature int, n long").groupBy("feature", "label").agg(F.sum("n").alias("n"))
    total = sum(sizes.values())
    share = F.create_map(*[x for label, n in sizes.items() for x in (F.lit(label), F.lit(n / total))])[F.col("label")]
    # G-test of a feature's counts against the classes' shares.
    gain = F.sum(F.col("n") * F.log(F.col("n") / share)) - F.sum("n") * F.log(F.sum("n"))
    # Most features are in one or two texts only, which says nothing about a class.
    best = (counts.groupBy("feature").agg(F.round(gain, 6).alias("gain"), F.sum("n").alias("n")).where(F.col("n") >= _FEWEST)
            .orderBy(F.desc("gain"), "feature").limit(MAX_FEATURES).select("feature").collect())
    return np.sort(np.array([r["feature"] for r in best], np.int64))


#: Passes over the labelled texts, and how far weights are drawn to zero.
_ROUNDS, _RIDGE = 120, 1e-3


def fit(documents: DataFrame, labelled: DataFrame, id_col: str, text_col: str, label_col: str,
        most: int = MAX_LABELLED) -> Model:
    """Multinomial logistic regression on the most telling features of at most ``most`` labelled texts.

    Features are counted and chosen in Spark. Only the chosen ones come to the driver, two bytes
    each, so what it holds doesn't depend on how long the texts are.
    """
    rows = labelled_features(documents, labelled, id_col, text_col, label_col, most)
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    classes = sorted(sizes)
    if not classes:
        return Model([], np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    c, n = len(classes), sum(sizes.values())
    bias = np.log(np.array([sizes[k] for k in classes]) / n)
    if c == 1:
        return Model(classes, np.zeros(0, np.int64), np.zeros((0, 1)), bias)
    kept = best_features(rows, sizes)

    def choose(batches):
        for batch in batches:
            own = [np.frombuffer(f.as_py(), np.int32) for f in batch.column("found")]
            at = [np.flatnonzero(np.isin(kept, f, assume_unique=True)).astype(np.int16) for f in own]
            yield pa.RecordBatch.from_arrays([batch.column("label"), binary_column(at)], names=["label", "found"])

    found = rows.mapInArrow(choose, rows.schema).collect()
    found.sort(key=lambda r: (bytes(r["found"]), str(r["label"])))  # the same fit whatever the order of tasks
    y = np.array([classes.index(r["label"]) for r in found])
    x = np.zeros((n, len(kept)), bool)
    for k, r in enumerate(found):
        x[k, np.frombuffer(r["found"], np.int16)] = True
    weights, target = np.zeros((len(kept), c), np.float32), np.eye(c, dtype=np.float32)[y]
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, _ROUNDS + 1):
        slope, change = _RIDGE * weights, np.zeros(c)
        for at in range(0, n, _FIT_ROWS):
            part = x[at:at + _FIT_ROWS].astype(np.float32)
            error = softmax(part @ weights + bias.astype(np.float32)) - target[at:at + _FIT_ROWS]
            slope += (error.T @ part).T / n
            change += error.sum(axis=0) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.05 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-6)
        bias = bias - 0.5 * change
    return Model(classes, kept, weights, bias)
