"""Language identification with a string kernel.

Two texts are as similar as the share of short byte sequences (1 to 4 bytes, the
blended spectrum) that both hold. The Nyström method describes any text by its
similarity to a few landmark texts, and kernel ridge regression, one against the
rest, turns that into a score per language.

A text's sequences are hashed into a row of ones and zeros, so the similarities
of many texts to all landmarks are one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.llm.texts import Block, blocks

#: Longest byte sequence of the spectrum, and the number of hash buckets for all lengths together.
SPECTRUM = 4
BUCKETS = 1 << 13
#: Longer texts are scored in pieces of about this size: they'd fill most buckets, whatever their language.
PIECE_BYTES = 1 << 14
#: Labelled texts per language for fitting, and landmarks among them.
PER_LANGUAGE = 300
LANDMARKS = 40
RIDGE = 1e-3

UNDETERMINED = "und"


def spectrum(block: Block) -> np.ndarray:
    """One row per text with 1 where a byte sequence of the text falls, scaled to length 1."""
    seen = np.zeros((len(block), BUCKETS), np.float32)
    if len(block.data):
        flat, n = seen.reshape(-1), len(block.data)
        lower = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint32)
        row = np.repeat(np.arange(len(block), dtype=np.int64) * BUCKETS, block.ends - block.starts)
        left = np.repeat(block.ends, block.ends - block.starts) - np.arange(n)
        code = np.zeros(n, np.uint32)
        for size in range(1, SPECTRUM + 1):
            code[:n - size + 1] = code[:n - size + 1] * np.uint32(256) + lower[size - 1:]
            bucket = ((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - 13)
            inside = left >= size
            flat[(row + bucket)[inside]] = 1
    return seen / np.maximum(np.sqrt(seen.sum(axis=1, keepdims=True)), 1)


@dataclass
class Model:
    """Languages, landmark spectra and the weights of their similarities."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, block: Block) -> np.ndarray:
        """A score per text and language, the mean over the text's pieces."""
        size = block.ends - block.starts
        n = np.maximum(-(-size // PIECE_BYTES), 1)
        text = np.repeat(np.arange(len(block)), n)
        k = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        starts, ends = (block.starts[text] + size[text] * x // n[text] for x in (k, k + 1))
        total = np.zeros((len(block), len(self.languages)))
        for at in range(0, len(text), 512):  # rows of the spectrum in memory at once
            a, b = starts[at:at + 512], ends[at:at + 512]
            near = spectrum(Block(0, block.data[a[0]:b[-1]], a - a[0], b - a[0])) @ self.landmarks.T
            np.add.at(total, text[at:at + 512], np.hstack([near, np.ones((len(near), 1), np.float32)]) @ self.weights)
        return total / n[:, None]


def fit(documents: DataFrame, text_col: str, lang_col: str, id_col: str,
        per_language: int = PER_LANGUAGE, landmarks: int = LANDMARKS) -> Model:
    """Fit on at most ``per_language`` texts of each language, taken in a repeatable hash order."""
    has_letter = F.col(text_col).rlike(r"\p{L}")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (documents.where(F.col(lang_col).isNotNull() & has_letter)
              .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def run(batches):
        for batch in batches:
            for b in blocks(batch.column("text")):
                rows = np.packbits(spectrum(b) > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(b.first, len(b)), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["lang", "seen"])

    # The chosen ids are bounded, so every task can hold them; the spectra are 1 KB each.
    rows = (texts.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text")
            .mapInArrow(run, "lang string, seen binary").collect())
    rows.sort(key=lambda r: (r["lang"], bytes(r["seen"])))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return Model([], np.zeros((0, BUCKETS), np.float32), np.zeros((1, 0), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(r["seen"] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    x = x.astype(np.float32)
    x /= np.maximum(np.sqrt(x.sum(axis=1, keepdims=True)), 1)
    y = np.array([languages.index(r["lang"]) for r in rows])
    picks = np.concatenate([np.flatnonzero(y == k)[np.linspace(0, (y == k).sum() - 1, min(landmarks, (y == k).sum()))
                                                   .astype(int)] for k in range(len(languages))])
    marks = x[picks]
    # Nyström features are similarities times the inverse root of the landmarks' own; ridge regression on those.
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vector / np.sqrt(np.maximum(value, 1e-6)) @ vector.T
    features = np.hstack([(x @ marks.T) @ root, np.ones((len(x), 1))])
    share = 1 / np.bincount(y)[y]  # every language counts the same
    gram = (features * share[:, None]).T @ features + RIDGE * np.eye(features.shape[1])
    beta = np.linalg.solve(gram, (features * share[:, None]).T @ np.eye(len(languages))[y])
    return Model(languages, marks, np.vstack([root @ beta[:-1], beta[-1:]]).astype(np.float32))


def predict(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """All columns of ``documents`` with ``lang_pred`` and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.
    """
    names = pa.array(model.languages, pa.string())

    def run(batches):
        for batch in batches:
            lang, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if model.languages:
                for b in blocks(batch.column(text_col)):
                    s, to = model.scores(b), slice(b.first, b.first + len(b))
                    lang[to], score[to] = s.argmax(axis=1), np.clip(s.max(axis=1), 0, 1)
            pred = names.take(pa.array(lang)) if model.languages else pa.nulls(batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pred, pa.array(score)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    documents = documents.drop(*(c for c in ("lang_pred", "score") if c != text_col))
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    scored = documents.mapInArrow(run, ", ".join([*columns, "lang_pred string", "score double"]))
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.col("lang_pred").isNotNull()
    return scored.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
                               "score": F.when(known, F.col("score")).otherwise(0.0)})
