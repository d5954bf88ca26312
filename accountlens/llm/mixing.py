"""Sampling rates that bring a corpus to target domain weights, with soft domain membership.

A classifier trained on labelled texts says how much of each document belongs to
each domain. Every document then gets a rate, the number of times it is to be
seen, such that the expected tokens of each domain meet its target. The rates
are the nonnegative least-squares solution that projected gradient steps reach
from a rate of 1 for all, each document moving against the targets' errors as
far as it belongs to the domains concerned.

Only the errors, one number per domain, pass between the driver and the tasks.
A document's rate follows from the errors so far, so no step rewrites the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm import linear
from accountlens.llm.texts import blocks
from accountlens.session import work_dir

#: Most gradient steps, and the relative error of a domain's total at which they end.
MAX_STEPS = 50
TOLERANCE = 1e-4


def _classify(model: linear.Model, text_col: str):
    """Adds ``n_tokens`` (words) and ``membership``, a probability per domain; block by block, so few texts are held twice."""
    def run(batches):
        for batch in batches:
            for b in blocks(batch.column(text_col)):
                ids, owner, n = linear.features(b)
                p = model.probabilities(ids, owner, len(b))
                offsets = pa.array(np.arange(len(b) + 1, dtype=np.int32) * np.int32(p.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(b.first, len(b)).columns, pa.array(n),
                     pa.ListArray.from_arrays(offsets, pa.array(p.ravel()))],
                    names=[*batch.schema.names, "n_tokens", "membership"])
    return run


def _columns(df: DataFrame, *new: str) -> str:
    """The schema of ``df`` without ``membership`` and with ``new`` columns."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "membership"), *new])


def rates(membership: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The rates that gradient steps, one row each, lead to from 1."""
    r = np.ones(len(membership))
    for move in steps:
        r = np.maximum(0.0, r - membership @ move)
    return r


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("membership").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(members: DataFrame, targets: np.ndarray, max_steps: int = MAX_STEPS) -> np.ndarray:
    """Gradient steps that bring each domain's expected tokens to ``targets``.

    A step multiplies the errors by the inverse of the documents' joint
    membership, so domains that often occur together don't slow each other.
    """
    width = len(targets)
    steps = np.zeros((0, width))
    for _ in range(max_steps):
        done = steps

        def run(batches):
            sums = np.zeros((width + 1, width))
            for batch in batches:
                p, t = _matrix(batch, width), batch.column("n_tokens").to_numpy()
                r = rates(p, done)
                sums[0] += (r * t) @ p
                sums[1:] += (p * (t * (r > 0))[:, None]).T @ p
            at = pa.array(np.arange(sums.size), pa.int32())
            yield pa.RecordBatch.from_arrays([at, pa.array(sums.ravel())], names=["at", "x"])

        rows = (members.select("n_tokens", "membership").mapInArrow(run, "at int, x double")
                .groupBy("at").agg(F.sum("x")).collect())
        sums = np.zeros((width + 1) * width)
        for at, x in rows:
            sums[at] = x
        sums = sums.reshape(width + 1, width)
        error = sums[0] - targets
        if np.abs(error).max() <= TOLERANCE * max(targets.max(), 1):
            break
        joint = sums[1:] + np.eye(width) * 1e-9 * max(np.trace(sums[1:]), 1)
        steps = np.vstack([steps, np.linalg.solve(joint, error)])
    return steps


def _plan(texts: DataFrame, documents: DataFrame, labelled: DataFrame, weights: dict[str, float],
          total_tokens: float | None, id_col: str, text_col: str, domain_col: str, max_labelled: int):
    """The classifier, the memberships of ``texts`` as a written table, and the gradient steps."""
    model = linear.fit(documents, labelled, id_col, text_col, domain_col, max_labelled)
    spark, width = documents.sparkSession, len(model.classes)
    folder = f"{work_dir(spark, 'mixing')}/members"
    schema = _columns(texts, "n_tokens long", "membership array<double>")
    texts.mapInArrow(_classify(model, text_col), schema).drop(text_col).write.parquet(folder)
    members = spark.read.parquet(folder)
    if not width:
        return model, members, np.zeros((0, 0))
    have = members.agg(*(F.sum(F.col("n_tokens") * F.col("membership")[i]) for i in range(width))).first()
    have = np.array([x or 0.0 for x in have])
    share = np.array([max(0.0, weights.get(str(c), 0.0)) for c in model.classes])
    share = share / share.sum() if share.sum() else np.full(width, 1 / width)
    if total_tokens is None:
        total_tokens = float(max(have[share > 0] / share[share > 0]))
    return model, members, fit_rates(members, share * total_tokens) if have.sum() else np.zeros((0, width))


def _rate(model: linear.Model, steps: np.ndarray):
    """Puts ``domain`` and ``rate`` in place of ``membership``."""
    classes, width = pa.array([str(c) for c in model.classes], pa.string()), len(model.classes)

    def run(batches):
        for batch in batches:
            if width:
                p = _matrix(batch, width)
                new = [classes.take(pa.array(p.argmax(axis=1))) if len(p) else pa.array([], pa.string()),
                       pa.array(rates(p, steps))]
            else:
                new = [pa.nulls(batch.num_rows, pa.string()), pa.array(np.ones(batch.num_rows))]
            old = [n for n in batch.schema.names if n != "membership"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in old), *new], names=[*old, "domain", "rate"])
    return run


def _with_copies(rated: DataFrame, id_col: str) -> DataFrame:
    """``rated`` with ``copies``, a whole number that is ``rate`` on average."""
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    whole = F.floor("rate")
    return rated.withColumn("copies", (whole + (chance < F.col("rate") - whole).cast("int")).cast("int"))


def document_rates(documents: DataFrame, labelled: DataFrame, weights: dict[str, float],
                   total_tokens: float | None = None, id_col: str = "doc_id", text_col: str = "text",
                   domain_col: str = "domain", max_labelled: int = linear.MAX_LABELLED) -> DataFrame:
    """How often to see each document: its id with ``n_tokens``, ``domain``, ``rate`` and ``copies``.

    ``labelled`` gives some documents' domain in ``domain_col``; the classifier
    is fitted on at most ``max_labelled`` of them. ``weights`` are the domains'
    shares of the mix; a domain without one counts as 0, one that no labelled
    document has is left out. ``total_tokens`` is the size of the mix; by
    default it is just large enough that no wanted domain has to be thinned, so
    scarce ones repeat. ``rate`` is how often the document is to be seen on
    average and ``copies`` a whole number with that mean, by a hash of its id.
    A document without words has no tokens and its rate changes nothing. If no
    document is labelled, every rate is 1. Repeated rows count as often as they occur.
    """
    model, members, steps = _plan(documents.select(id_col, text_col), documents, labelled, weights, total_tokens,
                                  id_col, text_col, domain_col, max_labelled)
    rated = members.mapInArrow(_rate(model, steps), _columns(members, "domain string", "rate double"))
    return _with_copies(rated, id_col)


def mix(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], total_tokens: float | None = None,
        id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain",
        max_labelled: int = linear.MAX_LABELLED) -> DataFrame:
    """All columns of ``documents`` with those of :func:`document_rates`, which replace any of the same names.

    Texts are classified again where they are read, which is cheaper than to
    shuffle them to their rates.
    """
    documents = documents.drop(*(c for c in ("n_tokens", "membership", "domain", "rate", "copies")
                                 if c not in (id_col, text_col)))
    model, _, steps = _plan(documents.select(text_col), documents, labelled, weights, total_tokens,
                            id_col, text_col, domain_col, max_labelled)
    classify, rate = _classify(model, text_col), _rate(model, steps)
    # One pass: two in a row would need two Python workers for each task, both with their own texts and tables.
    rated = documents.mapInArrow(lambda batches: rate(classify(batches)),
                                 _columns(documents, "n_tokens long", "domain string", "rate double"))
    return _with_copies(rated, id_col)
