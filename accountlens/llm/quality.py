"""Document quality: a text classifier corrected by what is known about the document's site.

The classifier gives each document a probability of being good. Sites are
judged by hierarchical empirical Bayes: the mean probability of a host's
documents is shrunk toward that of all documents, and the mean of each path
below it toward the host's, as if ``strength`` more documents of the level above
had been seen. How strongly hosts shrink follows from how much they differ
beyond chance. A site then shifts the odds of its documents by how much better
or worse it is than the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm import linear
from accountlens.llm.texts import blocks, free_names
from accountlens.session import written

#: A document is kept from this probability on.
THRESHOLD = 0.5
#: How much the site's odds count against the document's own.
SITE_WEIGHT = 0.5


def with_evidence(documents: DataFrame, model: linear.Model, text_col: str, name: str) -> DataFrame:
    """All columns of ``documents`` and ``name``, the classifier's probability that the text is good."""
    good = model.classes.index("good") if "good" in model.classes else None
    known = len(model.classes) > 0

    def run(batches):
        for batch in batches:
            # Block by block, so that few texts are on their way back at once.
            for b in blocks(batch.column(text_col)):
                score = np.full(len(b), 0.0 if known else 0.5)
                if good is not None:
                    ids, owner, n = linear.features(b)
                    score = model.probabilities(ids, owner, len(n))[:, good]
                yield pa.RecordBatch.from_arrays([*batch.slice(b.first, len(b)).columns, pa.array(score)],
                                                 names=[*batch.schema.names, name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema), f"`{name}` double"])
    return documents.mapInArrow(run, schema)


def fit_classifier(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   most: int = linear.MAX_LABELLED) -> linear.Model:
    """Tell good texts from junk and toxic ones; ``labels`` has ``quality`` and ``toxic`` as 0 or 1."""
    kind = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk")
            .when(F.col("quality").isNotNull() & F.col("toxic").isNotNull(), "good"))
    return linear.fit(documents, labels.select(id_col, kind.alias("kind")), id_col, text_col, "kind", most)


def site_posteriors(scored: DataFrame, levels: list[str], score: str) -> DataFrame:
    """Posterior mean quality of every site, one row per combination of ``levels``, and the mean of all.

    Partial sums per site leave each task, so a site with a third of all
    documents is one row per task in the shuffle.
    """
    p = F.col(score)
    sites = scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(p).alias("s"))
    host = levels[0]
    hosts = sites.groupBy(host).agg(F.sum("n").alias("host_n"), F.sum("s").alias("host_s"))
    # Method of moments: the variance of host means beyond what their sizes explain gives the prior's strength.
    whole = hosts.agg(F.sum("host_n").alias("all_n"), F.sum("host_s").alias("all_s"), F.count("*").alias("hosts"))
    n, s, count = whole.first()
    mean = min(max((s or 0.5) / (n or 1), 1e-3), 1 - 1e-3)
    spread = hosts.agg(F.sum(F.col("host_n") * (F.col("host_s") / F.col("host_n") - mean) ** 2)).first()[0] or 0.0
    between = max((spread - (count - 1) * mean * (1 - mean)) / max(n or 1, 1), 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)
    host_mean = (F.col("host_s") + strength * mean) / (F.col("host_n") + strength)
    site_mean = (F.col("s") + strength * host_mean) / (F.col("n") + strength)
    return (sites.join(hosts.withColumnRenamed(host, "_host"), F.col(host).eqNullSafe(F.col("_host")))
            .select(*levels, site_mean.alias("site_quality"), F.lit(mean).alias("all_quality")))


def judge(documents: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"),
          id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
          site_weight: float = SITE_WEIGHT, max_labelled: int = linear.MAX_LABELLED) -> DataFrame:
    """All columns of ``documents`` with ``text_quality``, ``site_quality``, ``quality`` and ``keep``.

    ``levels`` names the columns for a document's host and the paths below it.
    The classifier is fitted on at most ``max_labelled`` labelled rows; all
    documents count for the sites. A null or empty text has quality 0 and
    isn't kept. Null sites form a site of their own. Without any labelled
    document every text has quality 0.5. Repeated rows count each. Columns of ``documents`` with one of
    the new names are replaced.
    """
    new = ("text_quality", "site_quality", "quality", "keep")
    documents = documents.drop(*(c for c in new if c not in (id_col, text_col, *levels)))
    model = fit_classifier(documents, labels, id_col, text_col, max_labelled)
    needed = with_evidence(documents.select(*levels, text_col), model, text_col, "text_quality")
    # The columns of ``documents`` may have any name, so those of the sites have ones that are free.
    *names, site, every = free_names(documents.columns, *(f"level{i}" for i in range(len(levels))), "site", "every")
    sites = site_posteriors(needed.select(*levels, "text_quality"), list(levels), "text_quality").toDF(
        *names, site, every)

    scored = with_evidence(documents, model, text_col, "text_quality")
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(levels, names)]
    joined = scored.join(written(sites, "quality"), same, "left")
    odds = lambda p: F.log(F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6)) /
                           (1 - F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))))
    total = odds(F.col("text_quality")) + site_weight * (odds(F.col(site)) - odds(F.col(every)))
    blank = ~F.coalesce(F.col(text_col).rlike(r"\S"), F.lit(False))
    quality = F.when(blank, 0.0).otherwise(1 / (1 + F.exp(-total)))
    return joined.select(*(scored[c] for c in documents.columns), "text_quality", F.col(site).alias("site_quality"),
                         quality.alias("quality"), (quality >= threshold).alias("keep"))
