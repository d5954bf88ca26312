"""Exact similarity join of documents by the Jaccard distance of their shingle sets.

The distance is a metric, so pivots can divide the space: a document belongs to
the region of its nearest pivot, and any partner within ``eps`` of it is at most
``2 * eps`` farther from that pivot than from its own. Documents within this
window of another region are copied there, and regions are joined one by one,
dividing again while that makes them smaller.

Unrelated documents share no shingle and lie at distance 1 from each other, so
documents are no use as pivots for the corpus as a whole. There single shingles
are the pivots: a document is near those that it holds. Two documents whose
distance is at most ``eps`` can't differ in more than a small part of their
shingles, so each goes to the regions of its first few shingles in hash order,
with enough spare to skip the most common of them, such as those of passages that
many documents share. Regions that overlap are joined as one, with documents as
pivots.

Documents with equal sets are one throughout, so copies cost nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.llm.texts import U64, blocks, distinct_per_text, list_column, mix, shingles, words
from accountlens.operators.graph import components, stars
from accountlens.session import remove_folder, work_dir

#: Most shingles of all documents that are joined in one task.
REGION_SHINGLES = 2_000_000
#: Places where documents are compared, a hundred bytes or so each, up to which they go to every task.
SENT_ROWS = 200_000
#: Regions of so many documents are compared directly.
LEAF = 48


#: Shingles that every document looks at beyond the least number, besides a tenth of its own.
SPARE = 12


def spare(n):
    """Shingles that a document of ``n`` looks at beyond the least number; never falls as ``n`` grows."""
    return SPARE + n // 10


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set."""
    sums = np.array([s.sum(dtype=U64) for s in sets], U64)
    mixed = np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], U64)
    return mix(mixed + sums * U64(3) + np.array([len(s) for s in sets], U64))


def shingle_heads(documents: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per document: id, number of shingles, set key, a hash of the text, and its first shingles in hash order."""
    def run(batches):
        for batch in batches:
            for b in blocks(batch.column("text")):
                sets = distinct_per_text(*shingles(words(b), size))
                n = np.array([len(s) for s in sets])
                least = n + (-percent * n) // 100 + 1
                heads = [s[:k].view(np.int64) for s, k in zip(sets, least + spare(n))]
                rows = slice(b.first, b.first + len(b))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[rows], batch.column("text_hash")[rows], pa.array(n),
                     pa.array(set_keys(sets).view(np.int64)), list_column(heads, pa.int64())],
                    names=["id", "text_hash", "n", "key", "head"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                             F.xxhash64(text_col).alias("text_hash"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, text_hash long, n long, key long, head array<long>")


class Region:
    """Sets that are compared in one task, and which of them are known to be connected."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.eps = percent, 1 - percent / 100
        self.size = np.array([len(s) for s in sets])
        _, flat, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles are numbered from the rarest on.
        order = np.argsort(held, kind="stable")
        self.held, number = held[order], np.empty(len(held), np.int64)
        number[order] = np.arange(len(held))
        self.sets = np.split(number[flat], np.cumsum(self.size)[:-1])
        self.seen = np.zeros(len(held), bool)
        self.label = np.arange(len(sets))

    def parts(self) -> list[np.ndarray]:
        """The region cut by its rarest shingles: only members of one part can be within the threshold."""
        shingle, member = [], []
        for k, s in enumerate(self.sets):
            least = len(s) + (-self.percent * len(s)) // 100 + 1
            head = np.partition(s, least - 1)[:least] if least < len(s) else s
            head = head[self.held[head] > 1]
            shingle.append(head)
            member.append(np.full(len(head), k))
        shingle, member = np.concatenate(shingle), np.concatenate(member)
        order = np.argsort(shingle, kind="stable")
        shingle, member = shingle[order], member[order]
        same = shingle[1:] == shingle[:-1]
        a, b = member[1:][same], member[:-1][same]
        part = np.arange(len(self.sets))
        while (part[a] != part[b]).any():
            least = np.minimum(part[a], part[b])
            np.minimum.at(part, part[a], least)
            np.minimum.at(part, part[b], least)
            while (part != part[part]).any():
                part = part[part]
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        return [p for p in np.split(order, cuts) if len(p) > 1]

    def shared(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Size of the intersection of the pivot's set with each of the others'."""
        self.seen[self.sets[pivot]] = True
        flat = np.concatenate([self.sets[k] for k in others])
        starts = np.cumsum(self.size[others]) - self.size[others]
        found = np.add.reduceat(self.seen[flat].view(np.int8), starts, dtype=np.int64)
        self.seen[self.sets[pivot]] = False
        return found

    def distances(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Jaccard distances from the pivot; those within the threshold are connected on the way."""
        both = self.shared(pivot, others)
        union = self.size[pivot] + self.size[others] - both
        near = np.append(others[100 * both >= self.percent * union], pivot)
        joined = np.unique(self.label[near])
        if len(joined) > 1:
            self.label[np.isin(self.label, joined)] = joined[0]
        return 1 - both / union

    def join(self, members: np.ndarray) -> None:
        """Connect all members within the threshold of each other, directly or through others."""
        if len(members) > LEAF:
            pivots = members[np.linspace(0, len(members) - 1, 8).astype(int)]
            far = np.stack([self.distances(p, members) for p in pivots])
            inside = far <= far.min(axis=0) + 2 * self.eps + 1e-9
            if inside.sum(axis=1).max() <= 0.7 * len(members):
                for cell in inside:
                    if cell.sum() > 1:
                        self.join(members[cell])
                return
        for k, pivot in enumerate(members[:-1]):
            rest = members[k + 1:]
            # Only sets of a fitting size that aren't connected with the pivot yet.
            own, size = self.size[pivot], self.size[rest]
            fits = 100 * np.minimum(own, size) >= self.percent * np.maximum(own, size)
            rest = rest[fits & (self.label[rest] != self.label[pivot])]
            if len(rest):
                self.distances(pivot, rest)


def _join_region(size: int, percent: int):
    """Links (``u`` > ``v``, set keys) among the texts of a region."""
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        for b in blocks(table["text"]):
            found = distinct_per_text(*shingles(words(b), size))
            sets.update((int(k), s) for k, s in zip(set_keys(found).view(np.int64), found) if len(s))
        if len(sets) < 2:
            return schema.empty_table()
        keys = np.array(sorted(sets))
        region = Region([sets[int(k)] for k in keys], percent)
        for part in region.parts():
            region.join(part)
        linked = region.label != np.arange(len(keys))
        return pa.Table.from_arrays([pa.array(keys[linked]), pa.array(keys[region.label[linked]])], schema=schema)
    return run


def _regions(heads: DataFrame, percent: int, most: int, keep) -> DataFrame:
    """``key`` and ``region``: sets within the threshold of each other share a region of at most ``most`` shingles."""
    pairs = heads.select("key", "n", F.explode("head").alias("shingle"))
    counts = pairs.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > 1)
    pairs = keep(pairs.join(counts, "shingle"), "shared")
    # Two sets within the threshold share more shingles of their heads than either skips here, and both skip the
    # most common first, so the rarest that they share stays with both. The head of a short set
    # is all of it and shares no more than the smallest partner holds, so fewer than that are skipped.
    partner = F.ceil(F.col("n") * percent / 100)
    skipped = F.least(SPARE + F.floor(partner / 10), partner - 1)
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("held"), "shingle"))
    used = keep(pairs.withColumn("rank", rank).where(F.col("rank") > skipped).select("key", "n", "shingle"), "used")
    joined = components(stars(used, "key", "shingle"))
    sets = used.select("key", "n").distinct()
    placed = keep(sets.join(joined.withColumnRenamed("node", "key"), "key", "left")
                  .select("key", "n", F.coalesce("label", "key").alias("region")), "placed")
    sizes = placed.groupBy("region").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    sized = placed.join(sizes, "region")
    fitting = sized.where(F.col("total") <= most).select("key", F.concat_ws(":", F.lit("all"), "region").alias("region"))

    # Sets within the threshold also have sizes within it, so a region too large for a task is divided by size:
    # each part holds the sets of two neighbouring steps, and only one still too large is joined in pairs of blocks.
    step = F.floor(F.log(F.col("n").cast("double")) / (math.log(100 / percent) + 1e-9))
    banded = (sized.where(F.col("total") > most)
              .select("key", "n", "region", F.explode(F.array(step, step + 1)).alias("step")))
    parts = F.greatest(F.lit(1), F.ceil(F.col("total") * 2 / most)).cast("int")
    parts = F.when(F.col("total") <= most, 1).otherwise(parts)
    groups = banded.groupBy("region", "step").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("sets"))
    large = (banded.join(groups.where("sets > 1").withColumn("parts", parts), ["region", "step"])
             .withColumn("own", F.pmod(F.xxhash64("key", "step"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    block = F.concat_ws(":", "region", "step", F.least("own", "other"), F.greatest("own", "other"))
    return fitting.unionByName(large.select("key", block.alias("region")))


def similar_groups(documents: DataFrame, size: int = 3, percent: int = 90, id_col: str = "doc_id",
                   text_col: str = "text", region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """The group of similar documents that each document belongs to.

    A document's set holds its distinct runs of ``size`` words, in any case of
    A-Z, or all its words as one run if it has fewer. Two documents are linked
    if the intersection of their sets is at least ``percent`` hundredths of the
    union. Returns ``id_col``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links, one row per input row. A null text or one
    without words has no shingles and is its own group. Null ids are grouped
    like others but never name a group that has another id.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "jaccard")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    heads = keep(shingle_heads(documents, id_col, text_col, size, percent), "heads")
    sets = heads.where(F.col("n") > 0)
    least = sets.groupBy("key").agg(F.min("id").alias("least"), F.min(F.struct("id", "text_hash")).alias("one"),
                                    F.max("n").alias("n"), F.any_value("head").alias("head"))
    regions = keep(_regions(least.select("key", "n", "head"), percent, region_shingles, keep), "regions")
    for name in ("shared", "used", "placed"):  # the largest tables, which only the regions are made of
        remove_folder(spark, f"{folder}/{name}")

    # One document of each set lends its text to the set's regions.
    lent = (least.select("key", "one.id", "one.text_hash").join(regions, "key")
            .groupBy("id", "text_hash").agg(F.collect_set("region").alias("regions")))
    lent = keep(lent, "lent")
    if (lent.agg(F.sum(F.size("regions"))).first()[0] or 0) <= SENT_ROWS:
        lent = F.broadcast(lent)  # else the texts are shuffled to it
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    texts = documents.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"),
                             F.xxhash64(text_col).alias("own_hash"))
    links = (texts.join(lent, same).select(F.explode("regions").alias("region"), "text")
             .groupBy("region").applyInArrow(_join_region(size, percent), "u long, v long"))
    labels = components(links)

    groups = sets.groupBy("key").agg(F.min("id").alias("least")).join(
        labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    names = groups.groupBy("label").agg(F.min("least").alias("component_id"))
    named = groups.join(names, "label").select("key", "component_id")
    return heads.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
