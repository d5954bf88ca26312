"""Exact top-k search by inner product over a vector-approximation file.

The approximation file holds one byte per component: the cell of a uniform grid
over that dimension's range. Cells alone bound a score from both sides. A
search scans the cells, keeps the vectors whose upper bound reaches the kth
best lower bound, and then reads exact vectors in the order of their bounds:
first the k most promising of each query, then only those whose bound still
reaches the kth exact score. What is left out provably can't be in the result.
A bound that only ties with the kth best counts for the smaller id, so a query whose
scores are all equal keeps few candidates, too. The first slice of the file is scanned
before the others and gives each query a bound to start from.

Vectors and queries meet in blocks: a task scores one slice of the file
against one block of queries, so its memory is bounded whatever the totals.
Of identical vectors only the k + 1 with the smallest ids can be in any
result, so the others are set aside before the scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.session import work_dir

#: Vectors of the approximation file, and queries, that meet in one task.
SLICE_ROWS = 4096
QUERY_ROWS = 2048

CELLS = 256


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, each component as floor(scale * x); rows with null or non-finite parts are left out."""
    v = F.col(vector_col)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & v.isNotNull() & ~bad)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(v, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("v")))


def matrix(column: pa.ChunkedArray | pa.Array, kind=np.float64) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(kind).reshape(len(column), -1)


def grid(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Lowest component and cell width of every dimension, over all vectors."""
    parts = rows.select(F.posexplode("v").alias("dim", "x")).groupBy("dim").agg(F.min("x"), F.max("x"))
    found = sorted(tuple(r) for r in parts.collect())
    low = np.array([r[1] for r in found], np.float64)
    high = np.array([r[2] for r in found], np.float64)
    return low, np.ceil((high - low + 1) / CELLS)


def approximation_file(rows: DataFrame, low: np.ndarray, width: np.ndarray, slices: int) -> DataFrame:
    """``vec_id``, ``slice`` and ``cells``, one byte per dimension."""
    def run(batches):
        for batch in batches:
            v = matrix(batch.column("v"))
            cells = ((v - low) // width).astype(np.uint8) if len(v) else np.zeros((0, len(low)), np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("slice"), pa.array([c.tobytes() for c in cells], pa.binary())],
                names=["vec_id", "slice", "cells"])
    placed = rows.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
    return placed.mapInArrow(run, "vec_id long, slice int, cells binary")


def _scan(low: np.ndarray, width: np.ndarray, k: int):
    """Candidates of one slice for one block of queries, by bounds alone."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("bound", pa.float64()),
                        ("floor", pa.float64())])

    def run(cells: pa.Table, queries: pa.Table) -> pa.Table:
        if not cells.num_rows or not queries.num_rows:
            return schema.empty_table()
        cells = cells.sort_by("vec_id")
        ids = cells["vec_id"].to_numpy()
        c = np.frombuffer(b"".join(cells["cells"].to_pylist()), np.uint8).reshape(len(ids), -1)
        least = c * width + low
        query_ids, q = queries["vec_id"].to_numpy(), matrix(queries["v"])
        reach = queries["reach"].to_numpy()
        out = []
        for at in range(0, len(q), 256):
            part, part_ids = q[at:at + 256], query_ids[at:at + 256]
            # A component lies in [least, least + width - 1]; negative query parts reach their bound at the other end.
            base = part @ least.T
            under = base + np.minimum(part, 0) @ (width - 1)[:, None]
            over = base + np.maximum(part, 0) @ (width - 1)[:, None]
            own = part_ids[:, None] == ids[None, :]
            under[own] = over[own] = -np.inf
            n = min(k, len(ids))
            kth = np.partition(under, len(ids) - n, axis=1)[:, len(ids) - n]
            if len(ids) < k + 1:
                kth[:] = -np.inf  # fewer than k others may be here
            # The id of the kth best: ids are in order, so it is the last one needed of those that tie.
            needed = n - (under > kth[:, None]).sum(axis=1)
            last = ids[(np.cumsum(under == kth[:, None], axis=1) >= needed[:, None]).argmax(axis=1)]
            known = reach[at:at + 256]
            last = np.where(known > kth, np.iinfo(np.int64).max, last)
            kth = np.maximum(kth, known)[:, None]
            i, j = np.nonzero(((over > kth) | ((over == kth) & (ids <= last[:, None]))) & ~own)
            out.append((part_ids[i], ids[j], over[i, j], under[i, j]))
        columns = [np.concatenate(x) for x in zip(*out)]
        return pa.Table.from_arrays([pa.array(x) for x in columns], schema=schema)
    return run


def _exact(candidates: DataFrame, rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Candidates with their exact score."""
    q = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    score = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda s, x: s + x)
    return (candidates.join(rows.select("vec_id", "v"), "vec_id").join(q, "query_id")
            .select("query_id", "vec_id", score.alias("score")))


def top_k(vectors: DataFrame, queries: DataFrame | None = None, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding", slice_rows: int = SLICE_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    ``queries`` has the same columns as ``vectors``; by default every vector
    is a query. Components count as floor(scale * x), so scores are whole
    numbers; a vector with the query's own id is no candidate; ties go to the
    smaller id. Vectors that are null or hold null or non-finite components
    take no part. All vectors have one length. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows if there are
    fewer candidates. Rows that repeat an id count once per different vector.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vector_search")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = whole_vectors(vectors, id_col, vector_col, scale).distinct()
    asked = (whole_vectors(queries, id_col, vector_col, scale).distinct() if queries is not None else rows)
    same = Window.partitionBy("v").orderBy("vec_id")
    rows = keep(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    asked = keep(asked, "queries")
    n, n_asked = rows.count(), asked.count()
    if not n or not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    slices, query_blocks = -(-n // slice_rows), -(-n_asked // query_rows)

    low, width = grid(rows)
    cells = keep(approximation_file(rows, low, width, slices), "cells")
    all_blocks = F.sequence(F.lit(0), F.lit(query_blocks - 1))
    by_floor, by_bound = (Window.partitionBy("query_id").orderBy(F.desc(c), "vec_id") for c in ("floor", "bound"))

    def scan(first: int, last: int, reach: DataFrame | None, name: str) -> DataFrame:
        """Candidates from the slices ``first`` to ``last``."""
        start = F.coalesce("reach", F.lit(float("-inf"))) if reach is not None else F.lit(float("-inf"))
        known = asked if reach is None else asked.join(reach.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        placed = known.select("vec_id", "v", start.alias("reach"),
                              F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int").alias("query_block"),
                              F.explode(F.sequence(F.lit(first), F.lit(last))).alias("slice"))
        part = cells.where(F.col("slice").between(first, last)).withColumn("query_block", F.explode(all_blocks))
        return keep(part.groupBy("slice", "query_block").cogroup(placed.groupBy("slice", "query_block"))
                    .applyInArrow(_scan(low, width, k), "query_id long, vec_id long, bound double, floor double"), name)

    def kth_floor(candidates: DataFrame) -> DataFrame:
        """The kth best lower bound of each query, and whose it is."""
        return (candidates.withColumn("n", F.row_number().over(by_floor)).where(F.col("n") == k)
                .select("query_id", F.col("floor").alias("reach"), F.col("vec_id").alias("reach_id")))

    def may_beat(bound: str, vec_id: str):
        """Whether a candidate's upper bound beats a score, ties going to the smaller id."""
        return (F.col("bound") > F.col(bound)) | ((F.col("bound") == F.col(bound)) & (F.col("vec_id") <= F.col(vec_id)))

    candidates = scan(0, 0, None, "first_candidates")
    if slices > 1:
        candidates = candidates.unionByName(scan(1, slices - 1, kth_floor(candidates).drop("reach_id"), "candidates"))

    # The kth best lower bound over all slices, then the k most promising candidates read exactly.
    able = (candidates.join(kth_floor(candidates), "query_id", "left")
            .where(F.col("reach").isNull() | may_beat("reach", "reach_id")).select("query_id", "vec_id", "bound"))
    able = able.withColumn("n", F.row_number().over(by_bound))
    first = keep(_exact(able.where(F.col("n") <= k), rows, asked), "first")
    kth = first.groupBy("query_id").agg(F.min(F.struct("score", (-F.col("vec_id")).alias("id"))).alias("kth")).select(
        "query_id", F.col("kth.score").alias("kth"), (-F.col("kth.id")).alias("kth_id"))
    rest = _exact(able.where(F.col("n") > k).join(kth, "query_id").where(may_beat("kth", "kth_id")), rows, asked)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
