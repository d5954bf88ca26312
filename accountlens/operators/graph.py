"""Connected components and reachability in graphs of any size and shape.

:func:`components` alternates the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). Each step points the
neighbours of a node at the smallest one among them, so distances halve and even
a long chain needs few rounds. Every round is written to the shared folder,
which cuts the lineage; the folders are removed when the next round has been
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from accountlens.session import remove_folder, work_dir


def stars(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges that connect all nodes of a group: each with the group's smallest (``u`` > ``v``)."""
    least = members.groupBy(group).agg(F.min(node).alias("v"))
    return (members.select(group, F.col(node).alias("u")).join(least, group)
            .where(F.col("u") > F.col("v")).select("u", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = (edges.join(least, "u").where(F.col("v") > F.col("m"))
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(least.withColumnRenamed("m", "v"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for all but the smallest nodes themselves.

    ``edges`` has ``u`` and ``v`` of one type; self-loops and repeats are
    ignored. The result reads a written table, which stays.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")
    state, folder = None, None
    edges = edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    number = 0
    while True:
        watch = Observation(f"round {number}")
        path = f"{root}/round={number}"
        edges.distinct().observe(
            watch, F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("sum"),
        ).write.parquet(path)
        if folder:
            remove_folder(spark, folder)
        new, folder = (watch.get["n"], watch.get["sum"]), path
        written = spark.read.parquet(path)
        if new == state or not new[0]:
            return written.select(F.col("u").alias("node"), F.col("v").alias("label"))
        state, number = new, number + 1
        edges = _small_star(_large_star(written).distinct())


def reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ``node`` with each node ``above`` that a chain of edges leads to, itself included, once.

    ``nodes`` has ``node``; ``edges`` leads from ``node`` to ``above`` and may loop. Chains double in
    length from round to round, and a round that finds no new pair is the last one. The result has as
    many rows as there are such pairs, so it suits hierarchies, where nodes have few others above them.
    """
    spark = nodes.sparkSession
    root = work_dir(spark, "reachable")
    # ``steps`` leads exactly as far as ``found`` is complete.
    found = nodes.select("node", F.col("node").alias("above")).distinct()
    steps = edges.select("node", "above").distinct()
    known, number = None, 0
    while True:
        path, watch = f"{root}/round={number}", Observation(f"round {number}")
        steps.write.parquet(f"{path}/steps")
        found.observe(watch, F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/found")
        if number:
            remove_folder(spark, f"{root}/round={number - 1}")
        steps, found = (spark.read.parquet(f"{path}/{name}") for name in ("steps", "found"))
        if watch.get["n"] == known:
            return found
        known, number = watch.get["n"], number + 1
        via = steps.withColumnRenamed("above", "via")
        farther = via.join(found.withColumnRenamed("node", "via"), "via").select("node", "above")
        found = found.unionByName(farther).distinct()
        steps = via.join(steps.withColumnRenamed("node", "via"), "via").select("node", "above").distinct()
