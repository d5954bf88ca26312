"""Ordered groups looked at in chunks of time, so that one very large group isn't sorted in one task.

Inside a chunk a window does the work; between the chunks of a group only one row for each of them travels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, key: str, order: str, value: Column, name: str, after: bool = False,
                   chunk: str = "day") -> DataFrame:
    """Adds ``value`` of the row before each one in its group, or ``after`` it, as ``name``; null at the end.

    ``order`` is a timestamp that no two rows of a group share, and ``value`` is never null.
    """
    rows = df.withColumns({"_chunk": F.date_trunc(chunk, order), "_value": value})

    def direction(c: str) -> Column:
        return F.desc(c) if after else F.asc(c)

    near = rows.withColumn("_near", F.lag("_value").over(Window.partitionBy(key, "_chunk").orderBy(direction(order))))
    edge = F.min_by if after else F.max_by
    edges = rows.groupBy(key, "_chunk").agg(edge("_value", order).alias("_edge"))
    far = edges.select(key, "_chunk", F.lag("_edge").over(Window.partitionBy(key).orderBy(direction("_chunk"))).alias("_far"))
    return near.join(far, [key, "_chunk"]).select(*df.columns, F.coalesce("_near", "_far").alias(name))


def totals_before(amounts: DataFrame, marks: DataFrame, key: str, at: str, amount: str, chunk: str = "day") -> DataFrame:
    """``marks`` (``key`` and ``at``) with the sum of ``amount`` over the rows of the group earlier than ``at``, as ``total``.

    The work grows with amounts and marks, not with the pairs of them.
    """
    rows = (amounts.select(key, at, F.col(amount).cast("long").alias("_amount"))
            .unionByName(marks.select(key, at).distinct(), allowMissingColumns=True)
            .withColumn("_chunk", F.date_trunc(chunk, at)))
    # Marks (without an amount) come first among equals, so that they only see what is earlier.
    inside = Window.partitionBy(key, "_chunk").orderBy(at, F.col("_amount").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("_near", F.sum("_amount").over(inside)).where(F.col("_amount").isNull())
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    far = rows.groupBy(key, "_chunk").agg(F.sum("_amount").alias("_sum")).select(
        key, "_chunk", F.sum("_sum").over(earlier).alias("_far"))
    totals = near.join(far, [key, "_chunk"]).select(
        key, at, (F.coalesce("_near", F.lit(0)) + F.coalesce("_far", F.lit(0))).alias("total"))
    return marks.join(totals, [key, at])
