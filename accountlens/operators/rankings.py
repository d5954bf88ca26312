"""Ordered results: top-k with a rank, previews and exact repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import hash_unit
from accountlens.session import written


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str | Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be total) numbered ``rank`` 1..k.

    ``orderBy().limit(k)`` plans as a per-partition top-k and one merge of at
    most ``k`` rows per partition; the rank window then runs over ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """All rows of ``df`` numbered 1, 2, 3 ... in ``order`` (which must be total) in column ``name``.

    The rows are sorted in ranges, one per task, and each knows its place in its range. Only the
    sizes of the ranges, one row each, are added up in one task.
    """
    place = f"{name}__place"
    rows = written(df.orderBy(*order).withColumn(place, F.monotonically_increasing_id()), "number_rows")
    # The id's upper bits number the range, its lower 33 bits the row in it.
    rows = rows.withColumn(f"{name}__range", F.shiftright(place, 33))
    earlier = Window.orderBy(f"{name}__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(f"{name}__range").agg(F.count(F.lit(1)).alias("size")).select(
        f"{name}__range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(f"{name}__before"))
    number = F.col(f"{name}__before") + F.col(place).bitwiseAND((1 << 33) - 1) + 1
    return rows.join(sizes, f"{name}__range").select(*df.columns, number.alias(name))


def preview(df: DataFrame, order: list[Column], n: int, columns: list[str | Column]) -> DataFrame:
    """The first ``n`` rows of a result in a fixed order, with their rank."""
    return top_k(df, order, n, columns)


def sample_exact(df: DataFrame, k: int, key: str, seed: int | str, invert: bool = False) -> DataFrame:
    """Take, or drop, exactly ``k`` rows in repeatable hash order (``u`` then ``key``).

    Dropping happens only when there are more than ``k`` rows; otherwise all
    rows are returned. Adds column ``u``.
    """
    with_u = df.withColumn("u", hash_unit(F.col(key), seed))
    first = with_u.orderBy(F.col("u"), F.col(key)).limit(k)
    if not invert:
        return first
    # When there are at most k rows the first k are all rows and nothing is dropped.
    more_than_k = with_u.limit(k + 1).select(F.count(F.lit(1)) > F.lit(k)).scalar()
    dropped = with_u.join(first.select(key), key, "left_anti")
    return dropped.unionByName(with_u.where(~more_than_k))
