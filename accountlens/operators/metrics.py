"""User-defined metrics: an aggregate over model tables by dimensions, then a formula per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def calculated_insight(df: DataFrame, dimensions: list[str], measures: dict[str, Column | str],
                       formulas: dict[str, Column | str] | None = None) -> DataFrame:
    """Group ``df`` by ``dimensions``, compute ``measures``, then ``formulas`` over the measures.

    Measures and formulas are Columns or Spark SQL strings; the aggregate is
    planned as a partial plus final aggregate, formulas run per output row.
    """
    out = df.groupBy(*dimensions).agg(*[_expr(e).alias(n) for n, e in measures.items()])
    if formulas:
        out = out.withColumns({n: _expr(e) for n, e in formulas.items()})
    return out
