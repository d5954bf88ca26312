"""Segments: score-only assignment, strict membership and member counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_NAMES = ("At Risk", "Healthy", "Upsell Ready")


@dataclass(frozen=True)
class SegmentRule:
    """A named segment and its condition, as a Column or a SQL expression string."""

    name: str
    condition: Column | str

    def column(self) -> Column:
        return F.expr(self.condition) if isinstance(self.condition, str) else self.condition


#: Score-only rules, first match wins.
SCORE_RULES = (
    SegmentRule("At Risk", "health_score < 40"),
    SegmentRule("Healthy", "health_score < 75"),
    SegmentRule("Upsell Ready", "health_score >= 75"),
)

#: Strict rules, each applied on its own: Upsell Ready also needs demo visits and open pipeline.
STRICT_RULES = (
    SegmentRule("At Risk", "health_score < 40"),
    SegmentRule("Healthy", "health_score >= 40 AND health_score < 75"),
    SegmentRule("Upsell Ready", "health_score >= 75 AND demo_visits > 0 AND open_deals > 0"),
)


def assign_segment(scores: DataFrame, rules=SCORE_RULES) -> DataFrame:
    """Adds ``segment``: the first rule that holds; a null score gets a null segment."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.column(), F.lit(False))
        expr = F.when(cond, F.lit(rule.name)) if expr is None else expr.when(cond, F.lit(rule.name))
    return scores.withColumn("segment", expr)


def in_segment(name: str, rules=STRICT_RULES) -> Column:
    """Whether a score row meets the rule called ``name``; an unknown value doesn't."""
    (rule,) = (r for r in rules if r.name == name)
    return F.coalesce(rule.column(), F.lit(False))


def segment_members(facts: DataFrame, rules=STRICT_RULES) -> DataFrame:
    """One row per account and segment whose rule holds; an account may have none."""
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(r.column(), F.lit(False)), F.lit(r.name)) for r in rules]))
    return facts.select("account_id", F.explode(hits).alias("segment"))


def segment_counts(spark: SparkSession, members: DataFrame, names=SEGMENT_NAMES) -> DataFrame:
    """Members per segment name, every name shown, 0 for an empty segment."""
    # At most one row per segment name after the aggregate, so it is safe to broadcast.
    counts = members.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"))
    # The segment names are a fixed list of a few rows.
    all_names = spark.createDataFrame([(n,) for n in names], "segment string")
    return (all_names.join(F.broadcast(counts), "segment", "left")
            .select("segment", F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members")))


#: Segments from worst to best, for the direction of a transition.
SEGMENT_ORDER = ("At Risk", "Healthy", "Upsell Ready")


def segment_transitions(trends: DataFrame, rules=SCORE_RULES, order=SEGMENT_ORDER) -> DataFrame:
    """Account loads whose score segment differs from the one at the account's previous load.

    ``trends`` has account_id, as_of, health_score and prev_health_score, one
    row per account and load (as :func:`accountlens.operators.actions.metric_trends`
    gives). An account's first load has no previous segment and is never a
    transition. Returns account_id, as_of, previous_segment, segment,
    previous_score, health_score and direction (``worse`` or ``better``).
    Row-wise only: no shuffle beyond the one that built the trends.
    """
    def position(c: str) -> Column:
        expr = None
        for i, name in enumerate(order):
            expr = (F.when(F.col(c) == name, F.lit(i)) if expr is None
                    else expr.when(F.col(c) == name, F.lit(i)))
        return expr

    now = assign_segment(trends.select("account_id", "as_of", "health_score", "prev_health_score"), rules)
    before = assign_segment(now.select("account_id", "as_of", F.col("segment").alias("new_segment"),
                                       F.col("health_score").alias("new_score"),
                                       F.col("prev_health_score").alias("health_score")), rules)
    changed = before.where(F.col("segment").isNotNull() & (F.col("segment") != F.col("new_segment")))
    return changed.select(
        "account_id", "as_of", F.col("segment").alias("previous_segment"), F.col("new_segment").alias("segment"),
        F.col("health_score").alias("previous_score"), F.col("new_score").alias("health_score"),
        F.when(position("new_segment") < position("segment"), F.lit("worse")).otherwise(F.lit("better"))
        .alias("direction"))
