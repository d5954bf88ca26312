"""Anonymous page views credited to the person seen before or after in the same browser."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import normalize_email
from accountlens.operators.activity import unique_events


def stitch_visitors(events: DataFrame, chunk: str = "hour", also: tuple[str, ...] = ()) -> DataFrame:
    """Each event with the person it belongs to, and whether that is its own, an earlier or a later one.

    An anonymous event takes the last person before it under the same
    ``anonymous_id``, else the first one after it; order is by ``ts``, then ``event_id``.
    The events of an id are looked at in chunks of time (one ``hour``), so one
    that very many visitors share isn't sorted in one task. Across chunks only the first and
    last person of each are carried, one row per id and chunk. ``also`` names further columns to pass on.
    """
    keys = ["anonymous_id", "chunk"]
    seen = unique_events(events, ["anonymous_id", "ts", "user_email", *also]).select(
        *also, "event_id", "anonymous_id", "ts", normalize_email("user_email").alias("person"),
        F.date_trunc(chunk, "ts").alias("chunk"))

    # Both directions look at preceding rows only, so each takes one pass.
    forward = Window.partitionBy(*keys).orderBy("ts", "event_id")
    backward = Window.partitionBy(*keys).orderBy(F.desc("ts"), F.desc("event_id"))
    near = seen.withColumns({"before": F.last("person", ignorenulls=True).over(forward),
                             "after": F.last("person", ignorenulls=True).over(backward)})

    at = F.struct("ts", "event_id")
    chunks = seen.where(F.col("person").isNotNull()).groupBy(*keys).agg(
        F.min_by("person", at).alias("first"), F.max_by("person", at).alias("last"))
    every = seen.groupBy(*keys).agg(F.lit(1).alias("one")).drop("one").join(chunks, keys, "left")
    earlier = Window.partitionBy("anonymous_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("anonymous_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    far = every.select(*keys, F.last("last", ignorenulls=True).over(earlier).alias("far_before"),
                       F.last("first", ignorenulls=True).over(later).alias("far_after"))

    before, after = F.coalesce("before", "far_before"), F.coalesce("after", "far_after")
    match = (F.when(F.col("person").isNotNull(), "own").when(before.isNotNull(), "earlier")
             .when(after.isNotNull(), "later").otherwise("none"))
    return near.join(far, keys, "left").select(
        "event_id", "anonymous_id", "ts", F.coalesce("person", before, after).alias("user_email"), match.alias("match"),
        *also)
