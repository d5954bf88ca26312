"""Structured Streaming jobs over the CRM change feed, the enrichment records and both event feeds.

Each job reads its source as a stream, processes what is available and
stops (``availableNow``), so the same code runs continuously with another
trigger. State lives in the checkpoint and in snapshot tables, so a stopped
job resumes where it left off and gives the same result as its batch form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators import activity, profiles, scoring, segments
from accountlens.operators.profiles import ACCOUNT_PROFILE_COLUMNS
from accountlens.session import written
from accountlens.streaming.snapshots import SnapshotTable, bucket_of, replacing

#: Lateness allowed on event time by the activity rollup, longer than any delay in the feeds.
ROLLUP_LATENESS = "11 days"

#: Version of a snapshot of all accounts, before that of any micro-batch.
FIRST_SNAPSHOT = -1


def event_time(ts: str = "ts") -> Column:
    """A timestamp-without-zone column as an instant in UTC, whatever the session time zone.

    ``withWatermark`` needs a zoned timestamp; counting microseconds from the
    epoch keeps the wall-clock value as UTC.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")
    return F.timestamp_micros(micros)


def run_available(stream: DataFrame, checkpoint: str, sink: dict) -> None:
    """Run a streaming query over everything available, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if "foreach_batch" in sink:
        writer = writer.foreachBatch(sink["foreach_batch"]).outputMode(sink.get("mode", "append"))
    else:
        writer = writer.format("parquet").option("path", sink["path"]).outputMode("append")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_profile_upsert(changes: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the current account profile table from a stream of CRM changes.

    Each micro-batch folds its changes into the previous snapshot: per
    account the greatest (modstamp, change_id) wins, DELETE winners kept as
    tombstones so that an older version arriving later still loses.
    Returns the current profiles after the stream has caught up.
    """
    table = SnapshotTable(changes.sparkSession, target, "bucket", bucket_of("account_id"))
    merge = table.batches(profiles.upsert_profile, lambda batch: profiles.upsert_profile(None, batch))
    run_available(changes, checkpoint, {"foreach_batch": merge})
    state = table.read()
    if state is None:
        return changes.sparkSession.createDataFrame([], changes.select(*ACCOUNT_PROFILE_COLUMNS).schema)
    return profiles.live_profiles(state)


def stream_firmographic_upsert(records: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the current firmographic profile per domain from a stream of enrichment records."""
    table = SnapshotTable(records.sparkSession, target, "bucket", bucket_of("domain"))

    def merge(state, fresh):
        return profiles.firmographic_state(fresh.drop("domain").withColumnRenamed("stored_domain", "domain"), state)

    run_available(records, checkpoint, {"foreach_batch": table.batches(merge, profiles.firmographic_state)})
    state = table.read()
    if state is None:
        state = profiles.firmographic_state(records.sparkSession.createDataFrame([], records.schema), None)
    return profiles.firmographic_profiles(state)


def stream_append_unique(events: DataFrame, path: str, checkpoint: str, delay: str | None = None) -> DataFrame:
    """Append every event to a Parquet sink once per ``event_id``.

    Without ``delay`` nothing is dropped for lateness and the seen ids stay
    in state; with a delay the state is bounded by a watermark on event time
    and rows later than the delay may be dropped.
    """
    cols = events.columns
    if delay is None:
        unique = events.dropDuplicates(["event_id"])
    else:
        unique = (events.withColumn("__event_time", event_time()).withWatermark("__event_time", delay)
                  .dropDuplicatesWithinWatermark(["event_id"]).select(*cols))
    run_available(unique, checkpoint, {"path": path})
    return events.sparkSession.read.schema(events.schema).parquet(path)


def stream_activity_rollup(web_events: DataFrame, usage_events: DataFrame, target: str, checkpoint: str,
                           lateness: str = ROLLUP_LATENESS) -> DataFrame:
    """Keep daily per-person activity partials current from both event streams.

    Events are deduplicated per feed within the lateness allowance, then
    summed per person and UTC day in a one-day tumbling window. The query
    runs in update mode and each micro-batch replaces the updated
    (person, day) rows of the daily table, so the last open days are kept
    current instead of waiting for the watermark. The daily table is
    partitioned by day and a micro-batch rewrites only the days it touches.
    Returns the daily table.
    """
    def once(feed: DataFrame, columns: list[str]) -> DataFrame:
        # Each feed has a watermark of its own and the slower one decides what is late.
        return (feed.select("event_id", *columns).withColumn("event_time", event_time())
                .withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"]))

    events = activity.daily_events(web_events, usage_events, once, ("event_time",))
    daily = events.groupBy(F.window("event_time", "1 day"), "user_email", activity.event_day("ts").alias("day")).agg(
        *[F.sum(c).cast("long").alias(c) for c in activity.DAILY_COLUMNS], F.max("ts").alias("last_ts"))
    daily = daily.drop("window")
    table = SnapshotTable(web_events.sparkSession, target, "day")
    run_available(daily, checkpoint, {"foreach_batch": table.batches(replacing(["user_email", "day"])),
                                      "mode": "update"})
    state = table.read()
    if state is None:
        return daily.sparkSession.createDataFrame([], daily.schema)
    return state


def stream_person_summary(web_events: DataFrame, usage_events: DataFrame, as_of, target: str, checkpoint: str) -> DataFrame:
    """Keep the 30-day web and product summary of every person current from both event streams.

    A micro-batch adds its new events to the partials of their sessions and days, however late they
    are, and then summarises the people of the buckets that it touched. So a session may go on
    over midnight, several batches or a restart. Returns the summary.
    """
    spark = web_events.sparkSession
    bucket = bucket_of("user_email")
    sessions = SnapshotTable(spark, f"{target}/sessions", "bucket", bucket)
    people = SnapshotTable(spark, f"{target}/people", "bucket", bucket)
    add = sessions.batches(lambda stored, fresh: activity.merge_sessions(stored.unionByName(fresh)), activity.merge_sessions)

    def update(batch: DataFrame, batch_id: int) -> None:
        add(batch.drop("event_id"), batch_id)
        if not people.has_version(batch_id) and (touched := sessions.partitions(batch_id)):
            people.commit(activity.person_summary(sessions.read(touched), as_of), batch_id)

    steps = activity.activity_steps(web_events, usage_events)
    run_available(steps.dropDuplicates(["feed", "event_id"]), checkpoint, {"foreach_batch": update})
    summary = people.read()
    if summary is None:
        summary = activity.person_summary(spark.createDataFrame([], steps.schema), as_of)
    # People move between companies, so these are counted when the summary is read.
    counted = activity.count_per_group(summary, ["account_id_external"], "active_users")
    return counted.select(*summary.columns, "active_users")


def refresh_insights(changes: DataFrame, inputs: scoring.ScoreInputs, as_of, target: str,
                     checkpoint: str) -> DataFrame:
    """Rescore accounts whose CRM record changed and keep one snapshot row per account and ``as_of``.

    The first run for an ``as_of`` takes note of the changes so far and then scores every account
    once; later micro-batches rescore only the changed ids that are accounts and replace
    their rows. A new ``as_of`` (another target) recomputes all. Returns the snapshot.
    """
    as_of = scoring.as_date(as_of)
    table = SnapshotTable(changes.sparkSession, target, "bucket", bucket_of("account_id"))

    def scores(only: DataFrame | None = None) -> DataFrame:
        s = scoring.health_score(inputs, as_of, only=only).select("account_id", "health_score")
        return segments.assign_segment(s).select("account_id", F.lit(as_of).alias("as_of"), "health_score",
                                                 "segment")

    def rescored(batch: DataFrame) -> DataFrame:
        # The changed ids filter every input, so they are written once.
        return scores(written(batch.select("account_id").distinct(), "changed_accounts"))

    if table.has_version(FIRST_SNAPSHOT):
        run_available(changes, checkpoint, {"foreach_batch": table.batches(replacing(["account_id"]), rescored)})
    else:
        # The tables are read after the feed, so they hold at least the changes that it has told of.
        run_available(changes, checkpoint, {"foreach_batch": lambda batch, batch_id: None})
        table.commit(scores(), FIRST_SNAPSHOT)
    state = table.read()
    return scores().limit(0) if state is None else state
