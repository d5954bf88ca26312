"""Alerts that need both event feeds, whatever order their events arrive in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions import normalize_email
from accountlens.streaming.jobs import run_available
from accountlens.streaming.snapshots import SnapshotTable, bucket_of


def first_of_day(events: DataFrame) -> DataFrame:
    """One row per pricing view, and the first login of each person and day, which have no ``event_id``."""
    return events.groupBy("user_email", "event_id", F.to_date("ts").alias("day")).agg(F.min("ts").alias("ts")).drop("day")


def churn_alerts(state: DataFrame, quiet_days: int) -> DataFrame:
    """Pricing views of people whose last login before was more than ``quiet_days`` days ago."""
    # One entry per day at most.
    logins = state.where(F.col("event_id").isNull()).groupBy("user_email").agg(F.collect_list("ts").alias("logins"))
    views = state.where(F.col("event_id").isNotNull()).join(logins, "user_email")
    last = F.array_max(F.filter("logins", lambda login: login <= F.col("ts")))
    return (views.withColumn("days_since_login", F.date_diff(F.to_date("ts"), F.to_date(last)))
            .where(F.col("days_since_login") > quiet_days).select("event_id", "user_email", "ts", "days_since_login"))


def stream_churn_alerts(web_events: DataFrame, usage_events: DataFrame, contacts: DataFrame, accounts: DataFrame,
                        target: str, checkpoint: str, quiet_days: int = 14) -> DataFrame:
    """Alert the owners of accounts whose people look at prices after they stopped logging in.

    Both feeds are followed as streams. The state holds the pricing views and one login per person and day, so an event counts
    however late it comes; a late login may withdraw an alert. Returns the alerts as things stand.
    """
    def steps(events: DataFrame, chosen, event_id) -> DataFrame:
        person = normalize_email("user_email")
        return events.where(chosen & person.isNotNull()).select(
            person.alias("user_email"), event_id.cast("long").alias("event_id"), "ts")

    feed = steps(web_events, F.col("page_type") == "pricing", F.col("event_id")).unionByName(
        steps(usage_events, F.col("event_type") == "login", F.lit(None)))
    table = SnapshotTable(web_events.sparkSession, target, "bucket", bucket_of("user_email"))
    fold = table.batches(lambda stored, fresh: first_of_day(stored.unionByName(fresh)), first_of_day)
    run_available(feed, checkpoint, {"foreach_batch": fold})
    state = table.read()
    if state is None:
        state = web_events.sparkSession.createDataFrame([], feed.schema)
    people = contacts.select(normalize_email("email").alias("user_email"), "account_id").distinct()
    owners = accounts.select(F.col("id").alias("account_id"), "owner_id")
    return churn_alerts(state, quiet_days).join(people, "user_email").join(owners, "account_id").select(
        "event_id", "account_id", "owner_id", "user_email", "ts", "days_since_login")
