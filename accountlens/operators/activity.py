"""Per-person activity built from the raw event feeds, and feed timeliness.

Events are deduplicated by ``event_id`` (a redelivery is an identical row),
then aggregated in stages that each combine map-side: per session, per
person, per company. A person or company holding a large share of the
events therefore never sends all its rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions import domain_of_email, normalize_email, round_half_up
from accountlens.operators.scoring import as_date
from accountlens.session import written


def person(email: Column | str = "user_email") -> Column:
    """Person key of an event: the e-mail trimmed and lower-cased; blank is null."""
    return normalize_email(email)


def event_day(ts: str = "ts") -> Column:
    """Event date of a timestamp without zone (its UTC date)."""
    return F.to_date(F.col(ts))


def in_window(as_of, days: int, ts: str = "ts") -> Column:
    """``ts`` falls on a day in [as_of - days + 1, as_of]."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days - 1)
    day = event_day(ts)
    return (day >= F.lit(start)) & (day <= F.lit(as_of))


def unique_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``event_id`` over the needed columns (redeliveries are identical rows)."""
    return events.select("event_id", *[c for c in columns if c != "event_id"]).dropDuplicates(["event_id"])


def web_rollup(web_events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per-person web summary over the last ``days`` days up to ``as_of``."""
    ev = (unique_events(web_events.where(in_window(as_of, days)),
                        ["user_email", "ts", "page_type", "session_id", "duration_seconds"])
          .withColumn("person", person()).where(F.col("person").isNotNull()))
    sessions = ev.groupBy("person", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page_type") == "product").alias("product"),
        F.count_if(F.col("page_type") == "demo").alias("demo"),
        F.sum("duration_seconds").alias("seconds"),
        F.max("ts").alias("last_ts"))
    people = sessions.groupBy("person").agg(
        F.sum("events").alias("page_views_30d"),
        F.sum("product").alias("product_pages_viewed"),
        F.sum("demo").alias("demo_page_visits"),
        F.avg(F.col("seconds") / F.lit(60.0)).alias("minutes"),
        F.max("last_ts").alias("last_ts"))
    return people.select(
        F.col("person").alias("user_email"),
        domain_of_email("person").alias("company_domain"),
        F.col("page_views_30d").cast("long"), F.col("product_pages_viewed").cast("long"),
        F.col("demo_page_visits").cast("long"),
        round_half_up("minutes", 1).alias("avg_session_minutes"),
        F.to_date("last_ts").alias("last_visit_date"))


def count_per_group(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds the number of rows sharing ``keys`` (null keys get null), without a window.

    Counting is a partial aggregate joined back on the keys, so a company
    with a large share of the rows is counted map-side and its rows are
    split by the skew handling of the join instead of sorted in one task.
    """
    counts = df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, keys, "left")


def usage_rollup(usage_events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per-person product summary over the last ``days`` days up to ``as_of``."""
    ev = (unique_events(usage_events.where(in_window(as_of, days)),
                        ["user_email", "ts", "event_type", "api_calls", "data_volume_mb",
                         "adoption_score", "account_id_external"])
          .withColumn("person", person()).where(F.col("person").isNotNull()))
    order = F.struct("ts", "event_id")
    is_score = F.col("event_type") == "score_update"
    has_ext = F.col("account_id_external").isNotNull()
    people = ev.groupBy("person").agg(
        F.sum("api_calls").alias("api_calls"),
        F.max(F.when(F.col("event_type") == "login", F.col("ts"))).alias("last_login_ts"),
        F.sum("data_volume_mb").alias("mb"),
        F.max_by(F.col("adoption_score"), F.when(is_score, order)).alias("feature_adoption_score"),
        F.max_by(F.col("account_id_external"), F.when(has_ext, order)).alias("account_id_external"))
    out = people.select(
        F.col("person").alias("user_email"), "account_id_external",
        F.coalesce(F.col("api_calls"), F.lit(0)).cast("long").alias("api_calls_30d"),
        F.to_date("last_login_ts").alias("last_login_date"),
        F.coalesce(round_half_up(F.col("mb") / F.lit(1024.0), 1), F.lit(0.0)).alias("data_volume_gb"),
        F.col("feature_adoption_score").cast("int"))
    # One row per person, written so that the events aren't read again for the counts.
    return count_per_group(written(out, "usage_rollup"), ["account_id_external"], "active_users").select(
        "user_email", "account_id_external", "api_calls_30d", "last_login_date", "data_volume_gb",
        "feature_adoption_score", "active_users")


def active_users(usage: DataFrame) -> DataFrame:
    """Each distinct product usage row with the count of rows of its company in its load."""
    # Written, so that the table isn't read again for the counts.
    rows = written(usage.select("user_email", "company_domain", "snapshot_date")
                   .dropDuplicates(["snapshot_date", "user_email"]), "active_users")
    counts = rows.groupBy("company_domain", "snapshot_date").agg(F.count(F.lit(1)).alias("user_count"))
    return rows.join(counts, ["company_domain", "snapshot_date"], "left").select(
        "user_email", "company_domain", "snapshot_date", "user_count")


DAILY_COLUMNS = ("page_views", "product_pages", "demo_visits", "api_calls", "logins")


def daily_events(web_events: DataFrame, usage_events: DataFrame, once=unique_events,
                 also: tuple[str, ...] = ()) -> DataFrame:
    """Both feeds, one row per event, on one schema of per-event measures.

    Columns: feed, event_id, user_email (the person), ts and the daily
    measures as 0/1 flags or amounts. ``once`` removes redelivered events from
    a feed; ``also`` names columns that it adds and that are passed on.
    """
    web = once(web_events, ["user_email", "ts", "page_type"]).select(
        F.lit("web").alias("feed"), "event_id", *also, person().alias("user_email"), "ts",
        F.lit(1).alias("page_views"),
        (F.col("page_type") == "product").cast("int").alias("product_pages"),
        (F.col("page_type") == "demo").cast("int").alias("demo_visits"),
        F.lit(0).alias("api_calls"), F.lit(0).alias("logins"))
    usage = once(usage_events, ["user_email", "ts", "event_type", "api_calls"]).select(
        F.lit("usage").alias("feed"), "event_id", *also, person().alias("user_email"), "ts",
        F.lit(0).alias("page_views"), F.lit(0).alias("product_pages"), F.lit(0).alias("demo_visits"),
        F.coalesce(F.col("api_calls"), F.lit(0)).alias("api_calls"),
        (F.col("event_type") == "login").cast("int").alias("logins"))
    return web.unionByName(usage).where(F.col("user_email").isNotNull())


def daily_partials(events: DataFrame) -> DataFrame:
    """Per person and day: summed measures and the latest event time."""
    return events.groupBy("user_email", event_day("ts").alias("day")).agg(
        *[F.sum(c).cast("long").alias(c) for c in DAILY_COLUMNS], F.max("ts").alias("last_ts"))


def daily_person_activity(web_events: DataFrame, usage_events: DataFrame) -> DataFrame:
    """Daily activity partials per person from both feeds."""
    return daily_partials(daily_events(web_events, usage_events))


def rollup_from_daily(daily: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The 30-day per-person measures summed from daily partials."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days - 1)
    d = daily.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(as_of)))
    # day is the UTC date of ts, so the latest web day is the date of the latest web event.
    web_day = F.col("page_views") > 0
    return d.groupBy("user_email").agg(
        F.sum("page_views").cast("long").alias("page_views_30d"),
        F.sum("product_pages").cast("long").alias("product_pages_viewed"),
        F.sum("demo_visits").cast("long").alias("demo_page_visits"),
        F.max(F.when(web_day, F.col("day"))).alias("last_visit_date"),
        F.sum("api_calls").cast("long").alias("api_calls_30d"))


#: What session partials add up, keep the latest of, and keep with the event that told it last.
SESSION_SUMS = ("page_views", "product_pages", "demo_visits", "seconds", "api_calls", "mb")
SESSION_LATEST = ("last_visit", "last_login", "score", "company")
SESSION_KEYS = ("user_email", "day", "feed", "session_id")


def activity_steps(web_events: DataFrame, usage_events: DataFrame) -> DataFrame:
    """Every event of a person as a partial of its session and day, ready for :func:`merge_sessions`; copies are kept."""
    def told(value: str) -> Column:
        return F.struct("ts", "event_id", F.col(value).cast("string").alias("value"))

    web = web_events.select(
        F.lit("web").alias("feed"), "event_id", person().alias("user_email"), event_day("ts").alias("day"), "session_id",
        F.lit(1).cast("long").alias("page_views"), (F.col("page_type") == "product").cast("long").alias("product_pages"),
        (F.col("page_type") == "demo").cast("long").alias("demo_visits"), F.col("duration_seconds").cast("long").alias("seconds"),
        F.col("ts").alias("last_visit"))
    kind = F.col("event_type")
    usage = usage_events.select(
        F.lit("usage").alias("feed"), "event_id", person().alias("user_email"), event_day("ts").alias("day"),
        F.col("api_calls").cast("long").alias("api_calls"), F.col("data_volume_mb").alias("mb"),
        F.when(kind == "login", F.col("ts")).alias("last_login"), F.when(kind == "score_update", told("adoption_score")).alias("score"),
        F.when(F.col("account_id_external").isNotNull(), told("account_id_external")).alias("company"))
    return web.unionByName(usage, allowMissingColumns=True).where(F.col("user_email").isNotNull())


def merge_sessions(partials: DataFrame) -> DataFrame:
    """One partial per person, day, feed and session; partials of partials are the same."""
    return partials.groupBy(*SESSION_KEYS).agg(
        *[F.sum(c).alias(c) for c in SESSION_SUMS], *[F.max(c).alias(c) for c in SESSION_LATEST])


def person_summary(sessions: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The web and product summary of every person over the last ``days`` days, from session partials.

    A session's minutes are added up over its days before the mean is taken.
    """
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days - 1)
    inside = sessions.where(F.col("day").between(F.lit(start), F.lit(as_of)))
    whole = inside.groupBy("user_email", "feed", "session_id").agg(
        *[F.sum(c).alias(c) for c in SESSION_SUMS], *[F.max(c).alias(c) for c in SESSION_LATEST])
    people = whole.groupBy("user_email").agg(
        *[F.sum(c).alias(c) for c in SESSION_SUMS if c != "seconds"], F.avg(F.col("seconds") / F.lit(60.0)).alias("minutes"),
        *[F.max(c).alias(c) for c in SESSION_LATEST])

    def total(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    return people.select(
        "user_email", total("page_views").alias("page_views_30d"), total("product_pages").alias("product_pages_viewed"),
        total("demo_visits").alias("demo_page_visits"), round_half_up("minutes", 1).alias("avg_session_minutes"),
        F.to_date("last_visit").alias("last_visit_date"), F.col("company.value").alias("account_id_external"),
        total("api_calls").alias("api_calls_30d"), F.to_date("last_login").alias("last_login_date"),
        F.coalesce(round_half_up(F.col("mb") / F.lit(1024.0), 1), F.lit(0.0)).alias("data_volume_gb"),
        F.col("score.value").cast("int").alias("feature_adoption_score"))


def late_event_report(feeds: dict[str, DataFrame], delay_seconds: int = 86400) -> DataFrame:
    """Per feed and event day: events, late ones, redeliveries and the longest delay."""
    parts = []
    for name, ev in feeds.items():
        delay_us = F.expr("timestampdiff(MICROSECOND, ts, received_at)")
        per_event = ev.groupBy("event_id").agg(
            F.count(F.lit(1)).alias("copies"), F.first("ts").alias("ts"),
            F.first("received_at").alias("received_at"))
        d = per_event.select(
            event_day("ts").alias("day"), "copies",
            delay_us.alias("delay_us"))
        parts.append(d.groupBy("day").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay_us") > F.lit(delay_seconds * 1_000_000)).alias("late"),
            F.sum(F.col("copies") - 1).cast("long").alias("redelivered"),
            F.max(F.expr("delay_us div 1000000")).cast("long").alias("max_delay_seconds"),
        ).select(F.lit(name).alias("feed"), "day", "events", "late", "redelivered", "max_delay_seconds"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
