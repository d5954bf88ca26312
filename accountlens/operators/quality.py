"""Data quality and audit: e-mail defects, event feed rules, readiness, access, audit rows, run alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.functions import email_local_part, normalize_email
from accountlens.functions.columns import SHARED_LOCAL_PARTS
from accountlens.operators.scoring import as_date

EMAIL_DEFECTS = ("nulls", "blank", "padded", "not_lower", "shared", "malformed", "repeated")


def has_one_at(email: Column) -> Column:
    """Exactly one '@' with text on both sides."""
    return F.regexp_like(email, F.lit("^[^@]+@[^@]+$"))


def email_quality(df: DataFrame, column: str, table_name: str, local_parts=SHARED_LOCAL_PARTS) -> DataFrame:
    """Counts of e-mail values that hinder matching in one column of one table.

    ``repeated`` counts rows whose normalised value is held by more than one
    row.
    """
    e = F.col(column)
    trimmed = F.trim(e)
    blank = e.isNotNull() & F.regexp_like(e, F.lit(r"^\s*$"))
    flags = df.select(
        e.isNull().alias("nulls"), blank.alias("blank"),
        (e.isNotNull() & (e != trimmed)).alias("padded"),
        (e.isNotNull() & (trimmed != F.lower(trimmed))).alias("not_lower"),
        (e.isNotNull() & email_local_part(e).isin(*local_parts)).alias("shared"),
        (e.isNotNull() & ~blank & ~has_one_at(trimmed)).alias("malformed"),
        normalize_email(e).alias("norm"))
    # One row per value first, so the table is read once and frequent values are summed before they travel.
    per_value = flags.groupBy("norm").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(c) for c in EMAIL_DEFECTS[:-1]])
    per_value = per_value.withColumn("repeated", F.when(F.col("norm").isNotNull() & (F.col("rows") > 1), F.col("rows")))
    return per_value.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows", *EMAIL_DEFECTS)]).select(
        F.lit(table_name).alias("table_name"), "rows", *EMAIL_DEFECTS)


#: Allowed event types of each feed.
WEB_PAGE_TYPES = ("home", "pricing", "product", "docs", "blog", "demo", "careers", "support")
USAGE_EVENT_TYPES = ("login", "api_call", "feature_use", "export", "score_update")
EVENT_REASONS = ("received_before_event", "outside_span", "bad_type", "missing_measure", "bad_email")


def event_reasons(feed: str, span_start: dt.date, span_end: dt.date) -> Column:
    """Array of the rules an event row breaks (empty when valid)."""
    ts = F.col("ts")
    outside = (ts < F.lit(dt.datetime.combine(span_start, dt.time())).cast("timestamp_ntz")) | (
        ts >= F.lit(dt.datetime.combine(span_end, dt.time())).cast("timestamp_ntz"))
    email = F.col("user_email")
    bad_email = email.isNotNull() & ~F.regexp_like(F.trim(email), F.lit("^[^@]*@[^@]*$"))
    if feed == "web_events":
        bad_type = ~F.coalesce(F.col("page_type").isin(*WEB_PAGE_TYPES), F.lit(False))
        missing = F.lit(False)
    else:
        et = F.col("event_type")
        bad_type = ~F.coalesce(et.isin(*USAGE_EVENT_TYPES), F.lit(False))
        score = F.col("adoption_score")
        missing = (((et == "api_call") & F.col("api_calls").isNull())
                   | ((et == "score_update") & score.isNull())
                   | (score.isNotNull() & ((score < 0) | (score > 100))))
    checks = [("received_before_event", F.col("received_at") < ts), ("outside_span", outside),
              ("bad_type", bad_type), ("missing_measure", missing), ("bad_email", bad_email)]
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in checks]))


def validate_events(events: DataFrame, feed: str, span_start: dt.date, span_end: dt.date) -> DataFrame:
    """Every event row with its ``reasons`` array."""
    return events.withColumn("reasons", event_reasons(feed, span_start, span_end))


def reason_counts(spark: SparkSession, checked: DataFrame, feed: str) -> DataFrame:
    """Rows per reason of one feed, every reason listed even at 0."""
    counts = (checked.select(F.explode("reasons").alias("reason")).groupBy("reason")
              .agg(F.count(F.lit(1)).alias("rows")))
    names = spark.createDataFrame([(r,) for r in EVENT_REASONS], "reason string")
    return names.join(counts, "reason", "left").select(
        F.lit(feed).alias("feed"), "reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def readiness(checks: DataFrame) -> DataFrame:
    """Pass or fail per check from (check_name, rows, min_rows)."""
    return checks.select("check_name", F.col("rows").cast("long"), F.col("min_rows").cast("long"),
                         (F.col("rows") >= F.col("min_rows")).alias("passed"))


def apply_access(accounts: DataFrame, users: DataFrame, principal: str | None = None) -> DataFrame:
    """Account fields visible to active sales users: owned rows only, permitted fields only.

    One row per (principal, visible account, permitted account field) with the
    field's value as a string. ``principal`` limits the result to one user;
    an inactive or unknown principal sees nothing.
    """
    active = users.where(F.col("is_active"))
    if principal is not None:
        active = active.where(F.col("user_id") == principal)
    grants = active.select(F.col("user_id").alias("principal"), F.array_distinct("permitted_fields").alias("granted"))
    own = accounts.join(grants, F.col("owner_id") == F.col("principal"))
    # Only granted fields become rows.
    cells = F.array_compact(F.array(*[
        F.when(F.array_contains("granted", c), F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")))
        for c in accounts.columns]))
    return own.select("principal", F.col("id").alias("account_id"), F.inline(cells))


def visible_accounts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """(principal, account_id) for every account an active user owns."""
    active = users.where(F.col("is_active")).select(F.col("user_id").alias("principal"))
    owned = accounts.select(F.col("owner_id").alias("principal"), F.col("id").alias("account_id"))
    return owned.join(active, "principal")


def audit_rows(accounts: DataFrame, users: DataFrame, run_id: str, output: str, output_columns: list[str],
               sources: list[str]) -> DataFrame:
    """One audit row per principal and visible account of an output, with fields and sources."""
    granted = (users.where(F.col("is_active"))
               .select(F.col("user_id").alias("principal"),
                       F.array_sort(F.array_distinct(F.filter(
                           "permitted_fields", lambda f: f.isin(*output_columns)))).alias("fields")))
    vis = visible_accounts(accounts, users).join(granted, "principal")
    return vis.select(F.lit(run_id).alias("run_id"), "principal", F.lit(output).alias("output"), "account_id",
                      "fields", F.array(*[F.lit(s) for s in sorted(sources)]).alias("sources"))


def flag_late_changes(changes: DataFrame, key: str = "account_id", version: str = "modstamp",
                      arrival: str = "received_at", tie: str = "change_id") -> DataFrame:
    """``changes`` (one row per change) with ``late``: a newer version of the key had arrived before it.

    The running maximum of ``version`` in arrival order is split in two so
    that no key's whole history lands in one task: a running maximum within
    each (key, arrival hour) chunk, and the maximum of the key's earlier
    hours, taken over one pre-aggregated row per key and hour.
    """
    with_hour = changes.withColumn("__hour", F.date_trunc("hour", F.col(arrival)))
    in_hour = Window.partitionBy(key, "__hour").orderBy(arrival, tie).rowsBetween(Window.unboundedPreceding, -1)
    earlier_hours = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = (with_hour.groupBy(key, "__hour").agg(F.max(version).alias("__hour_max"))
              .select(key, "__hour", F.max("__hour_max").over(earlier_hours).alias("__before")))
    newest_before = F.greatest(F.col("__before"), F.max(version).over(in_hour))
    return (with_hour.join(hourly, [key, "__hour"])
            .withColumn("late", F.coalesce(newest_before > F.col(version), F.lit(False)))
            .drop("__hour", "__before"))


def feed_health(changes: DataFrame, as_of, stale_days: int = 2, drop_ratio: float = 0.5,
                window_days: int = 7) -> DataFrame:
    """Daily health of a change feed and the alerts it raises.

    Per arrival day (UTC date of ``received_at``) up to ``as_of``: changes,
    replays (rows beyond the first per ``change_id``), late changes (arriving
    after a newer version of the same key had arrived) and the mean of the
    previous ``window_days`` days. Alerts: ``failed_feed`` for a day in the
    span with no change at all, ``volume_drop`` when a day has fewer than
    ``drop_ratio`` times the trailing mean, ``stale_feed`` when the last
    arrival is more than ``stale_days`` days before ``as_of``.
    """
    as_of = as_date(as_of)
    per_change = changes.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("account_id").alias("account_id"),
        F.first("modstamp").alias("modstamp"), F.first("received_at").alias("received_at"))
    flagged = flag_late_changes(per_change)
    daily = (flagged.where(F.to_date("received_at") <= F.lit(as_of))
             .groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("changes"), F.sum(F.col("copies") - 1).cast("long").alias("replays"),
                  F.count_if("late").alias("late_changes")))
    first_day = daily.select(F.min("day")).scalar()
    last_day = daily.where(F.col("changes") > 0).select(F.max("day")).scalar()
    days = daily.sparkSession.range(1).select(F.explode(F.sequence(first_day, F.lit(as_of))).alias("day"))
    full = days.join(daily, "day", "left").fillna(0, ["changes", "replays", "late_changes"])
    # One row per calendar day: the trailing window is bounded by the span in days.
    trailing = Window.orderBy("day").rowsBetween(-window_days, -1)
    full = full.withColumn("trailing_mean", F.avg("changes").over(trailing))
    alerts = F.array_compact(F.array(
        F.when(F.col("changes") == 0, F.lit("failed_feed")),
        F.when((F.col("changes") > 0) & (F.col("changes") < F.lit(drop_ratio) * F.col("trailing_mean")),
               F.lit("volume_drop")),
        F.when((F.col("day") == F.lit(as_of)) & (F.datediff(F.lit(as_of), last_day) > stale_days),
               F.lit("stale_feed"))))
    return full.withColumn("alerts", alerts)


def run_alerts(runs: DataFrame, as_of, min_drop: float = 0.1, max_age: int = 7) -> DataFrame:
    """One row per alert from a log of job runs, copies of a run counted once.

    ``failed_run``: a run that failed. ``match_rate_drop``: a succeeded run
    whose match rate is at least ``min_drop`` below that of the job's previous
    one; ``value`` is the drop. ``stale_metric``: a job whose newest metric is
    more than ``max_age`` days older than ``as_of``; ``value`` is its age.
    """
    day = F.lit(str(as_of)).cast("date")
    runs = runs.where(F.to_date("started_at") <= day).distinct()
    columns = ("run_id", "job_name", "started_at")
    failed = runs.where(F.col("status") == "failed").select(
        F.lit("failed_run").alias("alert"), *columns, F.lit(None).cast("double").alias("value"))
    done = runs.where(F.col("status") == "succeeded")
    # A job runs some thousand times a year, so its runs fit in one task.
    before = F.lag("match_rate").over(Window.partitionBy("job_name").orderBy("started_at", "run_id"))
    drops = (done.where(F.col("match_rate").isNotNull())
             .withColumn("value", F.round(before - F.col("match_rate"), 6)).where(F.col("value") >= min_drop)
             .select(F.lit("match_rate_drop").alias("alert"), *columns, "value"))
    newest = done.where(F.col("metric_as_of").isNotNull()).groupBy("job_name").agg(
        F.max(F.struct("metric_as_of", "run_id", "started_at")).alias("last"))
    age = F.date_diff(day, F.col("last.metric_as_of"))
    stale = newest.where(age > max_age).select(F.lit("stale_metric").alias("alert"), "last.run_id", "job_name",
                                               "last.started_at", age.cast("double").alias("value"))
    return failed.unionByName(drops).unionByName(stale)
