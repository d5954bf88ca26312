"""What goes before and after: product usage around support cases, and pages viewed before a deal was won."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions import normalize_email
from accountlens.operators.activity import unique_events
from accountlens.operators.chunks import totals_before
from accountlens.operators.scoring import as_date
from accountlens.operators.visitors import stitch_visitors


def account_people(contacts: DataFrame, records: DataFrame) -> DataFrame:
    """The different e-mails of the contacts of each account that has ``records``."""
    people = contacts.select("account_id", normalize_email("email").alias("person")).where(F.col("person").isNotNull())
    return people.join(records.select("account_id"), "account_id", "left_semi").distinct()


def case_impact(cases: DataFrame, contacts: DataFrame, usage_events: DataFrame, days: int, first_day, last_day) -> DataFrame:
    """API calls of each case's account in the ``days`` before and after it was opened, and the change.

    A span that isn't wholly between ``first_day`` and ``last_day``, the days that the feed covers, gives null.
    """
    calls = (unique_events(usage_events.where(F.col("api_calls").isNotNull()), ["ts", "user_email", "api_calls"])
             .select(normalize_email("user_email").alias("person"), F.col("ts").alias("at"), "api_calls")
             .join(account_people(contacts, cases), "person"))
    opened = cases.where(F.col("account_id").isNotNull()).select("account_id", "created_date").distinct()
    span = F.make_dt_interval(F.lit(days))
    # Both sums are differences of running totals at three moments.
    moments = F.array(*[F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))
                        for at, before, after in ((F.col("created_date") - span, -1, 0), (F.col("created_date"), 1, -1),
                                                  (F.col("created_date") + span, 0, 1))])
    marks = opened.select("account_id", "created_date", F.inline(moments))
    sums = totals_before(calls, marks, "account_id", "at", "api_calls").groupBy("account_id", "created_date").agg(
        *[F.sum(F.col("total") * F.col(c)).alias(c) for c in ("before", "after")])

    start = F.lit(as_date(first_day)).cast("timestamp_ntz")
    end = F.lit(as_date(last_day) + dt.timedelta(days=1)).cast("timestamp_ntz")
    created = F.col("created_date")

    def covered(c: str, since, until):
        return F.when((since >= start) & (until <= end), F.coalesce(c, F.lit(0)).cast("long"))

    out = cases.join(sums, ["account_id", "created_date"], "left").select(
        F.col("id").alias("case_id"), "account_id", "subject", covered("before", created - span, created).alias("calls_before"),
        covered("after", created, created + span).alias("calls_after"))
    return out.withColumn("change", F.col("calls_after") - F.col("calls_before"))


def deal_attribution(deals: DataFrame, contacts: DataFrame, web_events: DataFrame) -> DataFrame:
    """The amount of each won deal shared out over the pages that its account's people viewed until it closed.

    Anonymous views count for the person they are stitched to. Views are counted per account, page type and day before they
    meet the deals, so neither busy visitors nor accounts with many deals multiply events.
    """
    won = deals.where(F.col("stage_name") == "Closed Won").select(
        F.col("id").alias("deal_id"), "account_id", "close_date", F.col("amount").cast("double").alias("amount"))
    views = stitch_visitors(web_events, also=("page_type",)).where(F.col("user_email").isNotNull())
    by_person = views.groupBy(F.col("user_email").alias("person"), "page_type", F.to_date("ts").alias("day")).count()
    by_day = (by_person.join(account_people(contacts, won), "person").groupBy("account_id", "page_type", "day")
              .agg(F.sum("count").alias("n")))
    # One entry per day at most.
    pages = by_day.groupBy("account_id", "page_type").agg(F.collect_list(F.struct("day", "n")).alias("days"))
    by_page = pages.groupBy("account_id").agg(F.collect_list(F.struct("page_type", "days")).alias("pages"))

    def until_closed(page):
        days = F.filter(page["days"], lambda d: d["day"] <= F.col("close_date"))
        views = F.aggregate(days, F.lit(0).cast("long"), lambda total, d: total + d["n"])
        return F.struct(page["page_type"].alias("page_type"), views.alias("views"))

    seen = F.filter(F.transform("pages", until_closed), lambda p: p["views"] > 0)
    nothing = F.array(F.struct(F.lit("none").alias("page_type"), F.lit(0).cast("long").alias("views")))
    shared = won.join(by_page, "account_id", "left").withColumn("seen", seen).withColumn(
        "total", F.aggregate("seen", F.lit(0).cast("long"), lambda total, p: total + p["views"]))
    rows = shared.select("deal_id", "account_id", "amount", "total",
                         F.inline(F.when(F.col("total") > 0, F.col("seen")).otherwise(nothing)))
    credit = F.when(F.col("views") > 0, F.col("amount") * F.col("views") / F.col("total")).otherwise(F.col("amount"))
    return rows.select("deal_id", "account_id", "page_type", "views", credit.alias("credit"))
