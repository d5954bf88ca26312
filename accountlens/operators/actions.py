"""Account actions computed for all accounts at once: facts, trends, rankings, briefings.

These are the data side of an account assistant: the at-risk and upsell
rankings, next best actions and a 360-degree briefing per account, plus
its rendered text. No text generation is involved.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import round_int
from accountlens.operators.graph import reachable
from accountlens.operators.rankings import number_rows, top_k
from accountlens.operators.scoring import ScoreInputs, account_stats, account_stats_by_load, as_date, health_value
from accountlens.operators.segments import assign_segment, in_segment
from accountlens.session import written

FACT_COLUMNS = ("account_id", "page_views", "demo_visits", "adoption", "api_calls", "last_login",
                "open_cases", "escalated_cases", "open_deals", "open_amount")

TREND_METRICS = ("adoption", "web_engagement", "health_score", "user_count")


def account_facts(stats: DataFrame) -> DataFrame:
    """Per-account activity and pipeline facts from :func:`scoring.account_stats`."""
    return stats.select("account_id", "page_views", "demo_visits", F.col("product_adoption").alias("adoption"),
                        "api_calls", "last_login", "open_cases", "escalated_cases", "open_deals",
                        "open_amount")


def with_changes(stats_by_load: DataFrame) -> DataFrame:
    """Adds the trend metrics, their values at the account's previous load and the changes."""
    base = stats_by_load.withColumns({
        "adoption": F.col("product_adoption"), "health_score": round_int(health_value()),
        "user_count": F.col("usage_pairs")})
    w = Window.partitionBy("account_id").orderBy("as_of")
    out = base.withColumns({f"prev_{m}": F.lag(m).over(w) for m in TREND_METRICS})
    return out.withColumns({f"change_{m}": F.col(m) - F.col(f"prev_{m}") for m in TREND_METRICS})


def metric_trends(stats_by_load: DataFrame) -> DataFrame:
    """Per account and load date: metrics with their previous values and changes."""
    return with_changes(stats_by_load).select(
        "account_id", "as_of", *TREND_METRICS, *[f"prev_{m}" for m in TREND_METRICS],
        *[f"change_{m}" for m in TREND_METRICS])


def stats_with_changes(inp: ScoreInputs, as_of) -> DataFrame:
    """:func:`scoring.account_stats` at ``as_of`` with the score and the changes since the previous load.

    Both loads are aggregated in one pass, so the tables are read once and no
    score is joined to another. Only the two latest usage loads on or before
    ``as_of`` are read. Without a usage load on that very day there is no trend:
    the changes are null.
    """
    as_of = as_date(as_of)
    # At most two load dates come back to the driver.
    loads = [r[0] for r in (inp.usage.where(F.col("snapshot_date") <= F.lit(as_of))
                            .select("snapshot_date").distinct()
                            .orderBy(F.col("snapshot_date").desc()).limit(2).collect())]
    if as_of not in loads:
        return with_changes(account_stats(inp, as_of))
    usage = inp.usage.where(F.col("snapshot_date").isin(loads))
    return with_changes(account_stats_by_load(dataclasses.replace(inp, usage=usage))).where(
        F.col("as_of") == F.lit(as_of))


def most_active_contact(activity: DataFrame) -> DataFrame:
    """Per account: the contact with most API calls, then most page views, then smallest id.

    ``min_by`` over an ordering struct combines map-side, so an account with
    a very large number of contacts is never ranked in one task.
    """
    a = activity.where(F.col("account_id").isNotNull())
    api, views = F.col("api_calls_30d"), F.col("page_views_30d")
    order = F.struct(api.isNull(), -api.cast("long"), views.isNull(), -views.cast("long"), F.col("contact_id"))
    pick = F.min_by(F.struct("contact_id", "email", "api_calls_30d", "page_views_30d"), order)
    return a.groupBy("account_id").agg(pick.alias("c")).select(
        "account_id", "c.contact_id", "c.email", "c.api_calls_30d", "c.page_views_30d")


def risk_signals(stats: DataFrame, as_of) -> DataFrame:
    """At Risk accounts with the signals that tell how urgent they are."""
    days = F.datediff(F.lit(as_date(as_of)), F.col("last_login")).cast("int")
    return stats.where(in_segment("At Risk")).withColumns({
        "days_since_login": days,
        "adoption_falling": F.col("change_adoption") < 0,
        "stale_login": days > 14,
        "web_falling": F.coalesce(F.col("change_web_engagement") < 0, F.lit(False)),
    })


def risk_order() -> list[Column]:
    """Most urgent accounts first."""
    return [F.col("escalated_cases").desc(), F.col("days_since_login").desc_nulls_last(),
            F.col("health_score").asc(), F.col("account_id").asc()]


def at_risk_accounts(stats: DataFrame, as_of, k: int = 10) -> DataFrame:
    """At Risk accounts with four risk signals, ranked; the first ``k``.

    ``stats`` comes from :func:`stats_with_changes`, here and in the two rankings below.
    """
    return top_k(risk_signals(stats, as_of), risk_order(), k,
                 ["account_id", "account_name", "health_score", "escalated_cases", "days_since_login",
                  "adoption_falling", "stale_login", "web_falling"])


def at_risk_review(inp: ScoreInputs, contacts: DataFrame, as_of, lookback_days: int = 30) -> DataFrame:
    """Every At Risk account by urgency: its measures before and now, the next step and whom to contact.

    ``contacts`` names the contact to engage per account, see :func:`most_active_contact`. Before means
    at the earliest usage load of the last ``lookback_days`` days before ``as_of``.
    """
    as_of = as_date(as_of)
    stats = written(stats_with_changes(inp, as_of).where(in_segment("At Risk")), "at_risk_review")
    steps = next_best_actions(stats).groupBy("account_id").agg(F.min_by("action", "priority").alias("next_step"))
    day = F.col("snapshot_date")
    first_load = (inp.usage.where((day >= F.lit(as_of - dt.timedelta(days=lookback_days))) & (day < F.lit(as_of)))
                  .agg(F.min(day)).first()[0])
    now = number_rows(risk_signals(stats, as_of), risk_order(), "urgency").select(
        "account_id", F.col("urgency").cast("int"), "health_score", round_int("product_adoption").alias("adoption_now"),
        round_int("web_engagement").alias("web_now"), "days_since_login", "escalated_cases")
    if first_load:
        before = account_stats(inp, first_load, only=stats.select("account_id")).select(
            "account_id", round_int("product_adoption").alias("adoption_before"),
            round_int("web_engagement").alias("web_before"))
        now = now.join(before, "account_id", "left")
    else:
        now = now.withColumns({c: F.lit(None).cast("int") for c in ("adoption_before", "web_before")})
    return (now.join(steps, "account_id", "left").join(contacts.select("account_id", "contact_id"), "account_id", "left")
            .select("account_id", "urgency", "health_score", "adoption_before", "adoption_now", "web_before", "web_now",
                    "days_since_login", "escalated_cases", "next_step", "contact_id"))


def revenue_at_risk(stats: DataFrame, users: DataFrame) -> DataFrame:
    """Open deals of all accounts, and of the At Risk ones, of every user's team; a last row has what nobody owns.

    A team is the user and everyone below, however far; chains of managers may loop.
    """
    owned = assign_segment(stats.withColumn("health_score", round_int(health_value())))
    risk = F.col("segment") == "At Risk"
    sums = {"accounts": F.count(F.lit(1)), "at_risk_accounts": F.count_if(risk), "open_deals": F.sum("open_deals"),
            "open_amount": F.sum("open_amount"), "at_risk_deals": F.sum(F.when(risk, F.col("open_deals"))),
            "at_risk_amount": F.sum(F.when(risk, F.col("open_amount")))}
    owners = written(owned.groupBy("owner_id").agg(*[c.alias(name) for name, c in sums.items()]), "revenue_at_risk")
    ids = users.select(F.col("user_id").alias("node"))
    managers = users.select(F.col("user_id").alias("node"), F.col("manager_id").alias("above"))
    teams = reachable(ids, managers.join(ids.select(F.col("node").alias("above")), "above", "left_semi"))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    by_user = (teams.join(owners, F.col("node") == F.col("owner_id"), "left").groupBy(F.col("above").alias("user_id"))
               .agg(*[total(c) for c in sums]))
    nobodys = owners.join(ids, F.col("node") == F.col("owner_id"), "left_anti").agg(*[total(c) for c in sums])
    return by_user.unionByName(nobodys.select(F.lit("unassigned").alias("user_id"), "*"))


def upsell_candidates(stats: DataFrame, k: int = 10, advanced_probability: int = 65) -> DataFrame:
    """Upsell Ready accounts (strict rules) with readiness evidence, ranked; the first ``k``."""
    flags = {
        "high_adoption": F.col("product_adoption") >= 75,
        "demo_interest": F.col("demo_visits") > 0,
        "advanced_pipeline": F.coalesce(F.col("max_open_probability") >= advanced_probability, F.lit(False)),
        "user_growth": F.coalesce(F.col("change_user_count") > 0, F.lit(False)),
    }
    cand = stats.where(in_segment("Upsell Ready")).withColumns(flags)
    count = sum((F.col(f).cast("int") for f in flags), F.lit(0))
    cand = cand.withColumn("evidence_count", count.cast("int"))
    order = [F.col("evidence_count").desc(), F.col("health_score").desc(), F.col("open_amount").desc(),
             F.col("account_id").asc()]
    return top_k(cand, order, k, ["account_id", "health_score", "open_amount", *flags, "evidence_count"])


def next_best_actions(stats: DataFrame, engaged_web: float = 50.0) -> DataFrame:
    """One row per account and action rule that fires, with its priority."""
    rules: list[tuple[int, str, Column]] = [
        (1, "escalate", F.col("escalated_cases") >= 2),
        (2, "business_review", F.col("change_health_score") < 0),
        (3, "propose_expansion", in_segment("Upsell Ready")),
        (4, "send_case_study", (F.col("open_deals") == 0) & (F.col("web_engagement") >= engaged_web)),
    ]
    fired = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("action"), F.lit(p).alias("priority")))
        for p, name, cond in rules]))
    return stats.select("account_id", F.explode(fired).alias("a")).select(
        "account_id", "a.action", F.col("a.priority").cast("int").alias("priority"))


CONTACT_FIELDS = ("contact_id", "email", "title", "api_calls_30d", "page_views_30d")


def account_briefing(stats: DataFrame, firmographics: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per account: score, segment, firmographics, activity, cases, pipeline, contacts.

    ``contacts`` holds the account's contacts sorted by id. It is built with
    a partial ``collect_list`` per account; the array is part of the result,
    so an account's whole contact list ends up in its one row by design.
    """
    contacts = (activity.where(F.col("account_id").isNotNull())
                .groupBy("account_id")
                .agg(F.sort_array(F.collect_list(F.struct(*CONTACT_FIELDS))).alias("contacts")))
    firm = firmographics.select("account_id", "funding_stage", "employee_count")
    scored = assign_segment(stats.withColumn("health_score", round_int(health_value())))
    out = scored.join(firm, "account_id", "left").join(contacts, "account_id", "left")
    empty = F.array().cast("array<struct<contact_id:string,email:string,title:string,"
                           "api_calls_30d:int,page_views_30d:int>>")
    return out.select(
        "account_id", F.col("account_name").alias("name"), "industry",
        "health_score", "segment", "funding_stage", "employee_count",
        "page_views", "demo_visits", round_int("product_adoption").alias("adoption"), "api_calls",
        "last_login", "open_cases", "escalated_cases", "open_deals", "open_amount",
        F.coalesce(F.col("contacts"), empty).alias("contacts"))


#: The briefing template: one line per merge field group, in order.
BRIEFING_TEMPLATE = (
    "Account: {name}",
    "Industry: {industry}",
    "Health Score: {health_score}/100",
    "Segment: {segment}",
    "Firmographic: {funding_stage}, {employee_count} employees",
    "Web Engagement: {page_views} page views, {demo_visits} demo visits",
    "Product Usage: adoption score {adoption}, {api_calls} API calls",
    "Last Login: {last_login}",
    "Open Cases: {open_cases} ({escalated_cases} escalated)",
    "Pipeline: {open_deals} open, total value {open_amount}",
)


def merge_field(df: DataFrame, name: str, missing: str = "unknown") -> Column:
    """A column as it stands in a text."""
    c = F.col(name)
    text = F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[name] == "date" else c.cast("string")
    return F.coalesce(text, F.lit(missing))


def render_template(df: DataFrame, template=BRIEFING_TEMPLATE, missing: str = "unknown",
                    key: str = "account_id") -> DataFrame:
    """Fill ``{field}`` merge fields of each template line per row; a null prints as ``missing``.

    The whole text is one ``concat`` of literals and coalesced columns, so it
    runs as generated code with no Python per row.
    """
    pieces: list[Column] = []
    for i, line in enumerate(template):
        if i:
            pieces.append(F.lit("\n"))
        pos = 0
        for m in re.finditer(r"\{(\w+)\}", line):
            if m.start() > pos:
                pieces.append(F.lit(line[pos:m.start()]))
            pieces.append(merge_field(df, m.group(1), missing))
            pos = m.end()
        if pos < len(line):
            pieces.append(F.lit(line[pos:]))
    return df.select(key, F.concat(*pieces).alias("text"))


#: The merge fields of the briefing that are figures, in their order there.
BRIEFING_FIGURES = ("health_score", "employee_count", "page_views", "demo_visits", "adoption", "api_calls", "last_login",
                    "open_cases", "escalated_cases", "open_deals", "open_amount")


def grounding_check(texts: DataFrame, briefing: DataFrame) -> DataFrame:
    """Each figure that a briefing's text states, the actual one, and whether they are equal.

    ``texts`` has ``account_id`` and ``text``. Names, industries and funding stages may hold anything: the text is read from
    behind the account's known name and industry, and from its end.
    """
    before, after = "\n".join(BRIEFING_TEMPLATE).split("{health_score}")
    pieces = re.split(r"\{(\w+)\}", "{health_score}" + after)
    pattern = "".join(re.sub(r"([()])", r"\\\1", piece) if k % 2 == 0 else r"(\S+)" if piece in BRIEFING_FIGURES else "(?s:.*)"
                      for k, piece in enumerate(pieces))
    head = render_template(briefing, [before]).withColumnRenamed("text", "head")
    actual = briefing.select("account_id", *[merge_field(briefing, f).alias(f) for f in BRIEFING_FIGURES])
    rows = texts.join(head, "account_id").join(actual, "account_id").withColumn(
        "rest", F.substring("text", F.length("head") + 1, F.length("text")))
    figures = F.array(*[F.struct(F.lit(f).alias("figure"), F.regexp_extract("rest", rf"^{pattern}\z", k + 1).alias("stated"),
                                 F.col(f).alias("actual")) for k, f in enumerate(BRIEFING_FIGURES)])
    return rows.select("account_id", F.inline(figures)).withColumn("grounded", F.col("stated") == F.col("actual"))
