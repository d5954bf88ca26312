"""Account health score and its four components.

Each child table (contacts with their activity, cases, deals) is aggregated
to account grain first and only then left-joined to the accounts, so a case
is counted once however many contacts and deals the account has. The
original six-table join multiplied the support penalty through that fan-out;
:func:`health_score_compat` reproduces it on purpose.

Components (unrounded):

* product adoption: mean ``feature_adoption_score`` over the account's
  contact/usage pairs of the latest usage load on or before ``as_of``; 0 if none.
* web engagement: ``50*min(V/500, 1) + 50*min(D/3, 1)`` with V and D the mean
  page views and demo visits over the account's contact/web pairs; 0 if none.
  Each mean is coalesced to 0 *before* ``least`` (``least(null, 1)`` is 1).
* support health: ``max(100 - 15*open - 25*escalated, 0)``.
* deal momentum: mean recorded probability of open opportunities; 0 if none.

``health_score = round(0.4*A + 0.2*W + 0.2*S + 0.2*M)``, half up.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import normalize_email, round_int
from accountlens.operators.attributes import case_flags, deal_flags

#: Weights of adoption, web engagement, support health and deal momentum.
DEFAULT_WEIGHTS = (0.4, 0.2, 0.2, 0.2)


def as_date(value) -> dt.date:
    """``as_of`` given as a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ScoreInputs:
    """The six tables the score reads."""

    accounts: DataFrame
    contacts: DataFrame
    web: DataFrame
    usage: DataFrame
    cases: DataFrame
    deals: DataFrame

    @classmethod
    def from_tables(cls, t) -> "ScoreInputs":
        return cls(t.crm_accounts, t.crm_contacts, t.web_analytics, t.product_usage,
                   t.crm_cases, t.crm_opportunities)

    def of_accounts(self, ids: DataFrame) -> "ScoreInputs":
        """The CRM rows of the accounts in ``ids`` (with ``account_id``); activity isn't cut."""
        def cut(df: DataFrame) -> DataFrame:
            return df.join(ids, "account_id", "left_semi")

        accounts = self.accounts.join(ids.select(F.col("account_id").alias("id")), "id", "left_semi")
        return ScoreInputs(accounts, cut(self.contacts), self.web, self.usage, cut(self.cases), cut(self.deals))


# ---------------------------------------------------------------------------
# Latest loads of the weekly summaries


def latest_load(summary: DataFrame, as_of, people: DataFrame | None = None) -> DataFrame:
    """Rows of the latest load (greatest ``snapshot_date`` <= ``as_of``), copies collapsed.

    The load date is a scalar subquery, so it is pushed into the Parquet scan
    as a filter. Rows equal in (snapshot_date, user_email) are copies, so one
    row per e-mail string remains. ``people`` (with ``email``) limits the rows
    to theirs, but not the choice of the load.
    """
    as_of = as_date(as_of)
    eligible = summary.where(F.col("snapshot_date") <= F.lit(as_of))
    load_date = eligible.select(F.max("snapshot_date")).scalar()
    rows = eligible.where(F.col("snapshot_date") == load_date)
    if people is not None:
        rows = rows.join(people.select(F.col("email").alias("user_email")), "user_email", "left_semi")
    return rows.dropDuplicates(["user_email"])


def load_dates_for(summary: DataFrame, dates: DataFrame) -> DataFrame:
    """Map each ``as_of`` of ``dates`` to the latest load date of ``summary`` on or before it.

    Works on distinct dates only: at most one row per calendar day, so the
    single ordered window and the broadcast in :func:`loads_at` stay small
    however large the summary grows.
    """
    loads = (summary.select(F.col("snapshot_date").alias("d")).distinct()
             .withColumn("is_load", F.lit(1)))
    asks = dates.select(F.col("as_of").alias("d")).distinct().withColumn("is_load", F.lit(0))
    w = (Window.orderBy(F.col("d"), F.col("is_load").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (loads.unionByName(asks)
            .withColumn("load_date", F.last(F.when(F.col("is_load") == 1, F.col("d")), True).over(w))
            .where(F.col("is_load") == 0)
            .select(F.col("d").alias("as_of"), "load_date"))


def loads_at(summary: DataFrame, dates: DataFrame) -> DataFrame:
    """For every ``as_of`` in ``dates``, the rows of its latest load, copies collapsed."""
    mapping = load_dates_for(summary, dates)
    rows = summary.dropDuplicates(["snapshot_date", "user_email"])
    # The mapping has one row per calendar day at most: a bounded broadcast.
    return rows.join(F.broadcast(mapping), rows["snapshot_date"] == mapping["load_date"]).drop("load_date")


# ---------------------------------------------------------------------------
# Per-account aggregates


def contact_emails(contacts: DataFrame) -> DataFrame:
    """Contacts counted per (account_id, email): ``n`` contacts make ``n`` pairs.

    Pre-aggregating (with a map-side combine) keeps a hot e-mail from sending
    all its contact rows through the join with the activity tables.
    """
    return (contacts.where(F.col("account_id").isNotNull())
            .groupBy("account_id", "email").agg(F.count(F.lit(1)).alias("n")))


def _pairs(emails: DataFrame, activity_at: DataFrame, cols: list[str], keys: tuple[str, ...]) -> DataFrame:
    act = activity_at.select(F.col("user_email").alias("email"), *[k for k in keys if k != "account_id"], *cols)
    return emails.where(F.col("email").isNotNull()).join(act, "email")


def usage_stats(emails: DataFrame, usage_at: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Per ``keys`` (account_id, and as_of for several dates): adoption, API calls, last login, pairs.

    With a single ``as_of`` the key is the account id alone, so the
    aggregate's hash partitioning is reused by the joins to the accounts.
    """
    p = _pairs(emails, usage_at, ["feature_adoption_score", "api_calls_30d", "last_login_date"], keys)
    n, s = F.col("n"), F.col("feature_adoption_score")
    return p.groupBy(*keys).agg(
        F.sum(s * n).alias("adoption_sum"),
        F.sum(F.when(s.isNotNull(), n)).alias("adoption_n"),
        F.sum(F.col("api_calls_30d") * n).alias("api_calls"),
        F.max("last_login_date").alias("last_login"),
        F.sum(n).alias("usage_pairs"))


def web_stats(emails: DataFrame, web_at: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Per ``keys``: summed page views and demo visits and the pair count."""
    p = _pairs(emails, web_at, ["page_views_30d", "demo_page_visits"], keys)
    n = F.col("n")
    return p.groupBy(*keys).agg(
        F.sum(F.col("page_views_30d") * n).alias("page_views"),
        F.sum(F.col("demo_page_visits") * n).alias("demo_visits"),
        F.sum(F.when(F.col("page_views_30d").isNotNull(), n)).alias("views_n"),
        F.sum(F.when(F.col("demo_page_visits").isNotNull(), n)).alias("demo_n"),
        F.sum(n).alias("web_pairs"))


def case_stats(cases: DataFrame) -> DataFrame:
    """Per account: open and escalated case counts (an escalated case is also open)."""
    c = case_flags(cases).where(F.col("account_id").isNotNull())
    return c.groupBy("account_id").agg(
        F.count_if(F.col("is_open")).alias("open_cases"),
        F.count_if(F.col("is_escalated")).alias("escalated_cases"))


def deal_stats(deals: DataFrame) -> DataFrame:
    """Per account: open deals, their value and probabilities, and all deals."""
    d = deal_flags(deals).where(F.col("account_id").isNotNull())
    is_open = F.col("is_open")
    return d.groupBy("account_id").agg(
        F.count_if(is_open).alias("open_deals"),
        F.sum(F.when(is_open, F.col("amount"))).alias("open_amount"),
        F.sum(F.when(is_open, F.col("probability"))).alias("probability_sum"),
        F.count(F.when(is_open, F.col("probability"))).alias("probability_n"),
        F.max(F.when(is_open, F.col("probability"))).alias("max_open_probability"),
        F.count(F.lit(1)).alias("total_deals"))


def contact_counts(emails: DataFrame) -> DataFrame:
    """Per account: number of contact rows."""
    return emails.groupBy("account_id").agg(F.sum("n").alias("n_contacts"))


def _mean(total: str, count: str) -> Column:
    return F.coalesce(F.try_divide(F.col(total).cast("double"), F.col(count).cast("double")),
                      F.lit(0.0))


def with_components(df: DataFrame) -> DataFrame:
    """Adds the four unrounded components to an account's sums and counts."""
    views = _mean("page_views", "views_n")
    demos = _mean("demo_visits", "demo_n")
    return df.select(
        "*",
        _mean("adoption_sum", "adoption_n").alias("product_adoption"),
        (F.lit(50.0) * F.least(views / F.lit(500.0), F.lit(1.0))
         + F.lit(50.0) * F.least(demos / F.lit(3.0), F.lit(1.0))).alias("web_engagement"),
        F.greatest(F.lit(100) - F.lit(15) * F.col("open_cases") - F.lit(25) * F.col("escalated_cases"),
                   F.lit(0)).cast("int").alias("support_health"),
        _mean("probability_sum", "probability_n").alias("deal_momentum"))


_ZERO_FILLED = ("page_views", "demo_visits", "api_calls", "open_cases", "escalated_cases",
                "open_deals", "open_amount", "total_deals", "usage_pairs", "web_pairs",
                "n_contacts")


def _fill_zero(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in _ZERO_FILLED})


def account_stats(inp: ScoreInputs, as_of, only: DataFrame | None = None) -> DataFrame:
    """Every per-account aggregate the score, facts and briefings use, at one ``as_of``.

    One row per account row. Columns: account_id, account_name, industry,
    as_of, the four unrounded components and the activity, case and deal
    facts. Unused aggregates are pruned by the optimizer. ``only`` (with
    ``account_id``) cuts every table to some accounts before it is aggregated.
    """
    as_of = as_date(as_of)
    if only is not None:
        inp = inp.of_accounts(only)
    emails = contact_emails(inp.contacts)
    people = None if only is None else emails
    usage = usage_stats(emails, latest_load(inp.usage, as_of, people))
    web = web_stats(emails, latest_load(inp.web, as_of, people))
    return join_stats(inp, usage, web, contact_counts(emails), as_of)


def join_stats(inp: ScoreInputs, usage: DataFrame, web: DataFrame, contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per account row from sums per account: given ones of activity and contacts, own ones of cases and deals."""
    accounts = inp.accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                                   "industry", "owner_id")
    joined = reduce(lambda acc, side: acc.join(side, "account_id", "left"),
                    [usage, web, case_stats(inp.cases), deal_stats(inp.deals), contacts], accounts)
    return with_components(_fill_zero(joined.withColumn("as_of", F.lit(as_of))))


def account_stats_by_load(inp: ScoreInputs) -> DataFrame:
    """``account_stats`` for every load date of the usage summary, one row per account and date.

    The web summary is taken at its latest load on or before each date. Cases
    and deals carry no load date, so they are aggregated once.
    """
    dates = inp.usage.select(F.col("snapshot_date").alias("as_of")).distinct()
    emails = contact_emails(inp.contacts)
    usage_at = inp.usage.dropDuplicates(["snapshot_date", "user_email"]).withColumn(
        "as_of", F.col("snapshot_date"))
    by_date = ("account_id", "as_of")
    usage = usage_stats(emails, usage_at, by_date)
    web = web_stats(emails, loads_at(inp.web, dates), by_date)
    accounts = inp.accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                                   "industry", "owner_id")
    per_account = reduce(lambda acc, side: acc.join(side, "account_id", "left"),
                         [case_stats(inp.cases), deal_stats(inp.deals), contact_counts(emails)], accounts)
    # Load dates are calendar days: a bounded list to explode into the account grid.
    all_dates = dates.select(F.sort_array(F.collect_set("as_of"))).scalar()
    grid = per_account.withColumn("as_of", F.explode(all_dates))
    joined = (grid.join(usage, ["account_id", "as_of"], "left")
              .join(web, ["account_id", "as_of"], "left"))
    return with_components(_fill_zero(joined))


def health_value(weights=DEFAULT_WEIGHTS, support: str = "support_health") -> Column:
    """Unrounded weighted total of the four components."""
    wa, ww, ws, wm = (F.lit(float(w)) for w in weights)
    return (wa * F.col("product_adoption") + ww * F.col("web_engagement")
            + ws * F.col(support) + wm * F.col("deal_momentum"))


def score_rows(stats: DataFrame, weights=DEFAULT_WEIGHTS, support: str = "support_health",
               keys: tuple[str, ...] = ("account_id", "account_name", "industry")) -> DataFrame:
    """The score output: components shown rounded, total from the unrounded ones."""
    return stats.select(
        *keys,
        round_int("product_adoption").alias("product_adoption"),
        round_int("web_engagement").alias("web_engagement"),
        F.col(support).cast("int").alias("support_health"),
        round_int("deal_momentum").alias("deal_momentum"),
        round_int(health_value(weights, support)).alias("health_score"))


def health_score(inp: ScoreInputs, as_of, weights=DEFAULT_WEIGHTS, only: DataFrame | None = None) -> DataFrame:
    """Account health score at ``as_of``; one row per account, or per account in ``only``."""
    return score_rows(account_stats(inp, as_of, only), weights)


def unified_health_score(inp: ScoreInputs, links: DataFrame, as_of, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The health score with activity counted per person, whichever of their e-mails it came under.

    ``links`` names the person (``unified_id``) of every party (``source``, ``party_id``).
    An account's people are those with a contact there; someone in two accounts
    counts in both. Activity is summed per person first, so neither a person with
    very many rows nor one in very many accounts multiplies rows.
    """
    as_of = as_date(as_of)
    crm = links.where(F.col("source") == "crm").select(F.col("party_id").alias("id"), "unified_id")
    people = (inp.contacts.where(F.col("account_id").isNotNull()).select("id", "account_id").join(crm, "id")
              .select("account_id", "unified_id").distinct())

    def per_account(stats, summary: DataFrame, source: str) -> DataFrame:
        parties = links.where(F.col("source") == source).select(
            F.col("unified_id").alias("account_id"), F.col("party_id").alias("email"), F.lit(1).alias("n"))
        rows = latest_load(summary, as_of).withColumn("user_email", normalize_email("user_email"))
        persons = stats(parties, rows).withColumnRenamed("account_id", "unified_id")
        sums = [F.max(c).alias(c) if c == "last_login" else F.sum(c).alias(c)
                for c in persons.columns if c != "unified_id"]
        return people.join(persons, "unified_id").groupBy("account_id").agg(*sums)

    counts = people.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_contacts"))
    stats = join_stats(inp, per_account(usage_stats, inp.usage, "product"), per_account(web_stats, inp.web, "web"),
                       counts, as_of).withColumnRenamed("n_contacts", "people")
    return score_rows(stats, weights, keys=("account_id", "account_name", "industry", "people"))


def score_history(inp: ScoreInputs, as_of, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The score and its rounded components per account at every usage load on or before ``as_of``."""
    stats = account_stats_by_load(inp).where(F.col("as_of") <= F.lit(as_date(as_of)))
    return score_rows(stats, weights, keys=("account_id", "as_of", "account_name", "industry"))


def with_compat_support(stats: DataFrame) -> DataFrame:
    """Support health as the original join computed it: the penalty repeated per contact and deal row."""
    penalty = ((F.lit(15) * F.col("open_cases") + F.lit(25) * F.col("escalated_cases"))
               * F.greatest(F.col("n_contacts"), F.lit(1)) * F.greatest(F.col("total_deals"), F.lit(1)))
    return stats.withColumn("support_compat", F.greatest(F.lit(100) - penalty, F.lit(0)).cast("int"))


def health_score_compat(inp: ScoreInputs, as_of, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The health score with the original join's fan-out in the support component."""
    return score_rows(with_compat_support(account_stats(inp, as_of)), weights, support="support_compat")


#: The score's components, in the order of their weights.
COMPONENTS = ("product_adoption", "web_engagement", "support_health", "deal_momentum")


def score_drivers(inp: ScoreInputs, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Per account and load: what each component added to the score since the previous load, and which one most."""
    stats = account_stats_by_load(inp).withColumn("health_score", round_int(health_value(weights)))
    before = Window.partitionBy("account_id").orderBy("as_of")
    points = {f"{c}_points": F.round(F.lit(float(w)) * (F.col(c) - F.lag(c).over(before)), 6)
              for c, w in zip(COMPONENTS, weights)}
    moved = stats.withColumns({"change_health_score": F.col("health_score") - F.lag("health_score").over(before),
                               **points})
    most = F.greatest(*[F.abs(p) for p in points])
    driver = F.coalesce(*[F.when((most > 0) & (F.abs(f"{c}_points") == most), F.lit(c)) for c in COMPONENTS])
    return moved.select("account_id", "as_of", "health_score", "change_health_score", *points, driver.alias("driver"))
