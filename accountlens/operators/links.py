"""Joins between CRM records, activity summaries and enrichment.

All joins are equi-joins; Spark picks broadcast or sort-merge from the sizes
and adaptive execution splits skewed keys at run time. Nothing is broadcast
by hint unless its size is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions import company_key, enrichment_domain, website_domain
from accountlens.operators.scoring import deal_stats


def account_contacts(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts attached to their accounts; an account with no contact keeps one null row."""
    acc = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"))
    con = contacts.select("account_id", F.col("id").alias("contact_id"), "email", "title")
    return acc.join(con, "account_id", "left").select("account_id", "account_name", "contact_id", "email", "title")


def contact_activity(contacts: DataFrame, web_latest: DataFrame, usage_latest: DataFrame) -> DataFrame:
    """Each contact with its latest web and usage summary rows, matched on exact e-mail.

    The latest loads hold one row per e-mail string, so the joins never fan out.
    """
    web = web_latest.select(F.col("user_email").alias("email"), "page_views_30d", "demo_page_visits")
    usage = usage_latest.select(F.col("user_email").alias("email"), "feature_adoption_score", "api_calls_30d")
    c = contacts.select(F.col("id").alias("contact_id"), "account_id", "email", "title")
    return c.join(web, "email", "left").join(usage, "email", "left").select(
        "contact_id", "account_id", "email", "title", "page_views_30d", "demo_page_visits",
        "feature_adoption_score", "api_calls_30d")


def account_cases_deals(accounts: DataFrame, cases: DataFrame, deals: DataFrame) -> DataFrame:
    """Accounts with their cases and deals as the original score join built them.

    An account with c cases and d deals gives max(c,1)*max(d,1) rows: the
    per-account product is the point of this view, so it is an equi-join on
    the account id, never a cartesian product of the tables.
    """
    acc = accounts.select(F.col("id").alias("account_id"))
    cs = cases.select("account_id", F.col("id").alias("case_id"), "status")
    ds = deals.select("account_id", F.col("id").alias("deal_id"), "stage_name")
    return (acc.join(cs, "account_id", "left").join(ds, "account_id", "left")
            .select("account_id", "case_id", "status", "deal_id", "stage_name"))


def latest_per_key(df: DataFrame, key: Column, order: list[Column], key_name: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, as one partial aggregate.

    ``max_by`` over a struct combines map-side, so a key holding a large share
    of the rows never lands in one task whole (a ranking window would).
    """
    cols = list(df.columns)
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return (df.withColumn(key_name + "__k", key).groupBy(key_name + "__k").agg(winner.alias("w"))
            .select(F.col(key_name + "__k").alias(key_name), *[F.col("w." + c).alias(c) for c in cols
                                                               if c != key_name]))


def firmographic_latest_by_domain(firmographics: DataFrame) -> DataFrame:
    """One enrichment row per normalised domain: latest ``enriched_at``, ties by greater stored domain."""
    stored = firmographics.withColumnRenamed("domain", "stored_domain")
    return latest_per_key(stored.where(F.col("stored_domain").isNotNull()),
                          enrichment_domain("stored_domain"),
                          [F.col("enriched_at"), F.col("stored_domain")], "domain")


def link_firmographics(accounts: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Each account with the latest enrichment of the domain taken from its website."""
    acc = accounts.select(F.col("id").alias("account_id"),
                          F.nullif(website_domain("website"), F.lit("")).alias("domain"))
    firm = firmographic_latest_by_domain(firmographics).select(
        "domain", "employee_count", "annual_revenue_estimate", "funding_stage", "tech_stack_tags")
    return acc.join(firm, "domain", "left").select(
        "account_id", "domain", "employee_count", "annual_revenue_estimate", "funding_stage", "tech_stack_tags")


def external_id_xref(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Each account with the product's external ids seen for its domain; a null row if none."""
    acc = accounts.select(F.col("id").alias("account_id"), website_domain("website").alias("domain"))
    ext = (usage.where(F.col("account_id_external").isNotNull())
           .select(F.lower(F.trim(F.col("company_domain"))).alias("domain"), "account_id_external")
           .distinct())
    return (acc.join(ext, (acc["domain"] == ext["domain"]) & (acc["domain"] != ""), "left")
            .select("account_id", acc["domain"], "account_id_external"))


def deletion_variants(key: str, max_distance: int) -> Column:
    """Every string left after deleting up to ``max_distance`` characters of column ``key``.

    Two strings within edit distance d share a variant with at most d
    deletions each (symmetric deletion), so joining on variants finds every
    candidate pair exactly; the distance itself is verified afterwards.
    """
    variants = f"array(`{key}`)"
    for _ in range(max_distance):
        variants = (f"array_distinct(concat({variants}, flatten(transform({variants}, s -> "
                    f"transform(sequence(1, greatest(length(s), 1)), "
                    f"i -> concat(substring(s, 1, i - 1), substring(s, i + 1)))))))")
    return F.expr(variants)


def match_company_names(accounts: DataFrame, firmographics: DataFrame, max_distance: int = 0) -> DataFrame:
    """Firmographic company names matched to CRM account names through their company keys.

    With ``max_distance`` 0 the keys must be equal; otherwise the Levenshtein
    distance of the keys is at most ``max_distance``, with candidates found
    by symmetric deletion (exact, no cap on candidates).
    """
    acc = (accounts.where(F.col("name").isNotNull())
           .select(F.col("id").alias("account_id"), company_key("name").alias("account_key")))
    firm = (firmographics.where(F.col("company_name").isNotNull()).select("company_name").distinct()
            .withColumn("company_key", company_key("company_name")))
    if max_distance <= 0:
        pairs = acc.join(firm, acc["account_key"] == firm["company_key"])
    else:
        av = acc.select("*", F.explode(deletion_variants("account_key", max_distance)).alias("v"))
        fv = firm.select("*", F.explode(deletion_variants("company_key", max_distance)).alias("v"))
        pairs = (av.join(fv, "v").drop("v").distinct()
                 .where(F.levenshtein("account_key", "company_key") <= max_distance))
    return pairs.select("account_id", "company_name", "company_key")


def accounts_with_open_deals(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Accounts with at least one open opportunity, with the count and value of open ones."""
    stats = deal_stats(deals).where(F.col("open_deals") > 0)
    acc = accounts.select(F.col("id").alias("account_id"))
    return acc.join(stats, "account_id").select(
        "account_id", "open_deals", F.coalesce(F.col("open_amount"), F.lit(0)).cast("long").alias("open_amount"))


def accounts_without_open_deals(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Accounts with no open opportunity, including those with none at all."""
    stats = deal_stats(deals)
    acc = accounts.select(F.col("id").alias("account_id"))
    return (acc.join(stats, "account_id", "left")
            .where(F.coalesce(F.col("open_deals"), F.lit(0)) == 0)
            .select("account_id", F.coalesce(F.col("total_deals"), F.lit(0)).cast("long").alias("total_deals")))


def orphan_records(accounts: DataFrame, contacts: DataFrame, deals: DataFrame, cases: DataFrame) -> DataFrame:
    """Records whose account is null or unknown, and cases naming an unknown contact."""
    account_ids = accounts.select(F.col("id").alias("ref"))
    contact_ids = contacts.select(F.col("id").alias("ref"))

    def problems(df: DataFrame, table: str, ref_col: str, known: DataFrame, unknown: str) -> DataFrame:
        refs = df.select(F.col("id").alias("record_id"), F.col(ref_col).alias("ref"))
        missing = refs.where(F.col("ref").isNotNull()).join(known, "ref", "left_anti")
        return missing.select(F.lit(table).alias("table_name"), "record_id", F.lit(unknown).alias("problem"))

    def nulls(df: DataFrame, table: str) -> DataFrame:
        return df.where(F.col("account_id").isNull()).select(
            F.lit(table).alias("table_name"), F.col("id").alias("record_id"), F.lit("null_account").alias("problem"))

    parts = []
    for df, table in ((contacts, "crm_contacts"), (deals, "crm_opportunities"), (cases, "crm_cases")):
        parts.append(nulls(df, table))
        parts.append(problems(df, table, "account_id", account_ids, "unknown_account"))
    parts.append(problems(cases, "crm_cases", "contact_id", contact_ids, "unknown_contact"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
