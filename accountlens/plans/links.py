"""Join jobs: contacts, activity, cases and deals, enrichment, external ids, names, pipeline, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens import DEFAULT_AS_OF
from accountlens.operators import links, merging, scoring
from accountlens.sources.tables import SourceTables


def account_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts attached to their accounts, keeping accounts with none."""
    t = SourceTables(spark, source_dir)
    return links.account_contacts(t.crm_accounts, t.crm_contacts)


def contact_activity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each contact's latest web and product summary rows by exact e-mail."""
    t = SourceTables(spark, source_dir)
    out = links.contact_activity(t.crm_contacts, scoring.latest_load(t.web_analytics, as_of),
                                 scoring.latest_load(t.product_usage, as_of))
    return out.drop("title")


def account_cases_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and deals attached per account as the original score join built them."""
    t = SourceTables(spark, source_dir)
    return links.account_cases_deals(t.crm_accounts, t.crm_cases, t.crm_opportunities)


def link_firmographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account with the latest enrichment of its website domain."""
    t = SourceTables(spark, source_dir)
    return links.link_firmographics(t.crm_accounts, t.firmographics)


def external_id_xref(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account with the product's external account ids seen for its domain."""
    t = SourceTables(spark, source_dir)
    return links.external_id_xref(t.crm_accounts, t.product_usage)


def match_company_names(spark: SparkSession, source_dir: str, max_distance: int = 0) -> DataFrame:
    """Firmographic company names matched to account names by company key."""
    t = SourceTables(spark, source_dir)
    return links.match_company_names(t.crm_accounts, t.firmographics, max_distance)


def accounts_with_open_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with at least one open opportunity."""
    t = SourceTables(spark, source_dir)
    return links.accounts_with_open_deals(t.crm_accounts, t.crm_opportunities)


def accounts_without_open_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with no open opportunity, including those with none at all."""
    t = SourceTables(spark, source_dir)
    return links.accounts_without_open_deals(t.crm_accounts, t.crm_opportunities)


def orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose account is null or unknown, and cases naming an unknown contact."""
    t = SourceTables(spark, source_dir)
    return links.orphan_records(t.crm_accounts, t.crm_contacts, t.crm_opportunities, t.crm_cases)


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts entered more than once, linked by company key or website domain, transitively."""
    labels = merging.company_groups(SourceTables(spark, source_dir).crm_accounts)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes.where(F.col("group_size") >= 2), "label")
            .select(F.col("node").alias("account_id"), F.col("label").alias("group_id"), "group_size"))
