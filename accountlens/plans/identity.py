"""Identity jobs: contact points, exact and transitive resolution, profiles, reports, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens import DEFAULT_AS_OF
from accountlens.operators import identity, scoring
from accountlens.sources.tables import SourceTables


def contact_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """One contact point per CRM contact and per distinct activity e-mail."""
    t = SourceTables(spark, source_dir)
    return identity.contact_points(t.crm_contacts, t.web_analytics, t.product_usage)


def drop_shared_mailboxes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact points without shared mailboxes such as info@ and support@."""
    return identity.drop_shared_mailboxes(contact_points(spark, source_dir))


def union_contact_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """All contact points of all sources, CRM alternate e-mails included, repeats kept."""
    t = SourceTables(spark, source_dir)
    return identity.union_contact_points(contact_points(spark, source_dir), t.crm_contacts)


def resolve_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Individuals sharing exactly the same e-mail string merged into one person."""
    return identity.resolve_exact(drop_shared_mailboxes(spark, source_dir))


def resolve_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parties resolved by party identifier, then normalised e-mail, transitively."""
    t = SourceTables(spark, source_dir)
    return identity.resolve_rules(t.crm_contacts, t.web_analytics, t.product_usage)


def resolve_ruleset(spark: SparkSession, source_dir: str, rules=(("email",), ("phone", "last_name"))) -> DataFrame:
    """Parties resolved by rules of the caller's that may combine e-mail, phone, names and account."""
    t = SourceTables(spark, source_dir)
    return identity.resolve_ruleset(t.crm_contacts, t.web_analytics, t.product_usage, rules)


def identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per party with its unified person id."""
    t = SourceTables(spark, source_dir)
    return identity.identity_links(t.crm_contacts, t.web_analytics, t.product_usage)


def unified_profiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One profile per unified person with CRM, product and web fields."""
    t = SourceTables(spark, source_dir)
    links = identity_links(spark, source_dir)
    return identity.unified_profiles(links, t.crm_contacts, scoring.latest_load(t.product_usage, as_of),
                                     scoring.latest_load(t.web_analytics, as_of))


def match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unified count and per-source parties, linked parties and match rate."""
    return identity.match_report(identity_links(spark, source_dir))


def source_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each CRM contact as in both activity sources, one or neither."""
    t = SourceTables(spark, source_dir)
    return identity.source_overlap(t.crm_contacts, t.web_analytics, t.product_usage)


def source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per activity source: contacts covered and excluded, and the covered percentage."""
    t = SourceTables(spark, source_dir)
    return identity.source_coverage(t.crm_contacts, t.web_analytics, t.product_usage)
