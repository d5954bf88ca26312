"""Activity jobs: 30-day rollups from raw events, daily partials, feed lateness, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens import DEFAULT_AS_OF
from accountlens.operators import activity, impact, profiles, visitors
from accountlens.sources.tables import SourceTables


def web_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per-person 30-day web summary from raw page-view events."""
    return activity.web_rollup(SourceTables(spark, source_dir).web_events, as_of, days)


def usage_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per-person 30-day product summary from raw usage events."""
    return activity.usage_rollup(SourceTables(spark, source_dir).usage_events, as_of, days)


def daily_person_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily activity partials per person from both event feeds."""
    t = SourceTables(spark, source_dir)
    return activity.daily_person_activity(t.web_events, t.usage_events)


def late_event_report(spark: SparkSession, source_dir: str, delay_seconds: int = 86400) -> DataFrame:
    """Per feed and event day: events, late arrivals, redeliveries and the longest delay."""
    t = SourceTables(spark, source_dir)
    return activity.late_event_report({"web_events": t.web_events, "usage_events": t.usage_events},
                                      delay_seconds)


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product usage row with its company's user count in that load."""
    return activity.active_users(SourceTables(spark, source_dir).product_usage)


def upsert_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current account profiles from the CRM change feed."""
    return profiles.account_profiles(SourceTables(spark, source_dir).account_updates)


def firmographic_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current firmographic profile per company domain."""
    return profiles.firmographic_latest(SourceTables(spark, source_dir).firmographics)


def stitch_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page view with its person; anonymous ones go to the person seen before or after in the same browser."""
    return visitors.stitch_visitors(SourceTables(spark, source_dir).web_events)


def account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each account's profile with the time it was valid, to report any past date as it was."""
    return profiles.account_history(SourceTables(spark, source_dir).account_updates)


def case_impact(spark: SparkSession, source_dir: str, days: int = 14, first_day="2026-01-01",
                last_day=DEFAULT_AS_OF) -> DataFrame:
    """Product usage of the account before and after each support case, to find what may have driven users away."""
    t = SourceTables(spark, source_dir)
    return impact.case_impact(t.crm_cases, t.crm_contacts, t.usage_events, days, first_day, last_day)


def deal_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """The amount of each won deal credited to the types of pages viewed before it, to show what brings revenue."""
    t = SourceTables(spark, source_dir)
    return impact.deal_attribution(t.crm_opportunities, t.crm_contacts, t.web_events)
