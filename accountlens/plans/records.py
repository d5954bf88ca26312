"""Record derivation jobs: roles, stages, case flags, labels, generated e-mails, eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators import attributes
from accountlens.sources.tables import SourceTables


def role_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department and technical-role flag from each contact's title."""
    return attributes.role_attributes(SourceTables(spark, source_dir).crm_contacts)


def stage_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default win probability and open flag from each opportunity's stage."""
    return attributes.stage_attributes(SourceTables(spark, source_dir).crm_opportunities)


def case_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and escalated flags of each support case."""
    return attributes.case_attributes(SourceTables(spark, source_dir).crm_cases)


def derive_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Website, description and opportunity name labels."""
    t = SourceTables(spark, source_dir)
    return attributes.derive_labels(t.crm_opportunities, t.crm_accounts)


def unique_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated first.last e-mails at each account's domain, repeats numbered."""
    t = SourceTables(spark, source_dir)
    return attributes.unique_emails(t.crm_contacts, t.crm_accounts)


def filter_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts eligible for the web and for the product source by title."""
    contacts = SourceTables(spark, source_dir).crm_contacts
    return attributes.filter_roles(contacts, "web").unionByName(attributes.filter_roles(contacts, "product"))


def sample_by_group(spark: SparkSession, source_dir: str, fractions=None, seed: int = 99) -> DataFrame:
    """A repeatable fraction of contacts with a named title and every other contact."""
    fractions = {"VP of Engineering": 0.5} if fractions is None else fractions
    contacts = SourceTables(spark, source_dir).crm_contacts
    return attributes.sample_by_group(contacts, "title", fractions, "id", seed).select(
        "id", "title", F.col("u").cast("double"))
