"""Erasure requests: everything that is known of the persons behind some contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions import is_shared_mailbox, normalize_email
from accountlens.operators.visitors import stitch_visitors


def parties_of(links: DataFrame, requests: DataFrame) -> DataFrame:
    """All parties of the persons that have a contact in ``requests`` (with ``id``)."""
    asked = links.where(F.col("source") == "crm").join(requests.select(F.col("id").alias("party_id")), "party_id", "left_semi")
    return links.join(asked.select("unified_id"), "unified_id", "left_semi").select("source", "party_id")


def emails_of(parties: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every e-mail of the ``parties``, without mailboxes that several people share."""
    ids = parties.where(F.col("source") == "crm").select(F.col("party_id").alias("id"))
    own = contacts.join(ids, "id", "left_semi").select(
        F.explode(F.array(normalize_email("email"), normalize_email("alternate_email"))).alias("person"))
    active = parties.where(F.col("source") != "crm").select(F.col("party_id").alias("person"))
    return own.unionByName(active).where(F.col("person").isNotNull() & ~is_shared_mailbox("person")).distinct()


def without_people(rows: DataFrame, emails: DataFrame) -> DataFrame:
    """Activity rows of anybody but the people with these ``emails``."""
    return rows.join(emails, normalize_email("user_email") == F.col("person"), "left_anti")


def without_visits(web_events: DataFrame, emails: DataFrame) -> DataFrame:
    """Page views without those of the people with these ``emails``, anonymous ones stitched to them included."""
    # Only views in a browser that they were seen in can be theirs.
    seen = web_events.select(normalize_email("user_email").alias("person"), F.col("anonymous_id").alias("browser")).distinct()
    browsers = seen.join(emails, "person", "left_semi").select("browser").distinct()
    views = web_events.join(browsers, F.col("anonymous_id").eqNullSafe(F.col("browser")), "left_semi")
    theirs = stitch_visitors(views).join(emails, F.col("user_email") == F.col("person"), "left_semi")
    return web_events.join(theirs.select("event_id"), "event_id", "left_anti").select(*web_events.columns)


def without_contacts(cases: DataFrame, ids: DataFrame) -> DataFrame:
    """Cases that no longer name the contacts in ``ids``."""
    gone = ids.select(F.col("id").alias("contact_id"), F.lit(True).alias("gone")).distinct()
    kept = F.when(F.col("gone").isNull(), F.col("contact_id")).alias("contact_id")
    return cases.join(gone, "contact_id", "left").select(*[kept if c == "contact_id" else c for c in cases.columns])
