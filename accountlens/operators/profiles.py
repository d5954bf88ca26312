"""Profile tables: the latest version of each key wins, whatever the arrival order.

Winners are chosen with ``max_by`` over a version struct, an aggregate that
combines map-side, so replays, late versions and hot keys cost one shuffle
of partial winners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions import enrichment_domain
from accountlens.operators.chunks import with_neighbour
from accountlens.operators.links import latest_per_key

#: Columns of the current account profile.
ACCOUNT_PROFILE_COLUMNS = ("account_id", "name", "website", "industry", "number_of_employees",
                           "annual_revenue", "owner_id", "modstamp", "change_id")

#: Columns of the current firmographic profile.
FIRMOGRAPHIC_PROFILE_COLUMNS = ("domain", "company_name", "employee_count", "annual_revenue_estimate",
                                "funding_stage", "tech_tags", "enriched_at")


def latest_versions(changes: DataFrame, key: str = "account_id",
                    version: tuple[str, ...] = ("modstamp", "change_id")) -> DataFrame:
    """The winning change per key, DELETE winners included (they are the tombstones)."""
    return latest_per_key(changes, F.col(key), [F.col(v) for v in version], key)


def upsert_profile(current: DataFrame | None, updates: DataFrame, key: str = "account_id",
                   version: tuple[str, ...] = ("modstamp", "change_id")) -> DataFrame:
    """Merge ``updates`` into ``current`` (both change rows with ``op``): newest version per key.

    The result keeps DELETE winners so that an older version arriving later
    still loses; :func:`live_profiles` drops them. Applying the same changes
    again, or in another order, gives the same rows.
    """
    merged = updates if current is None else current.unionByName(updates)
    return latest_versions(merged, key, version)


def live_profiles(state: DataFrame, columns=ACCOUNT_PROFILE_COLUMNS) -> DataFrame:
    """Current profiles: winners that are not deletions."""
    return state.where(F.col("op") != "DELETE").select(*columns)


def account_profiles(changes: DataFrame) -> DataFrame:
    """Current account profiles from a CRM change feed."""
    return live_profiles(upsert_profile(None, changes))


def account_history(changes: DataFrame) -> DataFrame:
    """Every version of each account's profile with the time it was valid.

    A version starts where a value changes, at an account's first change and after a deletion. It ends at the next
    version or deletion. Of several changes at the same moment the one with the greatest id counts.
    """
    values = [c for c in ACCOUNT_PROFILE_COLUMNS if c not in ("account_id", "modstamp", "change_id")]
    at_once = changes.groupBy("account_id", F.col("modstamp").alias("valid_from")).agg(
        F.max_by(F.struct("change_id", (F.col("op") == "DELETE").alias("deleted"), F.struct(*values).alias("profile")),
                 "change_id").alias("c")).select("account_id", "valid_from", "c.*")
    before = with_neighbour(at_once, "account_id", "valid_from", F.struct("deleted", "profile"), "before")
    same = F.col("before").isNotNull() & ~F.col("before.deleted") & F.col("profile").eqNullSafe(F.col("before.profile"))
    turns = before.where(F.col("deleted") | ~same).drop("before")
    return (with_neighbour(turns, "account_id", "valid_from", F.col("valid_from"), "valid_to", after=True)
            .where(~F.col("deleted")).select("account_id", "valid_from", "valid_to", "change_id", "profile.*"))


def tech_tags(tags: str = "tech_stack_tags"):
    """The tag list split on ',', parts trimmed, empty parts dropped; null stays null."""
    parts = F.transform(F.split(F.col(tags), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def firmographic_state(firmographics: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Latest enrichment per normalised domain (ties by the greater stored domain).

    ``current`` is an earlier state of the same shape (with ``stored_domain``),
    so a stream can fold new enrichments into it.
    """
    rows = (firmographics.where(F.col("domain").isNotNull())
            .withColumnRenamed("domain", "stored_domain"))
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    return latest_per_key(rows, enrichment_domain("stored_domain"),
                          [F.col("enriched_at"), F.col("stored_domain")], "domain")


def firmographic_profiles(state: DataFrame) -> DataFrame:
    """Firmographic profile rows from a state of :func:`firmographic_state`."""
    return state.select("domain", "company_name", "employee_count", "annual_revenue_estimate",
                        "funding_stage", tech_tags().alias("tech_tags"), "enriched_at")


def firmographic_latest(firmographics: DataFrame) -> DataFrame:
    """One current firmographic profile per company domain."""
    return firmographic_profiles(firmographic_state(firmographics))
