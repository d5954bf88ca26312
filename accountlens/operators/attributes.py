"""Row-level derivations on CRM records: roles, stages, case flags, labels, e-mails, eligibility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import hash_unit, website_domain
from accountlens.session import written

# Department of each known job title; any other or null title is "General".
TITLE_DEPARTMENTS = {
    "CTO": "Engineering",
    "VP of Engineering": "Engineering",
    "Solutions Architect": "Engineering",
    "Head of Data": "Data",
    "Director of Analytics": "Data",
    "Data Engineer": "Data",
    "Chief Data Officer": "Data",
    "VP of Sales": "Sales",
    "Head of Customer Success": "Customer Success",
    "Director of Product": "Product",
    "IT Director": "IT",
}
DEFAULT_DEPARTMENT = "General"

# Titles counted as technical roles.
TECHNICAL_TITLES = ("CTO", "VP of Engineering", "Solutions Architect", "Head of Data",
                    "Data Engineer", "IT Director")

# Default win probability of each opportunity stage; any other stage gets 50.
STAGE_PROBABILITIES = {
    "Prospecting": 10,
    "Qualification": 20,
    "Needs Analysis": 30,
    "Value Proposition": 50,
    "Proposal/Price Quote": 65,
    "Negotiation/Review": 80,
    "Closed Won": 100,
    "Closed Lost": 0,
}
DEFAULT_STAGE_PROBABILITY = 50
CLOSED_STAGES = ("Closed Won", "Closed Lost")

# Titles left out of each activity source.
EXCLUDED_TITLES = {
    "web": ("VP of Sales", "Head of Customer Success"),
    "product": ("VP of Sales", "Head of Customer Success", "Director of Product"),
}


def _lookup(c: Column, mapping: dict, default) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return expr.otherwise(default)


def is_open_stage(stage: Column) -> Column:
    """An opportunity is open when its stage is set and is neither Closed Won nor Closed Lost."""
    return F.coalesce(stage.isNotNull() & ~stage.isin(*CLOSED_STAGES), F.lit(False))


def deal_flags(deals: DataFrame) -> DataFrame:
    """Adds ``is_open`` to opportunities."""
    return deals.withColumn("is_open", is_open_stage(F.col("stage_name")))


def case_flags(cases: DataFrame) -> DataFrame:
    """Adds ``is_open`` (status set and not Closed) and ``is_escalated`` to cases."""
    status = F.col("status")
    return cases.withColumns({
        "is_open": F.coalesce(status.isNotNull() & (status != "Closed"), F.lit(False)),
        "is_escalated": F.coalesce(status == "Escalated", F.lit(False)),
    })


def role_attributes(contacts: DataFrame) -> DataFrame:
    """Department and technical-role flag derived from each contact's title."""
    title = F.col("title")
    return contacts.select(
        "id", "title",
        _lookup(title, TITLE_DEPARTMENTS, F.lit(DEFAULT_DEPARTMENT)).alias("derived_department"),
        F.coalesce(title.isin(*TECHNICAL_TITLES), F.lit(False)).alias("is_technical"))


def stage_attributes(deals: DataFrame) -> DataFrame:
    """Default probability and open flag from each opportunity's stage, stored probability kept."""
    stage = F.col("stage_name")
    derived = F.when(stage.isNull(), F.lit(None).cast("int")).otherwise(
        _lookup(stage, STAGE_PROBABILITIES, F.lit(DEFAULT_STAGE_PROBABILITY)))
    return deals.select("id", "stage_name", derived.cast("int").alias("stage_probability"),
                        "probability", is_open_stage(stage).alias("is_open"))


def case_attributes(cases: DataFrame) -> DataFrame:
    """Open and escalated flags of each case."""
    return case_flags(cases).select("id", "account_id", "status", "is_open", "is_escalated")


def filter_roles(contacts: DataFrame, source: str) -> DataFrame:
    """Contacts eligible for an activity source by title; a null title is kept."""
    excluded = list(EXCLUDED_TITLES[source])
    title = F.col("title")
    return (contacts.where(title.isNull() | ~title.isin(*excluded))
            .select(F.lit(source).alias("source"), "id", "account_id", "title", "email"))


def sample_by_group(df: DataFrame, col: str, fractions: dict[str, float], key: str,
                    seed: int | str) -> DataFrame:
    """Keep a repeatable fraction of the rows of each named group and every other row.

    ``u = hash_unit(key, seed)``; a row of group g is kept when ``u < fractions[g]``.
    """
    u = hash_unit(F.col(key), seed)
    keep = F.lit(True)
    group = F.col(col)
    for name, fraction in fractions.items():
        keep = F.when(group == name, u < F.lit(float(fraction))).otherwise(keep)
    return df.withColumn("u", u).where(F.coalesce(keep, F.lit(True)))


def derive_labels(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Display labels: website and description from the account, a deal name from its parts.

    ``derived_name = account name + ' - ' + type + ' (' + stage before '/' + ')'``,
    cut to 120 code points.
    """
    acc = accounts.select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                          website_domain("website").alias("domain"), "industry")
    d = deals.join(acc, "account_id")
    stage_head = F.substring_index(F.col("stage_name"), "/", 1)
    name = F.concat(F.col("account_name"), F.lit(" - "), F.col("type"), F.lit(" ("), stage_head, F.lit(")"))
    return d.select(
        "id", "account_id",
        F.when(F.col("domain") != "", F.concat(F.lit("https://www."), F.col("domain"))).alias("derived_website"),
        F.concat(F.col("industry"), F.lit(" company")).alias("derived_description"),
        F.substring(name, 1, 120).alias("derived_name"))


def unique_emails(contacts: DataFrame, accounts: DataFrame, order_col: str = "id") -> DataFrame:
    """``first.last@domain`` per contact; repeats within an account get 2, 3, ... before the '@'.

    The contacts are dealt in ranges of (account, name, ``order_col``), so a name
    that very many contacts of an account share is numbered by several tasks;
    each range then starts from the count of the ranges before it.
    """
    acc = accounts.select(F.col("id").alias("account_id"), website_domain("website").alias("domain"))
    first, last = F.trim(F.col("first_name")), F.trim(F.col("last_name"))
    c = (contacts.where(first.isNotNull() & last.isNotNull())
         .join(acc.where(F.col("domain") != ""), "account_id")
         .withColumn("base", F.regexp_replace(F.concat(F.lower(first), F.lit("."), F.lower(last)), " ", "")))
    group = ["account_id", "base"]
    # Written, as a range may be dealt otherwise when it is computed again.
    c = written(c.select("account_id", "base", "domain", F.col(order_col).alias("_order"), F.col("id").alias("_id"))
                .repartitionByRange(*group, "_order").withColumn("_range", F.spark_partition_id()), "unique_emails")
    before = F.sum("n").over(Window.partitionBy(*group).orderBy("_range")) - F.col("n")
    # Only a group that goes on from the range before has an offset: at most one row per range.
    offsets = (c.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("_before", before).where(F.col("_before") > 0).drop("n"))
    c = c.join(F.broadcast(offsets), [*group, "_range"], "left")
    n = (F.row_number().over(Window.partitionBy(*group, "_range").orderBy("_order"))
         + F.coalesce(F.col("_before"), F.lit(0)))
    suffix = F.when(n == 1, F.lit("")).otherwise(n.cast("string"))
    return c.select(F.col("_id").alias("id"), "account_id",
                    F.concat(F.col("base"), suffix, F.lit("@"), F.col("domain")).alias("generated_email"))
