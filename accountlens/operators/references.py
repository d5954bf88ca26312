"""Customers to point to: for each account the most similar one that bought and does well."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.operators.profiles import tech_tags
from accountlens.session import written

#: Accounts with up to so many tags find each other by the sets of tags that they share; there are 2 ** n of them.
FEW_TAGS = 8


def best_of_two_companies(rows: DataFrame, keys: list[str], entry: Column) -> DataFrame:
    """The smallest ``entry`` (a struct with ``company``) of each group, and the smallest one of any other company.

    Whoever may not pick their own company finds the right one among these two.
    """
    rows = rows.select(*keys, entry.alias("entry"))
    best = rows.groupBy(*keys).agg(F.min("entry").alias("best"))
    others = rows.join(best, keys).where(F.col("entry.company") != F.col("best.company")).groupBy(*keys).agg(
        F.min("entry").alias("other"))
    return best.join(others, keys, "left")


def subsets(tags: str) -> Column:
    """Every set of some of the ``tags`` as a string in which each is followed by a comma; null for more than ``FEW_TAGS``."""
    sets = F.aggregate(tags, F.array(F.lit("")),
                       lambda found, tag: F.concat(found, F.transform(found, lambda s: F.concat(s, tag, F.lit(",")))))
    return F.when(F.size(tags) <= FEW_TAGS, F.filter(sets, lambda s: s != ""))


def likeness(own: Column, theirs: Column, shared: Column) -> Column:
    """The shared part of all tags that two accounts have, from the numbers of tags."""
    return shared / (own + theirs - shared)


def offers_by_subset(asked: DataFrame, offers: DataFrame) -> DataFrame:
    """For each set of tags asked for, the offers with the fewest tags that share a given part of it.

    An offer that shares more than the part is more alike than stated here, and is found by the larger part, too. So the
    greatest likeness is right, and the work grows with the number of sets, not with pairs of them.
    """
    entry = F.struct(F.size("theirs").alias("n"), "customer_id", "company")
    fewest = best_of_two_companies(offers.withColumn("part", F.explode(subsets("theirs"))), ["industry", "part"], entry)
    found = asked.withColumn("part", F.explode(subsets("tags"))).join(fewest, ["industry", "part"])
    shared = F.size(F.split("part", ",")) - 1
    return found.select("industry", "tags", shared.alias("shared"), F.inline(F.array_compact(F.array("best", "other")))).select(
        "industry", "tags", likeness(F.size("tags"), F.col("n"), F.col("shared")).alias("similarity"), "customer_id", "company")


def offers_by_tag(asked: DataFrame, offers: DataFrame) -> DataFrame:
    """Every offer that shares a tag with a set of tags asked for."""
    pairs = asked.withColumn("tag", F.explode("tags")).join(offers.withColumn("tag", F.explode("theirs")), ["industry", "tag"])
    shared = pairs.groupBy("industry", "tags", "theirs", "customer_id", "company").agg(F.count(F.lit(1)).alias("shared"))
    return shared.select("industry", "tags", likeness(F.size("tags"), F.size("theirs"), F.col("shared")).alias("similarity"),
                         "customer_id", "company")


def case_study_picks(accounts: DataFrame, customers: DataFrame, firmographics: DataFrame, companies: DataFrame) -> DataFrame:
    """For every account the customer of its industry whose technologies are most like its own.

    ``customers`` has the ``account_id`` of those that may be picked, ``firmographics`` each account's ``tech_stack_tags``
    and ``companies`` the ``company`` of each account; an account never gets its own company. Likeness is the shared part of all
    tags. Accounts with the same industry and tags are compared once. Only sets of more than ``FEW_TAGS`` tags are compared
    with each other set that shares a tag.
    """
    tags = firmographics.select("account_id", F.array_sort(F.array_distinct(F.transform(tech_tags(), F.lower))).alias("tags"))
    known = (accounts.select(F.col("id").alias("account_id"), "industry").join(tags, "account_id").join(companies, "account_id")
             .where(F.col("industry").isNotNull() & (F.size("tags") > 0)))
    offering = customers.select("account_id", F.lit(True).alias("offered")).distinct()
    known = written(known.join(offering, "account_id", "left"), "case_study_picks")

    kind = ["industry", "tags"]
    offered = best_of_two_companies(known.where("offered"), kind, F.struct(F.col("account_id").alias("customer_id"), "company"))
    offers = offered.select("industry", F.col("tags").alias("theirs"), F.inline(F.array_compact(F.array("best", "other"))))
    asked = known.select(*kind).distinct()
    many = F.size("tags") > FEW_TAGS
    candidates = (offers_by_subset(asked, offers).unionByName(offers_by_tag(asked.where(many), offers))
                  .unionByName(offers_by_tag(asked.where(~many), offers.where(F.size("theirs") > FEW_TAGS))))
    picks = best_of_two_companies(candidates, kind, F.struct((-F.col("similarity")).alias("unlike"), "customer_id", "company"))

    pick = F.when(F.col("best.company") != F.col("company"), F.col("best")).otherwise(F.col("other"))
    picked = known.join(picks, kind).select("account_id", pick.alias("pick"))
    return accounts.select(F.col("id").alias("account_id")).join(picked, "account_id", "left").select(
        "account_id", "pick.customer_id", (-F.col("pick.unlike")).alias("similarity"))
