"""Accounts entered more than once: finding them and merging each company into one record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions import company_key, website_domain
from accountlens.operators.identity import connected_components

#: Fields of which the merged record keeps the newest known value, each on its own.
MERGED_FIELDS = ("name", "website", "industry", "number_of_employees", "annual_revenue", "description", "phone", "owner_id")


def company_groups(accounts: DataFrame) -> DataFrame:
    """Every account (``node``) with the smallest id (``label``) of its company.

    Accounts are one company if they share a company key or a website domain, directly or through others.
    """
    a = accounts.select(F.col("id").alias("node"), company_key("name").alias("key"),
                        website_domain("website").alias("domain"))
    edges = (a.select("node", F.concat(F.lit("name:"), F.col("key")).alias("ident"))
             .where(F.col("ident").isNotNull())
             .unionByName(a.where(F.col("domain") != "")
                          .select("node", F.concat(F.lit("domain:"), F.col("domain")).alias("ident"))))
    return connected_components(a.select("node"), edges)


def newest_known(field: str) -> Column:
    """The value of the row changed last among those that have one; of equally new rows, that with the smallest id."""
    age = F.lit(dt.datetime(9999, 1, 1)).cast("timestamp_ntz") - F.col("last_modified_date")
    return F.min_by(field, F.when(F.col(field).isNotNull(), F.struct(age, "id"))).alias(field)


def merge_accounts(accounts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One record per company, with all fields of an account and ``merged``, the number of its records.

    ``crosswalk`` maps every ``account_id`` to its ``surviving_id``.
    """
    return (accounts.join(crosswalk.withColumnRenamed("account_id", "id"), "id").groupBy("surviving_id")
            .agg(*[newest_known(f) for f in MERGED_FIELDS], F.min("created_date").alias("created_date"),
                 F.max("last_modified_date").alias("last_modified_date"), F.count(F.lit(1)).alias("merged"))
            .select(F.col("surviving_id").alias("id"), *accounts.columns[1:], "merged"))


def move_to_survivors(children: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``children`` under the surviving ids of their accounts; an unknown or missing ``account_id`` stays as it is."""
    return (children.join(crosswalk, "account_id", "left")
            .withColumn("account_id", F.coalesce("surviving_id", "account_id")).select(children.columns))
