"""Source and sink jobs: CRM loading, reference exports, raw landing, round trips, counts, publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountlens import DEFAULT_AS_OF
from accountlens.functions import website_domain
from accountlens.session import work_dir
from accountlens.plans.scoring import segment_members
from accountlens.sources import crm, files
from accountlens.sources.publish import publish, read_published
from accountlens.sources.tables import CRM_TABLES, EXTERNAL_TABLES, SCHEMAS, SourceTables, read_table

#: Tables counted by :func:`table_counts`.
COUNTED_TABLES = ("crm_accounts", "crm_contacts", "crm_opportunities", "crm_cases", "web_analytics",
                  "product_usage", "firmographics", "web_events", "usage_events", "account_updates",
                  "sales_users")

COMPANY_REFERENCE_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("domain", T.StringType()), T.StructField("industry", T.StringType()),
    T.StructField("number_of_employees", T.IntegerType())])

CONTACT_REFERENCE_SCHEMA = T.StructType([
    T.StructField(n, T.StringType()) for n in ("contact_id", "email", "first_name", "last_name", "title",
                                                "department", "account_id", "account_name", "domain")])


def crm_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the four CRM exports with declared schemas, quarantining invalid rows with reasons."""
    out_dir = out_dir or work_dir(spark, "crm_load")
    exports = {t: read_table(spark, source_dir, t) for t in CRM_TABLES}
    return crm.load_crm(spark, exports, out_dir)


def reference_frames(t: SourceTables) -> tuple[DataFrame, DataFrame]:
    """The company and contact reference tables."""
    acc = t.crm_accounts
    companies = acc.select(F.col("id").alias("account_id"), "name", website_domain("website").alias("domain"),
                           "industry", "number_of_employees")
    names = companies.select("account_id", F.col("name").alias("account_name"), "domain")
    contacts = (t.crm_contacts.select(F.col("id").alias("contact_id"), "email", "first_name", "last_name", "title",
                                      "department", "account_id")
                .join(names, "account_id", "left")
                .select("contact_id", "email", "first_name", "last_name", "title", "department", "account_id",
                        F.coalesce("account_name", F.lit("")).alias("account_name"),
                        F.coalesce("domain", F.lit("")).alias("domain")))
    return companies, contacts


def reference_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the company and contact references as JSON; return the contact reference read back."""
    out_dir = out_dir or work_dir(spark, "reference_export")
    companies, contacts = reference_frames(SourceTables(spark, source_dir))
    files.write_json(companies, f"{out_dir}/company_reference")
    files.write_json(contacts, f"{out_dir}/contact_reference")
    return files.read_json(spark, f"{out_dir}/contact_reference", CONTACT_REFERENCE_SCHEMA)


def json_round_trip(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export both reference tables as JSON, read them back with declared schemas and count matches."""
    out_dir = out_dir or work_dir(spark, "json_round_trip")
    companies, contacts = reference_frames(SourceTables(spark, source_dir))
    parts = []
    for name, df, schema in (("company_reference", companies, COMPANY_REFERENCE_SCHEMA),
                             ("contact_reference", contacts, CONTACT_REFERENCE_SCHEMA)):
        files.write_json(df, f"{out_dir}/{name}")
        back = files.read_json(spark, f"{out_dir}/{name}", schema)
        parts.append(_round_trip_row(name, df, back, "file_name"))
    return parts[0].unionByName(parts[1])


def _round_trip_row(name: str, original: DataFrame, back: DataFrame, key: str) -> DataFrame:
    return files.multiset_matches(original, back).select(F.lit(name).alias(key), "rows_written", "rows_matched")


def csv_round_trip(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the two activity summaries and the enrichment table to CSV and read them back."""
    out_dir = out_dir or work_dir(spark, "csv_round_trip")
    parts = []
    for name in EXTERNAL_TABLES:
        df = read_table(spark, source_dir, name)
        files.write_csv(df, f"{out_dir}/{name}")
        back = files.read_csv(spark, f"{out_dir}/{name}", SCHEMAS[name])
        parts.append(_round_trip_row(name, df, back, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def external_load(spark: SparkSession, source_dir: str, namespace: str = "raw",
                  out_dir: str | None = None) -> DataFrame:
    """Land the activity and enrichment exports unchanged as raw tables with lineage columns."""
    out_dir = out_dir or work_dir(spark, "external_load")
    files.create_namespace(spark, namespace, f"{out_dir}/{namespace}.db")
    parts = []
    for name in EXTERNAL_TABLES:
        df = read_table(spark, source_dir, name)
        qualified = files.write_table(files.ingest_raw(df, name, name), namespace, name)
        read = df.agg(F.count(F.lit(1)).alias("rows_read"), F.lit(None).cast("long").alias("rows_written"))
        written = spark.table(qualified).agg(F.lit(None).cast("long").alias("rows_read"),
                                             F.count(F.lit(1)).alias("rows_written"))
        parts.append(read.unionByName(written).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Two single-count rows per table, merged by name without a join.
    return out.groupBy("table_name").agg(F.max("rows_read").cast("long").alias("rows_read"),
                                         F.max("rows_written").cast("long").alias("rows_written"))


def table_counts(spark: SparkSession, source_dir: str, tables=COUNTED_TABLES) -> DataFrame:
    """Row count of each named source table; a missing table is an error."""
    parts = [read_table(spark, source_dir, t).agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_segments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Publish strict segment membership partitioned by segment; return the published rows."""
    root = out_dir or work_dir(spark, "publish_segments")
    members = segment_members(spark, source_dir, as_of)
    publish(members, root, partition_by=("segment",))
    return read_published(spark, root, members.schema).select("account_id", "segment")
