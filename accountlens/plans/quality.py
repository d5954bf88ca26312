"""Quality and audit jobs: e-mail defects, event feed validation, readiness, access, audit, monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens import DEFAULT_AS_OF
from accountlens.functions import normalize_email
from accountlens.operators import quality
from accountlens.plans.scoring import health_score
from accountlens.session import work_dir
from accountlens.sources import files
from accountlens.sources.tables import SourceTables

#: Span of event time the feeds may cover: [start, end).
EVENT_SPAN = (dt.date(2026, 1, 1), dt.date(2026, 4, 1))

#: Columns of the account briefing, the output audited by default.
BRIEFING_COLUMNS = ("account_id", "name", "industry", "health_score", "segment", "funding_stage",
                    "employee_count", "page_views", "demo_visits", "adoption", "api_calls", "last_login",
                    "open_cases", "escalated_cases", "open_deals", "open_amount", "contacts")

#: Source tables the account briefing reads.
BRIEFING_SOURCES = ("crm_accounts", "crm_cases", "crm_contacts", "crm_opportunities", "firmographics",
                    "product_usage", "web_analytics")


class ReadinessFailed(RuntimeError):
    """Raised when a readiness check fails."""


def email_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail defects per source table; copies counted once (event rows by event_id)."""
    t = SourceTables(spark, source_dir)
    sources = [
        ("crm_contacts", t.crm_contacts.select("email"), "email"),
        ("web_analytics", t.web_analytics.dropDuplicates(["snapshot_date", "user_email"]), "user_email"),
        ("product_usage", t.product_usage.dropDuplicates(["snapshot_date", "user_email"]), "user_email"),
        ("web_events", t.web_events.select("event_id", "user_email").dropDuplicates(["event_id"]), "user_email"),
        ("usage_events", t.usage_events.select("event_id", "user_email").dropDuplicates(["event_id"]), "user_email"),
    ]
    parts = [quality.email_quality(df, col, name) for name, df, col in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_feed_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                          span=EVENT_SPAN) -> DataFrame:
    """Validate both raw event feeds, write valid rows and quarantine the rest, count each reason."""
    out_dir = out_dir or work_dir(spark, "event_feed_validation")
    t = SourceTables(spark, source_dir)
    parts = []
    for feed in ("web_events", "usage_events"):
        checked = quality.validate_events(t.get(feed), feed, *span)
        status = F.when(F.size("reasons") == 0, "valid").otherwise("quarantined")
        (checked.withColumn("status", status)
         .write.partitionBy("status").parquet(f"{out_dir}/{feed}"))
        schema = checked.withColumn("status", status).schema
        written = spark.read.schema(schema).parquet(f"{out_dir}/{feed}")
        parts.append(quality.reason_counts(spark, written, feed))
    return parts[0].unionByName(parts[1])


def readiness_checks(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row counts of the model checks and the health score, with their minimum rows."""
    t = SourceTables(spark, source_dir)

    def count(name: str, df: DataFrame, min_rows: int) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("check_name"), "rows", F.lit(min_rows).cast("long").alias("min_rows"))

    contact_points = t.crm_contacts.where(normalize_email("email").isNotNull())
    parts = [count("account", t.crm_accounts, 1), count("individual", t.crm_contacts, 1),
             count("contact_point", contact_points, 1), count("sales_order", t.crm_opportunities, 1),
             count("support_case", t.crm_cases, 1),
             count("health_score", health_score(spark, source_dir, as_of), 25)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return quality.readiness(out)


def readiness_check(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    fail_on_error: bool = True) -> DataFrame:
    """Pass or fail per readiness check; writes the run evidence as JSON and fails on a failed check."""
    out_dir = out_dir or work_dir(spark, "readiness_check")
    checks = readiness_checks(spark, source_dir)
    files.write_json(checks.coalesce(1), f"{out_dir}/evidence")
    result = files.read_json(spark, f"{out_dir}/evidence", checks.schema)
    if fail_on_error and result.where(~F.col("passed")).limit(1).count():
        raise ReadinessFailed(f"readiness checks failed; evidence in {out_dir}/evidence")
    return result


def apply_access(spark: SparkSession, source_dir: str, principal: str | None = None) -> DataFrame:
    """Account fields each active sales user may see on the accounts they own."""
    t = SourceTables(spark, source_dir)
    return quality.apply_access(t.crm_accounts, t.sales_users, principal)


def audit_rows(spark: SparkSession, source_dir: str, run_id: str = "run-0001", output: str = "account_briefing",
               out_dir: str | None = None) -> DataFrame:
    """Append one audit row per principal and visible account of an output; reruns keep one copy."""
    out_dir = out_dir or work_dir(spark, "audit_rows")
    t = SourceTables(spark, source_dir)
    rows = quality.audit_rows(t.crm_accounts, t.sales_users, run_id, output, list(BRIEFING_COLUMNS),
                              list(BRIEFING_SOURCES))
    # Replacing the run's own partition makes a repeated append of the same run idempotent.
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{out_dir}/audit"))
    evidence = rows.groupBy("run_id", "output").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.count_distinct("principal").alias("principals"))
    files.write_json(evidence.coalesce(1), f"{out_dir}/evidence/run_id={run_id}")
    audit = spark.read.schema(rows.schema).parquet(f"{out_dir}/audit").where(F.col("run_id") == run_id)
    return audit.select("run_id", "principal", "output", "account_id", "fields", "sources")


def monitor_runs(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, min_drop: float = 0.1,
                 max_age: int = 7) -> DataFrame:
    """Alerts from the log of pipeline runs: failed runs, falling match rates and stale metrics."""
    return quality.run_alerts(SourceTables(spark, source_dir).pipeline_runs, as_of, min_drop, max_age)


def change_feed_health(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily health of the CRM change feed with failed-feed, volume-drop and stale alerts."""
    return quality.feed_health(SourceTables(spark, source_dir).account_updates, as_of)


