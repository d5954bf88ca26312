"""Streaming jobs over a folder of source tables, each read as a file stream and run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from accountlens import DEFAULT_AS_OF
from accountlens.operators import activity, scoring
from accountlens.session import work_dir
from accountlens.sources.tables import SCHEMAS, SourceTables
from accountlens.streaming import alerts, jobs, scores


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``source_dir`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or work_dir(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def stream_profile_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current account profiles kept from the CRM change feed read as a stream."""
    target, checkpoint = _dirs(spark, "stream_profile_upsert", out_dir)
    return jobs.stream_profile_upsert(read_stream(spark, source_dir, "account_updates"), target, checkpoint)


def stream_firmographic_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current firmographic profiles kept from enrichment records read as a stream."""
    target, checkpoint = _dirs(spark, "stream_firmographic_upsert", out_dir)
    return jobs.stream_firmographic_upsert(read_stream(spark, source_dir, "firmographics"), target, checkpoint)


def stream_engagement_append(spark: SparkSession, source_dir: str, delay: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Every web page-view event appended once per event id from the stream."""
    target, checkpoint = _dirs(spark, "stream_engagement_append", out_dir)
    return jobs.stream_append_unique(read_stream(spark, source_dir, "web_events"), target, checkpoint, delay)


def stream_usage_append(spark: SparkSession, source_dir: str, delay: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Every product usage event appended once per event id from the stream."""
    target, checkpoint = _dirs(spark, "stream_usage_append", out_dir)
    return jobs.stream_append_unique(read_stream(spark, source_dir, "usage_events"), target, checkpoint, delay)


def stream_activity_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """The 30-day per-person measures at ``as_of`` from daily partials kept by both event streams."""
    target, checkpoint = _dirs(spark, "stream_activity_rollup", out_dir)
    daily = jobs.stream_activity_rollup(read_stream(spark, source_dir, "web_events"),
                                        read_stream(spark, source_dir, "usage_events"), target, checkpoint)
    return activity.rollup_from_daily(daily, as_of).select(
        "user_email", "page_views_30d", "product_pages_viewed", "demo_page_visits", "last_visit_date",
        "api_calls_30d")


def stream_person_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Every person's full 30-day web and product summary at ``as_of``, kept current from both event streams."""
    target, checkpoint = _dirs(spark, "stream_person_summary", out_dir)
    return jobs.stream_person_summary(read_stream(spark, source_dir, "web_events"),
                                      read_stream(spark, source_dir, "usage_events"), as_of, target, checkpoint)


def refresh_insights(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Score and segment snapshot at ``as_of``, rescoring accounts whose CRM record changed."""
    as_of = scoring.as_date(as_of)
    root = out_dir or work_dir(spark, "refresh_insights")
    inputs = scoring.ScoreInputs.from_tables(SourceTables(spark, source_dir))
    snap = jobs.refresh_insights(read_stream(spark, source_dir, "account_updates"), inputs, as_of,
                                 f"{root}/snapshots/as_of={as_of.isoformat()}", f"{root}/checkpoint/{as_of}")
    return snap.select("account_id", "as_of", "health_score", "segment")


def stream_health_score(spark: SparkSession, changes_dir: str, as_of=DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Every account's health score at ``as_of``, kept current from the changes of all six tables that it reads.

    ``<changes_dir>/<table>`` holds the changed rows of a table, with ``change_id`` as last column. Run it again
    with the same ``out_dir`` to go on with the changes that came since.
    """
    target, checkpoint = _dirs(spark, "stream_health_score", out_dir)

    def changes(name: str) -> DataFrame:
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("change_id", T.LongType())])
        return spark.readStream.schema(schema).parquet(f"{changes_dir}/{name}")

    inputs = scoring.ScoreInputs(*[changes(name) for name in (
        "crm_accounts", "crm_contacts", "web_analytics", "product_usage", "crm_cases", "crm_opportunities")])
    return scores.stream_health_score(inputs, as_of, target, checkpoint)


def stream_churn_alerts(spark: SparkSession, source_dir: str, quiet_days: int = 14, out_dir: str | None = None) -> DataFrame:
    """Alerts for account owners when someone who stopped logging in to the product looks at the pricing page."""
    target, checkpoint = _dirs(spark, "stream_churn_alerts", out_dir)
    t = SourceTables(spark, source_dir)
    return alerts.stream_churn_alerts(read_stream(spark, source_dir, "web_events"), read_stream(spark, source_dir, "usage_events"),
                                      t.crm_contacts, t.crm_accounts, target, checkpoint, quiet_days)
