"""Source tables: their declared schemas and a lazy accessor over a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DT, TS, B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Declared schema of each source table, as the sources deliver it.
SCHEMAS: dict[str, T.StructType] = {
    "crm_accounts": _schema(
        ("id", S), ("name", S), ("website", S), ("industry", S), ("number_of_employees", I),
        ("annual_revenue", L), ("description", S), ("phone", S), ("owner_id", S),
        ("created_date", TS), ("last_modified_date", TS)),
    "crm_contacts": _schema(
        ("id", S), ("account_id", S), ("first_name", S), ("last_name", S), ("title", S),
        ("email", S), ("alternate_email", S), ("phone", S), ("department", S),
        ("last_modified_date", TS)),
    "crm_opportunities": _schema(
        ("id", S), ("account_id", S), ("name", S), ("stage_name", S), ("amount", L),
        ("close_date", DT), ("probability", I), ("type", S), ("description", S),
        ("last_modified_date", TS)),
    "crm_cases": _schema(
        ("id", S), ("account_id", S), ("contact_id", S), ("subject", S), ("description", S),
        ("priority", S), ("status", S), ("origin", S), ("created_date", TS), ("closed_date", TS)),
    "web_analytics": _schema(
        ("user_email", S), ("company_domain", S), ("page_views_30d", I),
        ("product_pages_viewed", I), ("demo_page_visits", I), ("avg_session_minutes", D),
        ("last_visit_date", DT), ("snapshot_date", DT)),
    "product_usage": _schema(
        ("user_email", S), ("company_domain", S), ("account_id_external", S),
        ("feature_adoption_score", I), ("api_calls_30d", I), ("active_users", I),
        ("last_login_date", DT), ("data_volume_gb", D), ("snapshot_date", DT)),
    "firmographics": _schema(
        ("company_name", S), ("domain", S), ("employee_count", I), ("annual_revenue_estimate", L),
        ("funding_stage", S), ("tech_stack_tags", S), ("enriched_at", TS)),
    "web_events": _schema(
        ("event_id", L), ("ts", TS), ("received_at", TS), ("user_email", S), ("anonymous_id", S),
        ("company_domain", S), ("page_type", S), ("url", S), ("session_id", S),
        ("duration_seconds", I), ("user_agent", S)),
    "usage_events": _schema(
        ("event_id", L), ("ts", TS), ("received_at", TS), ("user_email", S),
        ("account_id_external", S), ("event_type", S), ("feature", S), ("api_calls", I),
        ("data_volume_mb", D), ("adoption_score", I)),
    "pipeline_runs": _schema(
        ("run_id", L), ("job_name", S), ("started_at", TS), ("finished_at", TS), ("status", S),
        ("input_rows", L), ("output_rows", L), ("match_rate", D), ("metric_as_of", DT)),
    "account_updates": _schema(
        ("change_id", L), ("account_id", S), ("op", S), ("modstamp", TS), ("name", S),
        ("website", S), ("industry", S), ("number_of_employees", I), ("annual_revenue", L),
        ("owner_id", S), ("received_at", TS)),
    "sales_users": _schema(
        ("user_id", S), ("alias", S), ("full_name", S), ("role", S), ("team", S),
        ("manager_id", S), ("permitted_fields", T.ArrayType(S)), ("is_active", B)),
}

#: The four CRM exports, parents first.
CRM_TABLES = ("crm_accounts", "crm_contacts", "crm_opportunities", "crm_cases")
#: The per-person activity summaries and the enrichment export.
EXTERNAL_TABLES = ("web_analytics", "product_usage", "firmographics")
#: The raw event feeds.
EVENT_FEEDS = ("web_events", "usage_events")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy access to the source tables of one folder: ``SourceTables(spark, d).crm_accounts``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]
