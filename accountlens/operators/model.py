"""The canonical model: table specs, mappings from raw sources, idempotent deploy, validation.

A :class:`ModelSpec` names a table, its typed fields, primary key and
category. Profile tables keep one row per key (latest wins); Engagement
tables keep every row. Mappings rename, cast and derive fields with Spark
SQL expressions, so a change in a source is absorbed in its mapping and the
model stays fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountlens.operators.links import latest_per_key

PROFILE, ENGAGEMENT = "Profile", "Engagement"

#: Spark SQL type names used by the specs.
SQL_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
             "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
             "timestamp": T.TimestampType(), "boolean": T.BooleanType()}


@dataclass(frozen=True)
class ModelSpec:
    """A canonical table: fields as (name, Spark SQL type name), primary key and category."""

    name: str
    fields: tuple[tuple[str, str], ...]
    primary_key: tuple[str, ...]
    category: str
    label: str = ""

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, SQL_TYPES[t], True) for n, t in self.fields])


#: The seven canonical model tables.
MODEL_SPECS: dict[str, ModelSpec] = {s.name: s for s in (
    ModelSpec("account", (("account_id", "string"), ("account_name", "string"), ("website", "string"),
                          ("industry", "string"), ("employees", "int"), ("annual_revenue", "bigint")),
              ("account_id",), PROFILE, "Account"),
    ModelSpec("individual", (("individual_id", "string"), ("account_id", "string"), ("first_name", "string"),
                             ("last_name", "string"), ("title", "string"), ("email", "string"),
                             ("alternate_email", "string"), ("phone", "string"), ("department", "string")),
              ("individual_id",), PROFILE, "Individual"),
    ModelSpec("sales_order", (("order_id", "string"), ("account_id", "string"), ("order_name", "string"),
                              ("stage", "string"), ("amount", "bigint"), ("close_date", "date"),
                              ("probability", "int"), ("order_type", "string")),
              ("order_id",), ENGAGEMENT, "Sales Order"),
    ModelSpec("support_case", (("case_id", "string"), ("account_id", "string"), ("contact_id", "string"),
                               ("subject", "string"), ("priority", "string"), ("status", "string"),
                               ("origin", "string"), ("created_date", "timestamp_ntz"),
                               ("closed_date", "timestamp_ntz")),
              ("case_id",), ENGAGEMENT, "Support Case"),
    ModelSpec("web_engagement", (("user_email", "string"), ("company_domain", "string"),
                                 ("page_views_30d", "int"), ("product_pages_viewed", "int"),
                                 ("demo_page_visits", "int"), ("avg_session_minutes", "double"),
                                 ("last_visit_date", "date"), ("snapshot_date", "date")),
              ("user_email", "snapshot_date"), ENGAGEMENT, "Web Engagement"),
    ModelSpec("product_telemetry", (("user_email", "string"), ("company_domain", "string"),
                                    ("account_id_external", "string"), ("feature_adoption_score", "int"),
                                    ("api_calls_30d", "int"), ("active_users", "int"),
                                    ("last_login_date", "date"), ("data_volume_gb", "double"),
                                    ("snapshot_date", "date")),
              ("user_email", "snapshot_date"), ENGAGEMENT, "Product Telemetry"),
    ModelSpec("firmographic", (("domain", "string"), ("company_name", "string"), ("employee_count", "int"),
                               ("annual_revenue_estimate", "bigint"), ("funding_stage", "string"),
                               ("tech_stack_tags", "string"), ("enriched_at", "timestamp_ntz")),
              ("domain",), PROFILE, "Firmographic"),
)}

#: Source table and field expressions of each model (target field -> Spark SQL expression).
MAPPINGS: dict[str, tuple[str, dict[str, str]]] = {
    "account": ("crm_accounts", {"account_id": "id", "account_name": "name", "website": "website",
                                 "industry": "industry", "employees": "number_of_employees",
                                 "annual_revenue": "annual_revenue"}),
    "individual": ("crm_contacts", {"individual_id": "id", "account_id": "account_id",
                                    "first_name": "first_name", "last_name": "last_name", "title": "title",
                                    "email": "email", "alternate_email": "alternate_email", "phone": "phone",
                                    "department": "department"}),
    "sales_order": ("crm_opportunities", {"order_id": "id", "account_id": "account_id", "order_name": "name",
                                          "stage": "stage_name", "amount": "amount", "close_date": "close_date",
                                          "probability": "probability", "order_type": "type"}),
    "support_case": ("crm_cases", {"case_id": "id", "account_id": "account_id", "contact_id": "contact_id",
                                   "subject": "subject", "priority": "priority", "status": "status",
                                   "origin": "origin", "created_date": "created_date",
                                   "closed_date": "closed_date"}),
    "web_engagement": ("web_analytics", {f: f for f, _ in MODEL_SPECS["web_engagement"].fields}),
    "product_telemetry": ("product_usage", {f: f for f, _ in MODEL_SPECS["product_telemetry"].fields}),
    "firmographic": ("firmographics", {"domain": "regexp_replace(lower(trim(domain)), '^www\\\\.', '')",
                                       "company_name": "company_name", "employee_count": "employee_count",
                                       "annual_revenue_estimate": "annual_revenue_estimate",
                                       "funding_stage": "funding_stage", "tech_stack_tags": "tech_stack_tags",
                                       "enriched_at": "enriched_at"}),
}


def map_to_model(raw: DataFrame, mapping: dict[str, str], spec: ModelSpec) -> DataFrame:
    """Rename, cast and derive the fields of ``spec`` from ``raw`` (failed casts become null)."""
    types = dict(spec.fields)
    return raw.select(*[F.expr(mapping[name]).try_cast(types[name]).alias(name) for name, _ in spec.fields])


def model_rows(spec: ModelSpec, raw: DataFrame, source: str) -> DataFrame:
    """The rows of one model from its raw source, with lineage columns.

    Engagement models keep every row; Profile models keep one row per key.
    The firmographic profile keeps the latest enrichment of each domain.
    """
    mapped = map_to_model(raw, MAPPINGS[spec.name][1], spec)
    if spec.category == PROFILE:
        if spec.name == "firmographic":
            mapped = latest_per_key(mapped.where(F.col("domain").isNotNull()), F.col("domain"),
                                    [F.col("enriched_at")], "domain").select(*[f for f, _ in spec.fields])
        else:
            mapped = mapped.dropDuplicates(list(spec.primary_key))
    return mapped.withColumns({"source": F.lit(source), "source_object": F.lit(source)})


def _same_type(a: str, b: str) -> bool:
    return a.strip().lower() == b.strip().lower()


def schema_issues(spec: ModelSpec, schema: T.StructType, category: str | None = None) -> list[tuple[str, str]]:
    """(issue, detail) for missing fields, wrong types and a wrong category; extra fields pass."""
    actual = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    issues = []
    for name, typ in spec.fields:
        if name.lower() not in actual:
            issues.append(("missing_field", name))
        elif not _same_type(actual[name.lower()], typ):
            issues.append(("wrong_type", f"{name}: {actual[name.lower()]} is not {typ}"))
    if category is not None and category.lower() != spec.category.lower():
        issues.append(("wrong_category", f"{category} is not {spec.category}"))
    return issues


VALIDATION_ISSUES = ("missing_field", "wrong_type", "null_key", "duplicate_key")


def validate_model(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Issue counts of one table against its spec: fields, types, null and repeated keys.

    Schema issues are read from ``df.schema``; key issues are two aggregates
    over the rows (duplicates counted per row). Every issue kind is listed,
    with 0 when absent. Columns: model, issue, count.
    """
    spark = df.sparkSession
    issues = schema_issues(spec, df.schema)
    missing = sum(1 for i, _ in issues if i == "missing_field")
    wrong = sum(1 for i, _ in issues if i == "wrong_type")
    present = {f.name.lower(): f.name for f in df.schema.fields}
    keys = [F.col(present[k.lower()]) if k.lower() in present else F.lit(None) for k in spec.primary_key]
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | k.isNull()
    keyed = df.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)], any_null.alias("null_key"))
    nulls = keyed.agg(F.count_if("null_key").alias("n"))
    dups = (keyed.where(~F.col("null_key")).groupBy(*[f"k{i}" for i in range(len(keys))])
            .agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
            .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")))
    fixed = spark.createDataFrame([("missing_field", missing), ("wrong_type", wrong)], "issue string, count bigint")
    rows = (fixed.unionByName(nulls.select(F.lit("null_key").alias("issue"), F.col("n").cast("long").alias("count")))
            .unionByName(dups.select(F.lit("duplicate_key").alias("issue"), F.col("n").cast("long").alias("count"))))
    return rows.select(F.lit(spec.name).alias("model"), "issue", "count")


def ensure_model(spark: SparkSession, spec: ModelSpec, rows: DataFrame, namespace: str) -> str:
    """Create and load ``namespace.<model>`` unless it exists; never write over a mismatch.

    Returns ``created``, ``already_exists`` (fields and category match, extra
    fields allowed) or ``schema_mismatch``. The primary key and category are
    stored as table properties.
    """
    qualified = f"`{namespace}`.`{spec.name}`"
    if spark.catalog.tableExists(f"{namespace}.{spec.name}"):
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        existing = spark.table(qualified).schema
        issues = schema_issues(spec, existing, props.get("model.category", ""))
        return "already_exists" if not issues else "schema_mismatch"
    rows.write.mode("errorifexists").format("parquet").saveAsTable(qualified)
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('model.primary_key' = '{','.join(spec.primary_key)}', "
              f"'model.category' = '{spec.category}')")
    return "created"
