"""Canonical model jobs: deploy the seven model tables, map sources into them, validate sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators import model
from accountlens.session import work_dir
from accountlens.sources import files
from accountlens.sources.tables import SCHEMAS, SourceTables, table_path

#: Source tables checked by :func:`validate_model`, with the model name and key they must satisfy.
SOURCE_SPECS = (
    ("account", "crm_accounts", ("id",)),
    ("individual", "crm_contacts", ("id",)),
    ("sales_order", "crm_opportunities", ("id",)),
    ("support_case", "crm_cases", ("id",)),
    ("web_engagement", "web_analytics", ("user_email", "snapshot_date")),
    ("product_telemetry", "product_usage", ("user_email", "snapshot_date")),
    ("firmographic", "firmographics", ("domain",)),
)


def _model_frames(t: SourceTables) -> dict[str, DataFrame]:
    return {name: model.model_rows(spec, t.get(model.MAPPINGS[name][0]), model.MAPPINGS[name][0])
            for name, spec in model.MODEL_SPECS.items()}


def model_deploy(spark: SparkSession, source_dir: str, namespace: str = "model",
                 out_dir: str | None = None) -> DataFrame:
    """Create the seven model tables idempotently; report created, already_exists or schema_mismatch."""
    out_dir = out_dir or work_dir(spark, "model_deploy")
    files.create_namespace(spark, namespace, f"{out_dir}/{namespace}.db")
    frames = _model_frames(SourceTables(spark, source_dir))
    outcomes = [(name, model.ensure_model(spark, model.MODEL_SPECS[name], frames[name], namespace))
                for name in model.MODEL_SPECS]
    return spark.createDataFrame(outcomes, "model string, outcome string")


def model_mapping(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map the raw sources to the seven model tables, write them and report rows per model."""
    out_dir = out_dir or work_dir(spark, "model_mapping")
    parts = []
    for name, df in _model_frames(SourceTables(spark, source_dir)).items():
        df.write.parquet(f"{out_dir}/{name}")
        written = spark.read.parquet(f"{out_dir}/{name}")
        parts.append(written.agg(F.count(F.lit(1)).cast("long").alias("rows"))
                     .select(F.lit(name).alias("model"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_spec(model_name: str, table: str, key: tuple[str, ...]) -> model.ModelSpec:
    """The spec a source table must meet: its declared fields and its key."""
    fields = tuple((f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields)
    return model.ModelSpec(model_name, fields, key, model.MODEL_SPECS[model_name].category)


def validate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source table checked against its spec: missing fields, wrong types, null and repeated keys.

    Tables are read with the schema stored in their files, not the declared one,
    so a type drift in a source shows up as ``wrong_type``.
    """
    parts = [model.validate_model(spark.read.parquet(table_path(source_dir, table)),
                                  source_spec(name, table, key))
             for name, table, key in SOURCE_SPECS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
