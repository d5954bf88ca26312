"""Deploying the canonical model is idempotent and never writes over a mismatched table."""

from pyspark.sql import functions as F

from accountlens.operators import model
from accountlens.plans.model import model_deploy


def outcomes(df):
    return {r.model: r.outcome for r in df.collect()}


def test_second_deploy_finds_every_table(spark, sf0001):
    first = outcomes(model_deploy(spark, sf0001, namespace="model_twice"))
    second = outcomes(model_deploy(spark, sf0001, namespace="model_twice"))
    assert set(first) == set(model.MODEL_SPECS)
    assert set(first.values()) == {"created"}
    assert set(second.values()) == {"already_exists"}


def test_mismatched_table_is_reported_and_left_alone(spark, sf0001, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS model_clash LOCATION '{tmp_path}/model_clash.db'")
    spec = model.MODEL_SPECS["account"]
    first_field = spec.fields[0][0]
    clash = spark.range(3).select(F.col("id").cast("double").alias(first_field))
    clash.write.format("parquet").saveAsTable(f"model_clash.{spec.name}")
    got = outcomes(model_deploy(spark, sf0001, namespace="model_clash"))
    assert got[spec.name] == "schema_mismatch"
    assert spark.table(f"model_clash.{spec.name}").count() == 3
    assert all(v == "created" for k, v in got.items() if k != spec.name)
