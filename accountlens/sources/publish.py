"""Publishing a table for downstream readers, replacing the previous publication atomically.

Each publication writes a new version folder under ``root/data`` and only
then appends one row naming it to ``root/manifest``. Readers take the
latest version in the manifest, so they see either the previous complete
publication or the new complete one, never a half-written folder, and a
rerun never doubles rows. Old versions are left in place for readers still
holding them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version under ``root`` and make it the current one; returns the version."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/data/version={version}")
    spark = df.sparkSession
    entry = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                  "version string, published_at timestamp_ntz")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    return version


def current_version(spark: SparkSession, root: str) -> str:
    """The latest published version under ``root``."""
    return (spark.read.parquet(f"{root}/manifest").orderBy(F.col("version").desc()).limit(1)
            .collect()[0]["version"])


def read_published(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of the current publication, partition columns included.

    One without rows and partitions has no files that tell its columns, so it takes ``schema``.
    """
    version = current_version(spark, root)
    reader = spark.read.option("basePath", f"{root}/data/version={version}")
    return (reader.schema(schema) if schema else reader).parquet(f"{root}/data/version={version}")
