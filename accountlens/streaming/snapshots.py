"""A partitioned table that streams update exactly once, one micro-batch at a time.

``foreachBatch`` may run a batch id again after a failure. Each batch writes
the partitions that it touches to a folder of its own and only then adds them
to the manifest; a batch id already in the manifest is skipped, so a replayed
batch changes nothing, and readers only ever see complete batches. The work per
batch grows with the partitions it touches, not with the whole table.
Delta's ``MERGE`` is not needed and plain Parquet is enough.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Partitions of a table that is split by the hash of its key.
BUCKETS = 32

MANIFEST = "version long, value string, folder string"


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a key, for tables without a natural partition column."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def replacing(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Fresh rows take the place of the stored rows with the same ``keys``."""
    return lambda stored, fresh: stored.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh)


class SnapshotTable:
    """Rows under ``root``, partitioned by ``column``; a ``manifest`` names the live folder of each partition.

    ``value`` computes the column where the rows don't hold it; it is then left
    out of what :meth:`read` returns. A row must stay in its partition when it
    is updated.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, value: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column
        self.value = value

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def has_version(self, version: int) -> bool:
        m = self._manifest()
        return m is not None and m.where(F.col("version") == version).limit(1).count() > 0

    def partitions(self, version: int) -> list[str]:
        """The partitions that ``version`` has written, a handful of values."""
        m = self._manifest()
        return [] if m is None else [r[0] for r in m.where(F.col("version") == version).select("value").collect()]

    def read(self, values: list[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The current rows (of the partitions in ``values`` only, when given), or None if there are none.

        ``before`` reads the rows as they were before that version.
        """
        m = self._manifest()
        if m is None:
            return None
        if values is not None:
            m = m.where(F.col("value").isin(values))
        if before is not None:
            m = m.where(F.col("version") < before)
        # One row per partition: a short list of folder names, not table rows.
        live = m.groupBy("value").agg(F.max_by("folder", "version").alias("folder")).collect()
        if not live:
            return None
        base = f"{self.root}/data"
        df = self.spark.read.option("basePath", base).parquet(*[f"{base}/{r['folder']}" for r in live]).drop("version")
        return df if self.value is None else df.drop(self.column)

    def commit(self, rows: DataFrame, version: int, combine=None) -> None:
        """Write the partitions of ``rows``, combined with what they hold so far, as ``version``, unless it exists."""
        if self.has_version(version):
            return
        # Used for the list of partitions and for the rows; a stream's batch would run twice otherwise.
        rows = rows.persist()
        try:
            column = F.col(self.column) if self.value is None else self.value
            # Days of one batch or buckets: a handful of values.
            touched = [r[0] for r in rows.select(column.cast("string")).distinct().collect()]
            if not touched:
                return
            stored = self.read(touched) if combine else None
            merged = (rows if stored is None else combine(stored, rows)).withColumn(self.column, column)
            part = f"version={version}-{uuid.uuid4().hex}"
            # Rebalancing on the partition column gives about one file per partition;
            # adaptive execution still splits one that holds too many rows.
            merged.hint("rebalance", self.column).write.partitionBy(self.column).parquet(f"{self.root}/data/{part}")
            entries = self.spark.createDataFrame(
                [(version, v, f"{part}/{self.column}={v}") for v in touched], MANIFEST)
            entries.coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        finally:
            rows.unpersist()

    def batches(self, combine: Callable[[DataFrame, DataFrame], DataFrame],
                fresh: Callable[[DataFrame], DataFrame] = lambda batch: batch):
        """A ``foreachBatch`` function: ``fresh`` makes table rows of a batch, ``combine`` merges them into the stored ones.

        Batches are committed in increasing id order by the stream, so the
        stored rows are always the state before this batch.
        """
        def run(batch: DataFrame, batch_id: int) -> None:
            if not self.has_version(batch_id):
                self.commit(fresh(batch), batch_id, combine)
        return run
