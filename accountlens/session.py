"""Session helpers: building a session and finding shared folders to write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Target size of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
#: Spark's bundled state store that keeps streaming state off the heap and checkpoints it incrementally.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for a job reading ``input_bytes`` on ``cores`` cores.

    One partition per advisory size of input (so a partition fits in an
    executor's memory even before adaptive execution coalesces it), and at least
    two waves of tasks.
    """
    by_size = -(-int(input_bytes) // ADVISORY_PARTITION_BYTES)
    return max(2 * cores, by_size)


def build_session(master: str | None = None, app_name: str = "accountlens",
                  shuffle_partitions: int | None = None, input_bytes: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off.

    Shuffles start from ``shuffle_partitions`` partitions, or from
    :func:`shuffle_partitions_for` ``input_bytes`` when only that is given,
    and adaptive execution coalesces them to about 256 MiB each and splits
    skewed join partitions. Streaming state goes to the RocksDB state store.
    Settings already made on the cluster win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    conf = spark.sparkContext.getConf()
    if not conf.contains("spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(ADVISORY_PARTITION_BYTES))
        # Coalesce towards the advisory size rather than towards the default parallelism.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    if not conf.contains("spark.sql.streaming.stateStore.providerClass"):
        # Streaming state (seen event ids, open windows) kept in RocksDB rather than on the JVM heap.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if input_bytes and not shuffle_partitions and not conf.contains("spark.sql.shuffle.partitions"):
        n = shuffle_partitions_for(input_bytes, spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` is used as is. Only a local
    session without one gets a fresh private folder; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="accountlens-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


#: Working folders that this process has made.
_made: set[str] = set()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one run of ``job``, under the shared folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/accountlens/{job}/{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new working folder and read from there, for results that are used several times."""
    folder = f"{work_dir(df.sparkSession, job)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder inside one that this process got from :func:`work_dir`; any other is refused."""
    if ".." in folder or not any(folder.startswith(f"{made}/") for made in _made):
        raise ValueError(f"{folder} is not a working folder of this run")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
