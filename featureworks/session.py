"""Session helpers: a local session for command-line runs, and a shared work folder.

Jobs that write tables (ingest jobs, streaming sinks and their checkpoints,
saved tree models) put them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is a shared file system
that every executor can reach.  A job never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Streaming de-duplication remembers every key it has seen, so its state
# grows with the stream; RocksDB keeps it on local disk (and in the
# checkpoint) instead of on the executor heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(where) and system.getFileStatus(where).isDirectory()


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the version folders in ``path`` whose write was finished, in ascending order."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    done = system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(where, "*/_SUCCESS")) or []
    names = [status.getPath().getParent().getName() for status in done]
    return sorted(int(name) for name in names if name.isdecimal())


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/featureworks/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder with the SparkContext so ``DataFrame.checkpoint()`` uses it."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/featureworks/rdd")
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For an intermediate that several branches of a plan read: they then scan
    the checkpoint instead of each recomputing (and re-shuffling) the input.
    A reliable checkpoint also survives the loss of the executors that made it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def local_session(app_name: str = "featureworks", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on, for command-line runs and tests.

    On a cluster, use the session the launcher provides instead; the settings
    below are the ones this library relies on there too (AQE with skew-join
    splitting and partition coalescing, UTC timestamps, RocksDB state for
    the streaming jobs, and removal of checkpoint files once the checkpointed
    DataFrame is no longer referenced).
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
