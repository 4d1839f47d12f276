"""Session settings and shared working folders.

Jobs that write (lake partitions, profile tables, exports, stream
checkpoints) need a folder every executor can reach.  The cluster names one
in ``spark.checkpoint.dir``; ``work_folder`` places each run in a fresh
sub-folder of it.  Only a local-mode session without that setting gets a
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution re-plans joins and shuffle
# sizes at run time, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Extra settings for the long-running streams: window and late-count state
# lives in RocksDB on local disk instead of the JVM heap, and each batch
# checkpoints only the changes.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app: str = "meterflow", master: str | None = None, streaming: bool = False,
                  **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them.

    ``streaming`` adds the state-store settings for the monitoring streams.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {}), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local-mode session without one gets a fresh temporary
    folder; on a cluster the setting is required, because a machine-local
    folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="meterflow-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def keep_dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` kept on the executors, dealt by ``keys``, for a stream that joins them to every micro-batch.

    A join on exactly these keys, with the hint ``shuffle_hash``, moves only the micro-batch.
    Call ``unpersist`` on the result when the stream has ended.
    """
    kept = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).persist()
    # Until the rows are there, Spark does not rely on how they are dealt.
    kept.count()
    return kept


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/meterflow/{name}-{uuid.uuid4().hex}"
