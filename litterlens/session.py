"""Session helpers: building a session and finding the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Photos are decoded inside Arrow batches; keep a batch to a few images so a
    # batch of 12-megapixel photos still fits in a Python worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    # Streaming state (submission ids seen, counts per day) lives on disk in
    # RocksDB rather than on the executor heap, so it can grow with the data.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "litterlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Jobs that write snapshots put them below
    this folder unless given an explicit location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` only when the session names no checkpoint folder (tests)."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    spark.sparkContext.setCheckpointDir(current)
    return current


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, never used folder below the shared root for one run's output."""
    return f"{shared_root(spark)}/litterlens/{kind}/{uuid.uuid4().hex}"


def checkpointed(df):
    """``df`` materialised with a reliable checkpoint in the shared folder, so
    later stages and retries after a lost executor read the same rows instead
    of recomputing them."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
