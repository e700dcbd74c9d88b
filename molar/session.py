"""Session helpers: sensible defaults, the shared folder for checkpoints and tables written there."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (one entry per patient for new patients) lives in RocksDB on
    # executor disk instead of the JVM heap, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "molar", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the time zone pinned."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    The context's checkpoint directory is set to it when not yet set.  Only a
    local-mode session without the setting gets a fresh temporary folder of its
    own; on a cluster the setting is required, because a machine-local folder
    is not visible to the executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not base and current:
        base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="molar-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not current:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def output_root(spark: SparkSession, name: str) -> str:
    """A folder for published tables under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor rereads the table instead of recomputing it.
    """
    path = f"{shared_dir(df.sparkSession)}/molar-tables/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
