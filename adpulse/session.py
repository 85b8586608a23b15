"""Spark session settings and the shared work folder.

The analyses never create sessions themselves; applications and tests call
:func:`build_session`.  Jobs that persist intermediate tables (incremental
merges, streaming results) write under the folder named by the session's
``spark.checkpoint.dir`` - on a cluster this must be a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces or splits shuffle partitions at runtime, which keeps the hot player
# of the ad log from becoming one giant task.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per task: scan splits and (after adaptive coalescing) shuffle
# partitions of about this size fit comfortably in an executor core's memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings that size scans and shuffles for ``input_bytes`` of input on ``cores`` cores.

    The initial shuffle partition count gives ``partition_bytes`` per partition
    if a shuffle moves the whole input, and at least two waves of the cluster;
    adaptive execution then coalesces small partitions and splits skewed ones
    at runtime.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def build_session(
    master: str | None = None,
    app_name: str = "adpulse",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    On a cluster, pass ``conf=scale_conf(input_bytes, cores)`` (plus any site
    settings) so that partition counts follow the size of the input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Root folder for persisted intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session may fall back to a fresh temporary folder, which is then
    registered as its checkpoint folder; a cluster session must name a shared one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on a shared file system"
        )
    root = tempfile.mkdtemp(prefix="adpulse-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/adpulse/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    This fixes the rows and cuts the lineage: a lost executor costs later stages
    a read, not a recomputation.  The files live as long as the work folder.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
