"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings every job relies on: adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions, broadcasting only
# sides it has measured), UTC so dates never shift, dynamic partition
# overwrite so a load replaces only its own partitions, RocksDB for
# streaming state that outgrows memory, and no web UI.  Shuffle partitions
# start high and adaptive execution coalesces them to the data.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

WAREHOUSE_CONF = "dimfold.warehouse.dir"


def build_session(app_name: str = "dimfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _shared_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, the folder that all executors share."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                         "executors share; intermediate results are kept there")
    return path.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder, made known to ``DataFrame.checkpoint``.

    Jobs cut long lineages there, so an executor lost late in a chain of
    steps costs one step, not the whole chain.
    """
    path = _shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which jobs write their tables: ``dimfold.warehouse.dir``, or
    a folder of its own inside the shared one.  Set the former where the
    shared folder is cleared between runs."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    return path.rstrip("/") if path else _shared_dir(spark) + "/dimfold-warehouse"
