"""Helpers to create a Spark session and apply temporary settings to an existing one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stream generates about 50 classes; with the default of 100, every batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
_MIN_CLUSTER_STATE_PARTITIONS = 200


def get_stream_defaults(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; `master` falls back to spark-submit's."""
    builder = SparkSession.builder.appName("tapeline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def stream_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return default settings for a streaming query that checkpoints under `checkpoint_path`."""
    # Merge a high-volume symbol's ticks into session windows before the shuffle rather than after.
    streaming_settings = {"sessionWindow.merge.sessions.in.local.partition": "true"}
    # Use one state partition per core: they are never coalesced and each commits a file per batch.
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_single_machine(spark):
        # A cluster may still be scaling up, and its state does not fit in executor heap memory.
        num_partitions = max(num_partitions, _MIN_CLUSTER_STATE_PARTITIONS)
        provider_class = f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider"
        streaming_settings["stateStore.providerClass"] = provider_class
        streaming_settings["stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    if checkpoint_path.startswith("file:"):
        # On a mounted file system, the default checkpoint file manager spawns a process per rename.
        manager_class = (
            f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        streaming_settings["checkpointFileManagerClass"] = manager_class
    settings = {
        f"spark.sql.streaming.{key}": value for key, value in streaming_settings.items()
    }
    return {"spark.sql.shuffle.partitions": str(num_partitions), **settings}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
