"""Spark session configuration and the size estimates that jobs use to adapt to their input."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Jobs run unattended, so disable the Spark UI and per-column Python call-site capture. Streaming queries
# run the same plans in every micro-batch, and a larger codegen cache avoids recompiling them.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Performance tuning for large runs; results are unaffected. Cluster settings take precedence.
JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
RECOMMENDED_SETTINGS = JOIN_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For each currently overridden setting: the session's original value, followed by the active overrides.
_setting_overrides: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "tenderlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying the recommended defaults to anything left unset."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for name, value in get_unset_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, then restore the previous values.

    Blocks in different threads may overlap in any order: the last to exit restores the value from
    before the first was entered.
    """
    with _settings_lock:
        overrides = _setting_overrides.setdefault(spark, {})
        for name, value in settings.items():
            overrides.setdefault(name, [spark.conf.get(name, None)]).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name, value in settings.items():
                values = overrides[name]
                del values[len(values) - 1 - values[::-1].index(value)]
                if values[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, values[-1])
                if len(values) == 1:
                    del overrides[name]


def many_folders_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for listing or writing many small folders, where per-folder overhead dominates.

    By default, Spark lists with one task per folder and coalesces a small write into a single task.
    """
    return sql_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``64m``, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(name)
    )


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run ``work`` in a background thread during a ``with`` block, so their Spark jobs share the executors.

    The thread inherits the caller's job group. Exiting waits for both to finish and raises if either fails.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield
        future.result()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes, without reading any data."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a size-based partition count for a shuffle that adaptive execution must not resize.

    The count is capped at ``spark.sql.shuffle.partitions``, but is never below the default parallelism.
    """
    spark = df.sparkSession
    num_tasks = min(
        estimate_size_bytes(df) // bytes_per_task,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)
