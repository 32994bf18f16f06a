"""Spark session configuration and concurrent execution of independent actions."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect only performance and file layout, not results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join for partitions up to this size to avoid sorting either side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state holds one row per product or order, far more than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active `default_settings` contexts per (session, setting).
_defaults_ref_counts = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("shoptally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Contexts may overlap across threads. A setting is unset when the last context using it exits.
    """
    jvm_session = spark._jsparkSession
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if _defaults_ref_counts[jvm_session, key]
            or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _defaults_ref_counts[jvm_session, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _defaults_ref_counts[jvm_session, key] -= 1
                if not _defaults_ref_counts[jvm_session, key]:
                    del _defaults_ref_counts[jvm_session, key]
                    spark.conf.unset(key)


def run_concurrently(actions: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions concurrently and return their results by name.

    Exceptions are raised only after all actions have finished, so none is left running.
    """
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
