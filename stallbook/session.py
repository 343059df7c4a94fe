"""SparkSession configuration and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

STREAM_SETTINGS = {
    # The streams never drop late data, so their state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    **STREAM_SETTINGS,
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so byte size understates the work in a skewed partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join over sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# These can only be set at session startup and do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark records only the average shuffle block size, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # A refresh generates more classes than the default codegen cache holds, and a stream needs them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply `DEFAULT_SETTINGS` without overriding values set by the cluster or the caller."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any unset `STREAM_SETTINGS` while a stream starts, then unset them. The stream keeps its own copy."""
    missing = [name for name in STREAM_SETTINGS if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, STREAM_SETTINGS[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override `STARTUP_SETTINGS`; `master` overrides the `spark-submit` master."""
    builder = SparkSession.builder.appName("stallbook").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_default_settings(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent steps concurrently, so that small writes don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group, tags and context variables.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
