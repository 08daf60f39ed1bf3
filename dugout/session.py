"""Spark session setup, with helpers for concurrent actions and caching."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile methods above this size, which wide contract checks exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state retains every ID seen, so it would soon outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Speculative execution of a fetch task would send duplicate requests.
    "spark.speculation": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "dugout", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project's tuned settings and any overrides."""
    settings = SETTINGS | (overrides or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``action`` for each name in a thread pool so that the Spark jobs share the cluster.

    Waits for all calls to finish, then raises the first failure, if any, in ``names`` order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for reuse across actions within a ``with`` block.

    Lineage is preserved, so losing an executor only requires recomputing its blocks.
    DataFrames that the caller had already persisted are not unpersisted on exit.
    """
    newly_persisted = [df.persist() for df in frames if not df.is_cached]
    try:
        yield
    finally:
        for df in reversed(newly_persisted):
            df.unpersist()
