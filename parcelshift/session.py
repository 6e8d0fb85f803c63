"""Recommended Spark session settings for the jobs, and session helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The order facts plan alone generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_TASK_BYTES = 16 * 2**20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` to use the one from ``spark-submit``."""
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    builder = SparkSession.builder.appName("parcelshift").config(conf=conf)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_tasks(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily reduce partition sizes, for data that is many times larger in memory than on disk.

    Shuffles start with at least ``min_partitions`` partitions, since AQE coalesces small partitions but cannot split
    those that feed an aggregation. Existing settings that already produce smaller tasks are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_settings = {
        key: str(min(parse_bytes(spark.conf.get(key)), _TASK_BYTES))
        for key in _TASK_SIZE_SETTINGS
    }
    current_partitions = spark.conf.get(_PARTITIONS_SETTING, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return session_settings(
        spark,
        {
            **size_settings,
            _PARTITIONS_SETTING: str(max(int(current_partitions), min_partitions)),
        },
    )


def run_concurrently(
    action: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool, under the caller's job group, and return the results."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
