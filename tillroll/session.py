"""Spark session setup and parallelism helpers."""

import math
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A weekly run has more distinct stages than the default cache holds, and streams repeat them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    name: str = "tillroll", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session with config overrides. DataFrames read through the clone retain them."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def task_count(rows: DataFrame) -> int:
    """Return a partition count for ``rows`` that covers both its input splits and all cores.

    Adaptive execution never splits an explicit repartition, so the count must scale with the data.
    Clusters can scale out, so they use the full shuffle partition setting; local mode caps it.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(
        min(min_tasks, 2 * cores) if is_local(spark) else min_tasks,
        _count_source_splits(rows),
    )


def _count_source_splits(rows: DataFrame) -> int:
    """Estimate input splits from the files and checkpoints of ``rows``, without running a job."""
    partition_counts = (
        source.rdd().getNumPartitions() for source in _plan_leaves(rows, "LogicalRDD")
    )
    return max(
        [
            math.ceil(source_bytes(rows) / max_partition_bytes(rows.sparkSession)),
            *partition_counts,
        ]
    )


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of ``rows``, without running a job."""
    return sum(
        source.relation().sizeInBytes()
        for source in _plan_leaves(rows, "LogicalRelation")
    )


def _plan_leaves(rows: DataFrame, node_name: str) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == node_name
    ]


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for every step, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
