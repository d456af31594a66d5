"""Spark session setup, with the configuration that the jobs are tuned for."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings for all deployments. Memory, cores, shuffle partitions and `spark.checkpoint.dir` are set per cluster.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job exceeds the default codegen cache of 100 classes, and micro-batches can reuse generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# In local mode, small shuffles should still use every core, and file listing does not need a Spark job.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m",
}

# Use RocksDB because streaming queries keep state for every ID they have seen, which outgrows the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target on-disk input size for a task that sorts or groups all of its rows. The in-memory size is about 20x larger.
TASK_INPUT_BYTES = 8 * 1024 * 1024


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, in local mode if `local_cores` is set."""
    builder = SparkSession.builder.appName("starledger").config(map=SETTINGS)
    if local_cores:
        local_settings = {
            **LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": str(local_cores),
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    else:
        builder = builder.config(map=CLUSTER_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate the number of tasks needed to keep the input per task bounded as the DataFrames grow.

    Uses the size statistics of their sources, falling back to the session's shuffle partitions if the size is unknown.
    """
    spark = dfs[0].sparkSession
    plan_leaves = [
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    ]
    size = sum(
        int(str(leaves.apply(i).stats().sizeInBytes()))
        for leaves in plan_leaves
        for i in range(leaves.size())
    )
    if size >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return shuffle_partitions(spark)
    min_tasks = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(min_tasks, math.ceil(size / TASK_INPUT_BYTES))


def ship_with_tasks(function: Callable) -> Callable:
    """Register a function's module to be pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
