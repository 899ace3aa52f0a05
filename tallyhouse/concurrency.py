"""Concurrency and repartitioning helpers for maximizing cluster utilization."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, waiting for every job to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is tuned to the data, with a minimum of one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise coalesce into a few tasks."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)
