"""Size estimation, materialization of intermediate results and concurrent Spark actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimwright.session import new_scratch_dir
from claimwright.sources import filesystem

T = TypeVar("T")

# Size estimates are based on compressed file sizes and can be low by a factor of ten or more.
SINGLE_TASK_MAX_BYTES = 256 * 1024
MIN_BYTES_PER_CORE = 32 * 1024 * 1024

# Staging directories that the innermost `temporary_stages` context deletes on exit.
_active_staging_dirs: ContextVar[list[str]] = ContextVar("open_stages")


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, pessimistic for other plans."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(frame: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def fits_single_task(frame: DataFrame) -> bool:
    """Return whether the input is so small that a single-task sort beats a distributed plan."""
    return can_broadcast(frame) and estimate_size_bytes(frame) <= SINGLE_TASK_MAX_BYTES


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_staging_dir(spark: SparkSession) -> str:
    """Return a new path in shared storage, cleaned up by any enclosing `temporary_stages`."""
    staging_dir = new_scratch_dir(spark, "stage")
    _active_staging_dirs.get([]).append(staging_dir)
    return staging_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back, truncating its lineage.

    The result survives executor loss, has a known size and supports column pruning.
    """
    spark = frame.sparkSession
    staging_dir = new_staging_dir(spark)
    frame.write.parquet(staging_dir)
    return spark.read.schema(frame.schema).parquet(staging_dir)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that `materialize` wrote inside the context.

    Yields a function that materializes a result in the outer scope, exempt from this cleanup.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    staging_dirs: list[str] = []
    token = _active_staging_dirs.set(staging_dirs)
    try:
        yield materialize_in_outer_scope
    finally:
        _active_staging_dirs.reset(token)
        for staging_dir in staging_dirs:
            filesystem.remove_dir(spark, staging_dir)


def releases_stages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its staging files on exit. It must return a persisted table."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with temporary_stages(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize_if_shuffled(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame if its plan contains a shuffle, so that it is cheap to reuse."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return (
        materialize(frame)
        if re.search("Exchange (hash|range|RoundRobin)", plan)
        else frame
    )


def with_accurate_size_stats(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table so that join planning uses its actual size.

    The optimizer assumes an aggregate is as large as its input, and would otherwise shuffle the
    other side of the join unnecessarily.
    """
    return aggregated if can_broadcast(aggregated) else materialize(aggregated)


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by `key` across all cores before expensive per-row work.

    An input that is already large enough to use all cores is not shuffled.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(frame) >= cores * MIN_BYTES_PER_CORE:
        return frame
    return frame.repartition(cores, key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_workers) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
