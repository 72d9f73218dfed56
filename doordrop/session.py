"""Recommended Spark settings for callers that create the session. Jobs never mutate the caller's session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Route tables compress well and are expensive to clean, so even a few megabytes justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    # The JVM won't JIT-compile methods over 8,000 bytes, which whole-stage codegen produces for wide projections.
    METHOD_LIMIT_SETTING: "8000",
}


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a cloned session that deletes a query's shuffle files as soon as the query finishes.

    Otherwise they remain until the driver runs garbage collection, and accumulate over a job's many writes.
    """
    return _clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def compiles_wide_rows[T](job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job over wide route rows to avoid whole-stage codegen methods too large to JIT-compile.

    The job runs in a cloned session with the recommended ``hugeMethodLimit``, unless the caller has set one.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
            spark = _clone_session(
                spark, {METHOD_LIMIT_SETTING: PREFERRED_SETTINGS[METHOD_LIMIT_SETTING]}
            )
        return job(spark, *args, **kwargs)

    return wrapper


def _clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    clone = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def next_power_of_two(minimum: int) -> int:
    """Return the smallest power of two >= ``minimum``. Hash partitions nest across power-of-two partition counts."""
    return 1 << max(minimum - 1, 0).bit_length()


def default_partition_count(spark: SparkSession) -> int:
    """Return a partition count large enough to use every core, rounded up with :func:`next_power_of_two`."""
    return next_power_of_two(max(spark.sparkContext.defaultParallelism, 8))


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that small Spark jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
