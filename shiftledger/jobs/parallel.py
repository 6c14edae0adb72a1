"""Run a job's independent steps concurrently, so small tables do not wait for a large one."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(
    spark: SparkSession, func: Callable, arg_tuples: Collection[tuple]
) -> list:
    """Return the result of ``func`` for each argument tuple. All calls finish before any raises."""
    with ThreadPoolExecutor(len(arg_tuples)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in arg_tuples
        ]
    return [future.result() for future in futures]
