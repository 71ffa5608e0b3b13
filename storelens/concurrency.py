"""Submit independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

MAX_JOBS = 8


def run_concurrently(
    job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``job`` for every key. A failure is raised only after all jobs have finished."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_JOBS) as pool:
        # Wrapped once per key, so that each thread gets its own copy of the job group and tags.
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
