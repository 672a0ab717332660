"""Concurrent execution of independent job steps."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from hemline.scaling.scratch import get_checkpoint_dir

_MAX_CONCURRENT_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps in a thread pool and return their results in input order.

    A sequence of small Spark jobs leaves most cores idle, so running several at once improves utilization. The
    steps inherit the caller's job group, so cancelling it stops them all.
    """
    # Initialize the checkpoint directory up front, so that the threads cannot race to set it.
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
