"""Independent Spark jobs side by side.

Many steps of a run are short stages that leave most cores idle; jobs that are started from
several threads share the cores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T, R = TypeVar("T"), TypeVar("R")
AT_ONCE = 4


def side_by_side(spark: SparkSession, work: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """``work`` of each item, in order, with up to ``AT_ONCE`` of them running together. If one
    fails, its error is raised once no other is running, and those not yet started are left out."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        try:
            return [s.result() for s in started]
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise
