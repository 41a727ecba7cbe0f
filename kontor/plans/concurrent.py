"""Running independent Spark jobs at the same time.

Writing several tables, or checking several tables, are independent jobs.
Submitting them from separate driver threads lets the scheduler run their
tasks side by side instead of leaving executors idle between small jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_PARALLEL_JOBS = 8


def run_all(tasks: Iterable[Callable[[], T]], max_parallel: int = MAX_PARALLEL_JOBS) -> list[T]:
    """Run the callables concurrently and return their results in order; the first error is raised."""
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
