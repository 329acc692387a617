"""Run independent Spark actions at the same time from one session.

Spark schedules jobs submitted from several threads side by side, so writes of tables
that do not depend on each other overlap instead of waiting for one another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(steps: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run each step in its own thread; return results by name, re-raising the first error."""
    if len(steps) <= 1:
        return {name: fn() for name, fn in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}
