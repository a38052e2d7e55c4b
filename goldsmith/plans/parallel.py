"""Submit independent Spark actions together.

Each callable runs one or more Spark jobs; running them from a small thread
pool lets Spark schedule their stages side by side instead of one after
another. Results come back keyed like the input; the first error is raised
after every action has finished.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, TypeVar

T = TypeVar("T")


def run_all(actions: dict[str, Callable[[], T]], max_concurrent: int = 8) -> dict[str, T]:
    with ThreadPoolExecutor(max_workers=max(1, min(max_concurrent, len(actions)))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
    return {name: f.result() for name, f in futures.items()}
