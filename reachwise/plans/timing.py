"""Wall-clock timing for job phases."""

import time
from collections.abc import Iterator
from contextlib import contextmanager


class Stopwatch:
    """Collects the milliseconds spent in each named phase."""

    def __init__(self) -> None:
        self.milliseconds: dict[str, int] = {}

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        """Time a block. Spark evaluates lazily, so the block must end with an action."""
        start = time.perf_counter()
        yield
        self.milliseconds[f"{name}_ms"] = round(1000 * (time.perf_counter() - start))
