"""Helper for measuring the peak memory allocated by a call."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
