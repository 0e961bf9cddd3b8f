"""Memory profiling helper for tests."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    """Return the peak memory allocated by Python and NumPy while running `func`, in MiB."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
