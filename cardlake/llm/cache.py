"""A dictionary that makes missing values and never grows beyond a bounded size."""

from __future__ import annotations

from collections.abc import Callable


class BoundedCache(dict):
    """``cache[key]`` calls ``make(key)`` once; when full, it starts anew. Values of long keys are not kept."""

    LONGEST = 64

    def __init__(self, make: Callable, most: int = 200_000):
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.LONGEST:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value
