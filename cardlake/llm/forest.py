"""Join numbered items into groups with whole arrays of links at a time."""

from __future__ import annotations

import numpy as np


def roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The smallest item that each item's group is known to hold."""
    while True:
        up = parent[at]
        if np.array_equal(up, at):
            return at
        at = up


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of every left item and its right item; ``parent`` starts as ``arange``."""
    while len(left):
        left, right = roots(parent, left), roots(parent, right)
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
