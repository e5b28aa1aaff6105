"""Euclidean distances in integer micro-units, so that sums and ties do not depend on summation order."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1e6


def distance_micro(a: str, b: str) -> Column:
    """Return the distance in micro-units between two struct columns with fields `x` and `y`."""
    dx, dy = (F.col(a)[axis].cast("double") - F.col(b)[axis] for axis in "xy")
    return F.floor(F.sqrt(dx * dx + dy * dy) * MICRO + 0.5)


def array_distance_micro(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `distance_micro` element-wise for arrays of complex points `x + yj`."""
    delta = a - b
    return (np.sqrt(delta.real**2 + delta.imag**2) * MICRO + 0.5).astype(np.int64)
