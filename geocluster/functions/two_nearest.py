"""The nearest centre of each point, and how far the second nearest is, vectorised over Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from geocluster.functions.nearest import CENTRE_BLOCK, KERNELS

# Travels with each task by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def two_nearest(kernel: str, centres: Sequence[tuple[int, tuple[float, ...]]]):
    """A pandas UDF ``(*coords) -> struct(near, upper, lower)`` for a fixed set of centres.

    ``near`` is the nearest centre's id, ``upper`` the distance to it and
    ``lower`` that to the next one, infinite where there is none. A point
    with a missing coordinate has an infinite ``upper``.
    """
    ordered = sorted(centres)
    ids, coords = np.array([c[0] for c in ordered], np.int32), np.array([c[1] for c in ordered], np.float64)
    distances = KERNELS[kernel]

    @F.pandas_udf("near int, upper double, lower double")
    def find(*point: pd.Series) -> pd.DataFrame:
        values = [p.to_numpy(dtype=np.float64) for p in point]
        index, low = np.zeros(len(values[0]), np.int64), np.full((len(values[0]), 2), np.inf)
        for start in range(0, len(coords), CENTRE_BLOCK):
            block = distances(*values, coords[start : start + CENTRE_BLOCK])
            index = np.where(block.min(axis=1) < low[:, 0], block.argmin(axis=1) + start, index)
            low = np.partition(np.concatenate([low, block], axis=1), 1, axis=1)[:, :2]
        return pd.DataFrame({"near": ids[index], "upper": low[:, 0], "lower": low[:, 1]})

    return find
