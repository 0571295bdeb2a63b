"""Float columns that keep NaN as a value across the pandas/Arrow boundary.

Spark converts pandas results to Arrow with ``isnull()`` as the null mask,
which turns every NaN into SQL NULL.  NaN is a meaningful value for prices
and EMAs, so kernels return Arrow-backed columns; those are converted as
they are, with NaN kept and only real missing values null.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def float_column(values, missing=None) -> pd.Series:
    """DOUBLE values with NaN kept; ``missing`` (bool mask) marks NULLs."""
    arr = np.asarray(values, dtype="float64")
    mask = None if missing is None else np.asarray(missing, dtype=bool)
    return pd.Series(pd.arrays.ArrowExtensionArray(pa.array(arr, type=pa.float64(), mask=mask)))
