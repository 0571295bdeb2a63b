"""Many EMAs of one history in a single pass: several spans, over one or several versions of the closes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickwise.operators.signals import advisory


def _fold_grid(versions: int, spans: Sequence[int]):
    alphas = np.array([2.0 / (span + 1) for span in spans])
    keep, width = 1.0 - alphas, versions * len(spans)

    def arrays(values):
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype="int32") * width, values.ravel())

    def fold(batches):
        symbol, state = None, np.zeros((versions, len(spans)))
        for batch in batches:
            prices = batch.column("prices").flatten()
            missing = prices.is_null().to_numpy(zero_copy_only=False).reshape(-1, versions, 1)
            prices = prices.to_numpy(zero_copy_only=False).reshape(-1, versions, 1)
            emas, previous = (np.empty((batch.num_rows, *state.shape)) for _ in range(2))
            for k, own in enumerate(batch.column("symbol").to_pylist()):
                if own != symbol:
                    symbol, state = own, np.zeros_like(state)
                previous[k] = state
                state = np.where(missing[k], state, state * keep + prices[k] * alphas)
                emas[k] = state
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, arrays(emas), arrays(previous)], [*batch.schema.names, "emas", "previous"])
    return fold


def with_ema_grid(windows: DataFrame, versions: int, spans: Sequence[int]) -> DataFrame:
    """Add ``emas`` and ``previous``: the EMAs after and before each window, from 0.0 on.

    ``windows`` has symbol, window_start_ms and ``prices``, an array of as many closes as there are ``versions``.
    The new arrays hold one EMA per span for the first close, then for the second, and so on.  A null close leaves
    its EMAs as they are.  A symbol has one row per window, so its run is bounded by the time covered.
    """
    schema = windows.schema
    for name in ("emas", "previous"):
        schema = schema.add(name, ArrayType(DoubleType()))
    return windows.repartition("symbol").sortWithinPartitions("symbol", "window_start_ms").mapInArrow(
        _fold_grid(versions, spans), schema)


def grid_advisory(short: int, long: int) -> Column:
    """The advisory that the EMAs at two places of the grid give."""
    return advisory(F.get("previous", short), F.get("previous", long), F.get("emas", short), F.get("emas", long))
