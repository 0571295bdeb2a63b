"""Keyed state of the live signal job: a clock per log shard, then open windows and EMAs per symbol.

NaN passes between Spark and stateful processors as null.  No price or EMA is ever missing here, so null means NaN.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor

from tickwise.functions.ema_kernel import LIVE_ALPHA_LONG, LIVE_ALPHA_SHORT

BEST_SCHEMA = ("symbol string, window_start_ms long, trade_time_ms long, log_shard int, log_offset long, "
               "price double, last_record_ms long, record_ts timestamp")
CLOSE_SCHEMA = ("symbol string, window_start_ms long, window_end_ms long, close_price double, ema_short double, "
                "prev_short double, ema_long double, prev_long double, last_record_ms long")
SYMBOL_STATE = ("ema_short double, ema_long double, closed_ms long, open array<struct<window_start_ms: long, "
                "trade_time_ms: long, log_shard: int, log_offset: long, price: double, last_record_ms: long>>")


def number(value: float | None) -> float:
    return float("nan") if value is None else value


class ShardClock(StatefulProcessor):
    """Drops late ticks by their shard's stream time and keeps the best tick of each symbol and window.

    A tick is late when its window's end plus grace is at or before the greatest record time its shard has shown up
    to the tick's offset.  State: that greatest time.  One shard's ticks of one micro-batch are held together to put
    them in offset order; the source's limit on files or offsets per trigger bounds them.
    """

    def __init__(self, size_ms: int, grace_ms: int):
        self.size_ms, self.grace_ms = size_ms, grace_ms

    def init(self, handle):
        self.clock = handle.getValueState("stream_time", "ms long")

    def handleInputRows(self, key, rows, timerValues):
        ticks = pd.concat(list(rows)).sort_values("log_offset", kind="stable")
        known = self.clock.get()
        times = ticks["record_ms"].to_numpy()
        stream = np.maximum.accumulate(times if known is None else np.maximum(times, known[0]))
        self.clock.update((int(stream[-1]),))
        ticks["window_start_ms"] = times - times % self.size_ms
        ticks = ticks[ticks["window_start_ms"].to_numpy() + self.size_ms + self.grace_ms > stream]
        window = ["symbol", "window_start_ms"]
        last = ticks.groupby(window)[["record_ms", "record_ts"]].transform("max")
        ticks = ticks.assign(last_record_ms=last["record_ms"], record_ts=last["record_ts"])
        best = ticks.sort_values(["trade_time_ms", "log_offset"], ascending=[False, True]).drop_duplicates(window)
        yield best[["symbol", "window_start_ms", "trade_time_ms", "log_shard", "log_offset", "price", "last_record_ms",
                    "record_ts"]]

    def close(self):
        pass


class SymbolSignals(StatefulProcessor):
    """Closes a symbol's windows in order of time, each once, and folds its EMAs over the closes.

    A window is due when the watermark, which trails the slowest shard by a window and the grace, reaches its start.
    Only the first open window needs a timer: it closes all that are due together, so that the state is written once
    for them.  State: both EMAs, the last closed window and the best tick of each open one.
    """

    def __init__(self, size_ms: int):
        self.size_ms = size_ms

    def init(self, handle):
        self.handle = handle
        self.state = handle.getValueState("signals", SYMBOL_STATE)

    def handleInitialState(self, key, initialState, timerValues):
        self.state.update((number(initialState.ema_short), number(initialState.ema_long), None, []))

    def handleInputRows(self, key, rows, timerValues):
        short, long, closed, kept = self.state.get() or (0.0, 0.0, None, [])
        windows = {w[0]: tuple(w) for w in kept}
        first = min(windows, default=None)
        for r in rows:
            start = r.window_start_ms
            if closed is not None and start <= closed:
                continue
            new = (start, r.trade_time_ms, r.log_shard, r.log_offset, number(r.price), r.last_record_ms)
            old = windows.get(start)
            if old is None:
                windows[start] = new
            else:
                best = min(old, new, key=lambda w: (-w[1], w[2], w[3]))
                windows[start] = (*best[:5], max(old[5], new[5]))
        if windows and min(windows) != first:
            self.handle.registerTimer(min(windows))
        self.state.update((short, long, closed, list(windows.values())))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        short, long, closed, kept = self.state.get()
        windows, now = sorted((tuple(w) for w in kept), key=lambda w: w[0]), timerValues.getCurrentWatermarkInMs()
        due = [w for w in windows if w[0] <= now]
        if not due:
            return
        for start, _, _, _, price, last in due:
            before = short, long
            short = short * (1.0 - LIVE_ALPHA_SHORT) + price * LIVE_ALPHA_SHORT
            long = long * (1.0 - LIVE_ALPHA_LONG) + price * LIVE_ALPHA_LONG
            closed = start
            yield Row(symbol=key[0], window_start_ms=start, window_end_ms=start + self.size_ms, close_price=price,
                      ema_short=short, prev_short=before[0], ema_long=long, prev_long=before[1], last_record_ms=last)
        if len(windows) > len(due):
            self.handle.registerTimer(windows[len(due)][0])
        self.state.update((short, long, closed, windows[len(due):]))

    def close(self):
        pass
