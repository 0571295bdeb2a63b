"""The exponential-moving-average recurrence and its constants.

``s_new = s_old * (1 - a) + x * a`` in IEEE double precision, evaluated in
exactly that order so that results are bit-for-bit reproducible.  No SQL
window frame can express a recurrence, so the fold runs in Python over data
that Spark has already grouped and sorted.
"""

from __future__ import annotations

# Smoothing factors of the live signal job: spans 38 and 100, a = 2 / (span + 1).
LIVE_ALPHA_SHORT = 2.0 / 39.0
LIVE_ALPHA_LONG = 2.0 / 101.0
# Smoothing factors of the offline breakout analysis and per-tick EMA, as truncated decimals.
OFFLINE_ALPHA_SHORT = 0.051282051
OFFLINE_ALPHA_LONG = 0.01980198
