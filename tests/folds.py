"""Plain sequential folds that tests take their expected values from."""

import numpy as np


def reseeded_fold(values, alpha_short: float, alpha_long: float) -> tuple[np.ndarray, np.ndarray]:
    """Offline breakout EMAs over a dense series with gaps.

    A null (NaN-free missing) value sets both EMAs to 0.0.  A value seeds both
    EMAs when it is the first row or the previous short EMA is 0.0;
    otherwise each EMA is ``alpha * value + (1 - alpha) * previous``.
    ``values`` holds None for missing rows.
    """
    n = len(values)
    short = np.empty(n, dtype="float64")
    long_ = np.empty(n, dtype="float64")
    ks, kl = 1.0 - alpha_short, 1.0 - alpha_long
    ps = pl = 0.0
    for i, v in enumerate(values):
        if v is None:
            ps = pl = 0.0
        elif i == 0 or ps == 0.0:
            ps = pl = v
        else:
            ps = alpha_short * v + ks * ps
            pl = alpha_long * v + kl * pl
        short[i] = ps
        long_[i] = pl
    return short, long_
