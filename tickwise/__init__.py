"""tickwise: market-tick analytics on Spark DataFrames and Structured Streaming.

The package turns raw quote files and the message logs of a tick-to-signal
system into typed tables, window closes, exponential moving averages, BUY/SELL
advisories, latency reports and dashboard feeds.  Every job is a plain
``DataFrame -> DataFrame`` function; the jobs in :mod:`tickwise.plans` read the
landed tables from a folder and compose them.
"""

__all__ = ["session"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value so Python workers need not install it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_with_tasks()
