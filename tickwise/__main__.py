"""Command line: run one job over a landing folder and save its rows as Parquet.

    python -m tickwise <job> <landing folder> <output folder> [key=value ...]

``<job>`` is a function name from a module of ``tickwise.plans`` (for
example ``trade_signal_job`` or ``latency_report_job``); extra ``key=value``
pairs are passed as integer, float or text parameters.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tickwise.plans import dashboard, day_files, ema_log, latency, resume, series, tick_log, ticks
from tickwise.session import build_session

MODULES = [ticks, tick_log, ema_log, dashboard, day_files, latency, series, resume]


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def find_job(name: str):
    """The job function of that name in the plans modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str]) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    if len(argv) < 3:
        print(__doc__)
        return 2
    job, base, out, *params = argv
    kwargs = dict(p.split("=", 1) for p in params)
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(app_name=f"tickwise-{job}")
    find_job(job)(spark, base, **{k: _value(v) for k, v in kwargs.items()}).write.parquet(out)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
