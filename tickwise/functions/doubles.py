"""Doubles as the JVM's wire text, in shortest round-trip form.

Plain notation with at least one fractional digit when the magnitude is zero
or in [0.001, 10^7); otherwise ``d.dddE<exp>``.  The digits are the fewest
that read back to the same double (Python's ``repr`` guarantees that), which
older JVMs do not always produce, so this runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double_text(x: float) -> str:
    """Shortest JVM-style text of one double (plain in [0.001, 10^7), else d.dddE<exp>)."""
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    text = repr(float(x))
    sign = "-" if text.startswith("-") else ""
    text = text.lstrip("-")
    mantissa, _, exp_text = text.partition("e")
    exp = int(exp_text) if exp_text else 0
    int_part, _, frac_part = mantissa.partition(".")
    all_digits = int_part + frac_part
    lead = len(all_digits) - len(all_digits.lstrip("0"))
    # Decimal exponent of the first significant digit.
    sci_exp = len(int_part) + exp - lead - 1
    digits = all_digits.lstrip("0").rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if sci_exp >= 0:
            whole = digits[: sci_exp + 1].ljust(sci_exp + 1, "0")
            frac = digits[sci_exp + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-sci_exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{sci_exp}"


@F.pandas_udf(T.StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    # Nulls are filtered out by the caller, so every value here is a float (NaN included).
    return values.map(lambda v: java_double_text(float(v)))


def double_text(col: Column) -> Column:
    """Shortest JVM-style text of a DOUBLE column (null stays null)."""
    return F.when(col.isNotNull(), _double_text_udf(col))
