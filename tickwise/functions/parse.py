"""Strict text grammars as Spark column expressions.

All checks are regular expressions followed by ``try_cast``, so they stay in
the JVM and never raise under ANSI mode.  The grammars are deliberately
narrower than Spark's own casts: Spark trims blanks, accepts ``inf``/``nan``
in any case and reads ``1.5d``-style suffixes, none of which the wire formats
allow.  Patterns end in ``\\z``: in the JVM, ``$`` would also match before a last line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number, plain or exponent notation, optional sign.
DECIMAL_RE = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A floating-point literal as the JVM prints and parses it: a decimal number,
# or NaN / Infinity spelled exactly so (sign allowed).
FLOAT_RE = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
DECIMAL_ONLY_RE = "^" + DECIMAL_RE + r"\z"
FLOAT_BODY_RE = r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
INTEGER_RE = r"^[+-]?[0-9]+\z"
# Trading time H:mm:ss.f with hour 0-23, one to three fraction digits.
TRADING_TIME_RE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{1,3})\z"
# One field of a comma-separated line: a quoted field runs to the next lone
# quote (doubled quotes are escapes) or to the end of the line; an unquoted
# field runs to the next comma.  Possessive quantifiers keep the JVM regex
# engine from recursing on long fields.
_FIELD_RE = r',("(?:[^"]++|"")*+"?|[^,]*+)'
_QUOTED_BODY_RE = r'^"((?:[^"]++|"")*+)"?\z'


def float_literal(text: Column, trim: bool = False) -> Column:
    """Parse a JVM floating-point literal to DOUBLE, null when it does not match.

    Spark's cast reads every spelling the grammar admits (including signed
    NaN and Infinity), so after the regex check a plain cast is exact.
    """
    t = F.trim(text) if trim else text
    return F.when(t.rlike(FLOAT_RE), t.try_cast("double"))


def float32_literal(text: Column) -> Column:
    """Same grammar as :func:`float_literal`, value rounded to 32-bit FLOAT."""
    return F.when(text.rlike(FLOAT_RE), text.try_cast("float"))


def decimal_number(text: Column) -> Column:
    """A decimal number (no NaN/Infinity), surrounding blanks allowed, as DOUBLE."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_ONLY_RE), t.try_cast("double"))


def long_integer(text: Column) -> Column:
    """Optional sign and digits that fit in 64 bits, as BIGINT; else null."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))


def trading_time_ms(text: Column) -> Column:
    """``H:mm:ss.f`` to milliseconds since midnight; the fraction is decimal (.5 = 500 ms)."""
    h = F.regexp_extract(text, TRADING_TIME_RE, 1).try_cast("bigint")
    m = F.regexp_extract(text, TRADING_TIME_RE, 2).try_cast("bigint")
    s = F.regexp_extract(text, TRADING_TIME_RE, 3).try_cast("bigint")
    frac = F.rpad(F.regexp_extract(text, TRADING_TIME_RE, 4), 3, "0").try_cast("bigint")
    return F.when(text.rlike(TRADING_TIME_RE), ((h * 60 + m) * 60 + s) * 1000 + frac)


def split_fields(line: Column) -> Column:
    """Split a line at commas outside double quotes into ARRAY<STRING>.

    Enclosing quotes are removed and doubled quotes unescaped; an unclosed
    quote runs to the end of the line; a blank line is one empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_RE), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.regexp_extract(f, _QUOTED_BODY_RE, 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def first_field(line: Column) -> Column:
    """The text before the first comma outside double quotes, quotes removed."""
    raw = F.regexp_extract(F.concat(F.lit(","), line), "^" + _FIELD_RE, 1)
    return F.when(raw.startswith('"'), F.replace(F.regexp_extract(raw, _QUOTED_BODY_RE, 1), F.lit('""'), F.lit('"'))
                  ).otherwise(raw)


def epoch_ms(ts: Column) -> Column:
    """TIMESTAMP to epoch milliseconds, microseconds truncated."""
    return F.unix_millis(ts)
