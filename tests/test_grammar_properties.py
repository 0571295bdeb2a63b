"""The JVM-side splitter and payload decoder against plain Python versions of the same rules.

Lines and payloads are random strings built by hypothesis, invented for the test.
"""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.functions.parse import split_fields
from tickwise.operators.decode import decode_ticks

FLOAT = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def split_line(line):
    """Fields at commas outside quotes; a quoted field ends at a lone quote, "" is one quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            k = line.find(",", min(j + 1, n))
            if k == -1:
                return fields
            i = k + 1
        else:
            k = line.find(",", i)
            if k == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def decode(payload):
    if payload is None:
        return None
    parts = payload.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if len(parts) < 4:
        return None
    price = parts[2].strip(" ")
    if not FLOAT.fullmatch(price) or not re.fullmatch(r"[+-]?[0-9]+", parts[3]):
        return None
    t = int(parts[3])
    if not -(2 ** 63) <= t < 2 ** 63:
        return None
    return parts[1], float(price), t, parts[4] if len(parts) >= 5 else None


lines = st.text(alphabet=['a', 'b', ',', '"', ' '], max_size=16)
tokens = st.sampled_from(["AAPL", "E", "150.0", " 1.5E3 ", "NaN", "nan", "-Infinity", "x", "", "100", "-7", "+3",
                          "99999999999999999999", "02-03-2026", " 12 ", "5.", ".5", "1e-50"])
payloads = st.one_of(st.none(), st.builds(lambda ts, tail: ",".join(ts) + "," * tail,
                                          st.lists(tokens, max_size=6), st.integers(0, 2)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=40))
def test_split_fields_matches_python(spark, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(batch):
        assert got[i] == split_line(line), line


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(payloads, min_size=1, max_size=40))
def test_tick_decoding_matches_python(spark, batch):
    rows = [(0, i, None, "K", p, None) for i, p in enumerate(batch)]
    recs = spark.createDataFrame(rows, "log_shard int, log_offset bigint, record_ts timestamp, symbol_key string, "
                                       "payload string, received_ts timestamp")
    got = {r.log_offset: r for r in decode_ticks(recs).collect()}
    for i, p in enumerate(batch):
        want, r = decode(p), got[i]
        assert r.valid == (want is not None), p
        if want is not None:
            sec, price, t, date = want
            assert r.sec_type == sec and r.trade_time_ms == t and r.trading_date == date, p
            assert r.price == price or (math.isnan(price) and math.isnan(r.price)), p
