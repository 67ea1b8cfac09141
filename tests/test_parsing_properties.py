"""The text parsers agree with a plain-Python statement of the rules on random text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescope.functions.parsing import parse_decimal, parse_int, parse_year

# Made-up cell text: digits, signs, separators, exponents, letters and padding.
CELLS = st.text(alphabet="0123456789+-.,eE xN/A\t", min_size=0, max_size=9)


def ref_int(s):
    m = re.fullmatch(r"[ \t]*([+-]?[0-9]+)[ \t]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def ref_year(s):
    m = re.fullmatch(r"[ \t]*([0-9]{4})[ \t]*", s)
    if not m or int(m.group(1)) == 0:
        return None
    return dt.date(int(m.group(1)), 1, 1)


def ref_decimal(s):
    m = re.fullmatch(r"[ \t]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t]*", s)
    if not m:
        return None
    v = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CELLS, min_size=20, max_size=60))
def test_parsers_match_python_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = df.select("s", parse_int("s").alias("i"), parse_year("s").alias("y"), parse_decimal("s").alias("d")).collect()
    for r in got:
        s = r["s"]
        assert r["i"] == ref_int(s), s
        if not re.fullmatch(r"[ \t]*0000[ \t]*", s):
            assert r["y"] == ref_year(s), s
        assert r["d"] == ref_decimal(s), s


def test_known_cells(spark):
    cells = ["0.37", " 12 ", "x123", "-", "0,35", "NaN", "1e3", "N/A", "2009 ", "+7", ".5", "5.", "7.5", None]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = {r["s"]: (r["i"], r["y"], r["d"]) for r in df.select(
        "s", parse_int("s").alias("i"), parse_year("s").alias("y"), parse_decimal("s").alias("d")
    ).collect()}
    assert got["0.37"] == (None, None, Decimal("0.37"))
    assert got[" 12 "] == (12, None, Decimal("12.00"))
    assert got["2009 "] == (2009, dt.date(2009, 1, 1), Decimal("2009.00"))
    assert got["7.5"] == (None, None, Decimal("7.50"))
    for bad in ("x123", "-", "0,35", "NaN", "1e3", "N/A", None):
        assert got[bad] == (None, None, None), bad
