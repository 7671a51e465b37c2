"""Parsers against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions import parsing

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", text):
        return None
    day, month, year = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def expected_units(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _NUMBER.fullmatch(t):
        return None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return None
    if value != value.to_integral_value() or not (-(2**31) <= value <= 2**31 - 1):
        return None
    return int(value)


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
date_texts = st.one_of(
    st.builds(lambda d, m, y: f"{d:02d}.{m:02d}.{y:04d}", st.integers(0, 32), st.integers(0, 13), st.integers(1, 9999)),
    st.builds(lambda a, b, c: f"{a}.{b}.{c}", digits, digits, digits),
    st.text(alphabet="0123456789. -", max_size=12),
    st.none(),
)
unit_texts = st.one_of(
    st.builds(str, st.integers(-(2**40), 2**40)),
    st.builds(lambda i, f: f"{i}.{f}", st.integers(-999, 999), st.sampled_from(["0", "00", "5", "50", ""])),
    st.builds(lambda s, n, e: f"{s}{n}{e}", st.sampled_from(["", " ", "  "]), st.integers(0, 99), st.sampled_from(["", " ", "e1", "E-1"])),
    st.sampled_from(["", "n/a", "NULL", " ", "+3", "-0", ".5", "1.", "--1"]),
    st.none(),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_dates_match_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parsing.parse_day_month_year("t")).collect()]
    assert got == [expected_date(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(unit_texts, min_size=1, max_size=40))
def test_units_match_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parsing.parse_units("t")).collect()]
    assert got == [expected_units(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(width=32, allow_nan=True, allow_infinity=True),
            st.builds(lambda c: c / 8, st.integers(-(10**6), 10**6)),
            st.none(),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_float_cents_round_half_away_from_zero(spark, prices):
    from decimal import ROUND_HALF_UP

    import numpy as np

    df = spark.createDataFrame([(p,) for p in prices], "p float")
    got = df.select(parsing.float_price_cents("p"), parsing.price_to_cents("p")).collect()
    for p, (cents, money) in zip(prices, got):
        if p is None or not np.isfinite(np.float32(p)) or abs(float(np.float32(p))) >= 1e10:
            assert cents is None and money is None
            continue
        exact = Decimal(float(np.float32(p))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert cents == int(exact * 100) and money == exact
