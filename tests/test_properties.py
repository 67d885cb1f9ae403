"""Property tests: exact rounding of rates and ratios for any inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lumbung.functions import columns as C

money = st.integers(min_value=-(10 ** 13), max_value=10 ** 13).map(lambda c: Decimal(c) / 100)
counts = st.tuples(st.integers(0, 10 ** 12), st.integers(0, 10 ** 12)).map(
    lambda p: (min(p), max(p)))


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=15, deadline=None)
@given(st.lists(counts, min_size=1, max_size=50))
def test_flag_rate(spark, pairs):
    df = spark.createDataFrame(pairs, "f long, t long")
    got = [r[0] for r in df.select(C.flag_rate("f", "t")).collect()]
    assert got == [Decimal(0) if t == 0 else _half_up(Decimal(f) / Decimal(t), 4) for f, t in pairs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=50))
def test_round_ratio(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(15,2), d decimal(15,2)")
    got = [r[0] for r in df.select(C.round_ratio("n", "d", 4, "decimal(38,4)")).collect()]
    assert got == [None if d == 0 else _half_up(n / d, 4) for n, d in pairs]
