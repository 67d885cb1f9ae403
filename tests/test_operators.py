"""Key operators and column expressions against plain-Python versions of the same rule."""

from __future__ import annotations

import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal

import pyspark.sql.functions as F
import pytest

from lumbung.plans.promotions import suspicious_pricing
from lumbung.sources.tables import Sources
from lumbung.plans.summary import summary_transaction_fraud
from lumbung.functions import columns as C
from lumbung.operators.keys import dense_key, keep_first, lookup
from lumbung.plans.dimensions import dim_location
from lumbung.sources.sinks import nan_to_null


def _text_bucket(*parts) -> int:
    text = "\x1f".join("\x00" if p is None else str(p) for p in parts)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % 65536


def test_dense_key_numbers_by_bucket_then_key(spark):
    rnd = random.Random(1)
    # One hot key value holds a third of the rows; NULLs sort last within a bucket.
    rows = [(i, rnd.choice([None, "a", "b", "c"]) if i % 3 else "hot") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k string")
    got = {r["id"]: r["n"] for r in dense_key(df, "n", ["k", "id"]).collect()}
    ordered = sorted(rows, key=lambda r: (_text_bucket(r[1], r[0]), r[1] is None, r[1] or "", r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_strided_ids_spread_over_buckets(spark):
    # Ids issued with a stride of 65536 (as a sharded generator might) must not share a bucket.
    df = spark.range(0, 2000).select((F.col("id") * 65536 + 7).alias("id"))
    from lumbung.operators.keys import text_bucket
    assert df.select(text_bucket(["id"]).alias("b")).distinct().count() > 1900
    got = {r["id"]: r["n"] for r in dense_key(df, "n", ["id"]).collect()}
    ids = [i * 65536 + 7 for i in range(2000)]
    ordered = sorted(ids, key=lambda i: (_text_bucket(i), i))
    assert got == {i: n + 1 for n, i in enumerate(ordered)}


def test_dense_key_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    a = {r["v"]: r["n"] for r in dense_key(df.repartition(3), "n", ["v"]).collect()}
    b = {r["v"]: r["n"] for r in dense_key(df.repartition(17), "n", ["v"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "v long")
    assert dense_key(df, "n", ["v"]).count() == 0


def test_keep_first_takes_whole_first_row(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["hot"] * 5 + ["x", "y", None]), rnd.randint(0, 50), i, f"p{i}")
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, id long, payload string")
    got = {r["k"]: (r["payload"]) for r in keep_first(df, ["k"], ["t", "id"], ["payload"]).collect()}
    best = {}
    for k, t, i, p in rows:
        if k not in best or (t, i) < best[k][0]:
            best[k] = ((t, i), p)
    assert got == {k: v[1] for k, v in best.items()}


def test_null_safe_lookup(spark):
    left = spark.createDataFrame([(1, "a", None), (2, "a", "p"), (3, None, None)],
                                 "id long, c string, p string")
    dim = spark.createDataFrame([(10, "a", None), (11, "a", "p")], "key long, c string, p string")
    out = lookup(left, dim, [("c", "c"), ("p", "p")], "key", "k", null_safe=True)
    assert {r["id"]: r["k"] for r in out.collect()} == {1: 10, 2: 11, 3: None}
    plain = lookup(left, dim, [("c", "c"), ("p", "p")], "key", "k")
    assert {r["id"]: r["k"] for r in plain.collect()} == {1: None, 2: 11, 3: None}


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_flag_rate_rounds_halves_up(spark):
    pairs = [(57, 800), (1, 3), (2, 3), (1, 8), (0, 5), (0, 0), (5, 5), (123456789, 987654321),
             (1, 20000), (3, 40000)]
    df = spark.createDataFrame(pairs, "f long, t long")
    got = [r[0] for r in df.select(C.flag_rate("f", "t")).collect()]
    want = [Decimal(0) if t == 0 else _half_up(Decimal(f) / Decimal(t), 4) for f, t in pairs]
    assert got == want


def test_round_ratio_is_exact(spark):
    rnd = random.Random(3)
    pairs = [(Decimal(rnd.randint(-10 ** 9, 10 ** 9)) / 100, Decimal(rnd.randint(-10 ** 7, 10 ** 7)) / 100)
             for _ in range(500)]
    pairs += [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
              (Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame(pairs, "n decimal(15,2), d decimal(15,2)")
    got = [r[0] for r in df.select(C.round_ratio("n", "d", 4, "decimal(20,4)")).collect()]
    want = [None if d == 0 else _half_up(n / d, 4) for n, d in pairs]
    assert got == want


@pytest.mark.parametrize("ip,prefix", [
    ("10.1.2.3", "10.1.2"), ("10.1.2", "10.1.2"), ("a.b.c.d.e", "a.b.c"),
    ("2001:db8::1", "2001:db8::1"), ("", ""), (None, None)])
def test_ip_prefix(spark, ip, prefix):
    df = spark.createDataFrame([(ip,)], "ip string")
    assert df.select(C.ip_prefix("ip")).first()[0] == prefix


def test_calendar_parts(spark):
    from lumbung.plans.dimensions import dim_date
    d = {r["date_id"]: r for r in dim_date(spark).collect()}
    assert len(d) == 730 and sum(r["is_weekend"] for r in d.values()) == 208
    assert d[20250101]["day_name"] == "Rabu" and d[20250101]["day_of_week"] == 3
    assert d[20251231]["month_name"] == "Desember" and d[20250331]["is_holiday"]
    assert sum(r["is_holiday"] for r in d.values()) == 7


def test_amounts_beyond_the_published_types_do_not_stop_jobs(spark, sf0001):
    src = Sources(spark, sf0001)
    cheap = src.with_tables(products=src.products.withColumn("base_price", F.lit("0.01").cast("decimal(15,2)")),
                            order_items=src.order_items.withColumn("unit_price", F.lit("9000000000000.00").cast("decimal(15,2)")))
    assert suspicious_pricing(cheap).count() == 0
    large = src.with_tables(shop_orders=src.shop_orders.withColumn("net_amount", F.lit("9000000000000.00").cast("decimal(15,2)")))
    total = summary_transaction_fraud(large).agg(F.max("total_amount")).first()[0]
    assert total > 10**13


def test_tables_from_text_sources(spark):
    """Unparsable numbers and absent columns are NULL."""
    orders = spark.createDataFrame(
        [("1", "Bogor", "Java", "-6.5971469", "106.8060388"), ("2", "Depok", "Java", "unknown", "106.8"), ("x", "Solo", "Java", None, "")],
        "order_id string, shipping_city string, shipping_province string, shipping_lat string, shipping_lng string")
    src = Sources(spark, overrides={"shop_orders": orders})
    assert sorted((r.order_id is None, r.device_fingerprint) for r in src.shop_orders.collect()) == [(False, None)] * 2 + [(True, None)]
    places = {r.city: (r.latitude, r.longitude, r.is_valid_coordinates) for r in dim_location(src).collect()}
    assert places == {"Bogor": (Decimal("-6.597147"), Decimal("106.806039"), True), "Depok": (None, Decimal("106.800000"), False),
                      "Solo": (None, None, False)}


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), "NaN"), (1.5, None), (None, "x")], "a double, b string")
    assert [tuple(r) for r in nan_to_null(df).collect()] == [(None, "NaN"), (1.5, None), (None, "x")]
