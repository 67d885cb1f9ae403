"""What was known before each order, segments and profiles, over small shops made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lumbung import jobs
from lumbung.operators.earlier import with_earlier
from lumbung.plans import history, profile, segments
from lumbung.schemas import SOURCE_SCHEMAS

from compare import duck
from test_signals import HOUR, NOON, TICK, shop


def order(i, customer=1, time=NOON, amount=1, device=None, **more):
    return {"order_id": i, "customer_id": customer, "order_date": time, "net_amount": Decimal(amount), "total_amount": Decimal(amount),
            "device_fingerprint": device, **more}


def test_totals_cover_earlier_instants_only(spark):
    times = [NOON - 48 * HOUR, NOON - HOUR, NOON - TICK, NOON, NOON, NOON + TICK, dt.datetime(1969, 12, 31, 23, 59), None]
    schema = "key string, at timestamp_ntz, total long"
    events = spark.createDataFrame([(key, time, 1) for key in ("a", None) for time in times], schema)
    rows = spark.createDataFrame([("a", time) for time in times] + [(None, NOON), ("b", NOON)], "key string, at timestamp_ntz")
    got = with_earlier(rows, events, "key", "at", {"total": F.sum}).collect()
    want = [("a", time, sum(t < time for t in times if t) or None if time else None) for time in times] + [(None, NOON, None), ("b", NOON, None)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_features_know_nothing_later(spark):
    orders = [order(1, device="x"), order(2, time=NOON + HOUR, amount=5, device="x"), order(3, time=NOON + HOUR, device="y"),
              order(4, 2, NOON + 2 * HOUR, device="x"), order(5, None, NOON + 3 * HOUR, device="x"), order(6, time=NOON + 30 * HOUR)]
    refunds = [{"refund_id": i, "customer_id": 1, "refund_amount": Decimal(1), "created_at": time}
               for i, time in enumerate([NOON, NOON + 30 * HOUR, None])]
    changes = [{"change_id": 1, "customer_id": 1, "changed_at": NOON + 2 * HOUR}]
    got = history.order_risk_features(shop(spark, shop_orders=orders, refund_records=refunds, profile_changes=changes)).collect()
    assert {r.order_id: tuple(r)[2:9] for r in got} == {
        1: (0, 0, None, 0, None, False, 0),
        2: (1, 1, NOON, 1, None, True, 0),
        3: (1, 1, NOON, 1, None, False, 0),
        4: (0, 0, None, 0, None, False, 1),
        5: (0, 0, None, 0, None, False, 2),
        6: (3, 7, NOON + HOUR, 1, NOON + 2 * HOUR, False, 0)}


def test_purchases_beyond_five_times_the_past(spark):
    past = [order(i, customer, NOON + i * TICK, 10) for customer in (1, 2, 3) for i in range(3 - (customer == 3))]
    past = [{**row, "order_id": i} for i, row in enumerate(past)]
    later = [order(11, 1, NOON + HOUR, 50), order(12, 1, NOON + HOUR, 51), order(21, 2, NOON + HOUR, 1), order(31, 3, NOON + HOUR, 99)]
    items = [{"order_item_id": i, "order_id": of, "quantity": n, "unit_price": Decimal(1), "subtotal": Decimal(1)}
             for i, (of, n) in enumerate([(4, 1), (4, 1), (21, 11), (12, 1)])]
    got = history.unusual_purchases(shop(spark, shop_orders=past + later, order_items=items)).collect()
    assert sorted(tuple(r)[:7] for r in got) == [(12, 1, 3, 51, 10, 1, 0), (21, 2, 3, 1, 10, 11, 2)]


def test_segments_count_an_order_once(spark):
    # A quarter of the orders is flagged, and exactly half of those paid by voucher; all fall on a Tuesday.
    orders = [order(i, i, is_flagged=i < 50) for i in range(200)]
    payments = [{"payment_id": 2 * i + n, "order_id": i, "payment_method": "voucher", "amount": Decimal(1)} for i in range(100) for n in (0, 1)]
    empty = {name: [] for name in ("order_items", "products", "customers")}
    got = segments.fraud_segments(shop(spark, shop_orders=orders, payments=payments, **empty)).collect()
    assert {tuple(r) for r in got} == {(None, None, "voucher", None, weekend, 100, 50, 0.5, 2.0) for weekend in (None, False)}
    calm = [{**row, "is_flagged": None} for row in orders]
    assert segments.fraud_segments(shop(spark, shop_orders=calm, payments=payments, **empty)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_profiles_equal_counts_column_by_column(spark, folder, request):
    folder = request.getfixturevalue(folder)
    con, want = duck(folder), {}
    for table, schema in SOURCE_SCHEMAS.items():
        for field in schema:
            name = field.name
            longest = f"MAX(LENGTH({name}))" if field.dataType.typeName() == "string" else "NULL"
            want[table, name] = con.execute(
                f"SELECT COUNT(*), COUNT(*) - COUNT({name}), COUNT(DISTINCT {name}), COALESCE((SELECT MAX(n) FROM (SELECT COUNT({name}) AS n "
                f"FROM {table} GROUP BY {name})), 0), {longest} FROM {table}").fetchone()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.profile_sources(spark, folder).collect()} == want


def test_profile_of_empty_tables(spark):
    got = profile.profile_sources(shop(spark, **{name: [] for name in SOURCE_SCHEMAS})).collect()
    assert len(got) == sum(map(len, SOURCE_SCHEMAS.values())) and {tuple(r)[2:] for r in got} == {(0, 0, 0, 0, None)}
