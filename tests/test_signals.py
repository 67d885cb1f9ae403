"""Fraud signals over small shops made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from lumbung.plans import refunds, reviews, signals
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.tables import Sources

NOON = dt.datetime(2026, 3, 10, 12)
HOUR = dt.timedelta(hours=1)
TICK = dt.timedelta(microseconds=1)


def shop(spark, **tables: list[dict]) -> Sources:
    """Source tables with these rows; columns that a row lacks are NULL."""
    return Sources(spark, overrides={
        name: spark.createDataFrame([tuple(row.get(column) for column in SOURCE_SCHEMAS[name].names) for row in rows], SOURCE_SCHEMAS[name])
        for name, rows in tables.items()})


def test_refunds_a_day_apart_are_one_cluster(spark):
    times = {"exact": [NOON, NOON + 24 * HOUR, NOON + 48 * HOUR], "later": [NOON, NOON + 24 * HOUR + TICK],
             "two": [NOON, NOON + HOUR, NOON + 90 * HOUR, NOON + 91 * HOUR], None: [NOON, NOON]}
    rows = [{"refund_id": i, "refund_to_account": account, "created_at": time, "customer_id": i % 2 or None,
             "refund_amount": Decimal(10), "is_flagged": i == 1}
            for i, (account, time) in enumerate((account, time) for account, all_times in times.items() for time in all_times)]
    got = refunds.refund_clusters(shop(spark, refund_records=rows)).collect()
    assert sorted((r["refund_to_account"], r["started_at"], r["ended_at"], r["refunds"], r["customers"], r["flagged_refunds"]) for r in got) == [
        ("exact", NOON, NOON + 48 * HOUR, 3, 1, 1), ("two", NOON, NOON + HOUR, 2, 1, 0), ("two", NOON + 90 * HOUR, NOON + 91 * HOUR, 2, 1, 0)]


def test_takeover_needs_a_change_within_72_hours_and_a_new_device_and_city(spark):
    order = lambda i, customer, time, device, city: {
        "order_id": i, "customer_id": customer, "order_date": time, "device_fingerprint": device, "shipping_city": city,
        "total_amount": Decimal(1), "net_amount": Decimal(1)}
    orders, changes = [], []
    cases = {1: (72 * HOUR, "new", "Medan"), 2: (72 * HOUR + TICK, "new", "Medan"), 3: (0 * HOUR, "new", "Medan"), 4: (-TICK, "new", "Medan"),
             5: (HOUR, "old", "Medan"), 6: (HOUR, "new", " BANDUNG "), 7: (HOUR, "registered", "Medan")}
    for customer, (since_change, device, city) in cases.items():
        orders += [order(customer * 10, customer, NOON - 1000 * HOUR, "old", "Bandung"), order(customer * 10 + 1, customer, NOON, device, city)]
        changes.append({"change_id": customer, "customer_id": customer, "changed_at": NOON - since_change})
    orders.append(order(81, 8, NOON, "new", "Medan"))  # nothing is known of this customer's past
    changes += [{"change_id": 8, "customer_id": 8, "changed_at": NOON}, {"change_id": 9, "customer_id": 1, "changed_at": NOON - HOUR}]
    devices = [{"device_id": 1, "customer_id": 7, "device_fingerprint": "registered"}]
    got = signals.account_takeover_signals(shop(spark, shop_orders=orders, profile_changes=changes, customer_devices=devices)).collect()
    assert sorted((r["order_id"], r["first_change_at"], r["changes"]) for r in got) == [(11, NOON - 72 * HOUR, 2), (31, NOON, 1)]


def test_places_far_from_the_median(spark):
    spots = [("Medan", None, 3.5, 98.6), ("medan ", None, 3.7, 98.8), ("MEDAN", None, 3.6, 98.7), ("Medan", None, 3.6, 99.7),
             ("Medan", "Aceh", 5.5, 95.3), ("Medan", None, 95.0, 98.7)]
    rows = [{"order_id": i, "order_date": NOON, "total_amount": Decimal(1), "net_amount": Decimal(1), "shipping_city": city,
             "shipping_province": province, "shipping_lat": Decimal(str(lat)), "shipping_lng": Decimal(str(lng))}
            for i, (city, province, lat, lng) in enumerate(spots)]
    (far,) = signals.shipping_location_outliers(shop(spark, shop_orders=rows)).collect()
    # The centre lies at 3.6 degrees north and 98.75 east; a degree of longitude is 111.19 km there, times the cosine.
    assert far["order_id"] == 3 and far["distance_km"] == pytest.approx(0.95 * 111.195 * 0.998, rel=1e-3)


def phrases_of(text: str) -> frozenset:
    words = re.findall(r"[^\W_]+", text.lower())
    return frozenset(zip(words, words[1:], words[2:])) if len(words) >= 10 else frozenset()


def test_near_copied_reviews_equal_a_comparison_of_all(spark):
    pick = random.Random(4)
    words = ["barang", "bagus", "cepat", "sampai", "good", "seller", "très", "日本", "size", "ok", "murah", "packing", "rapi", "but", "slow"]
    texts = [" ".join(pick.choices(words, k=pick.randint(8, 30))) for _ in range(25)]
    for text in texts[:15]:  # copies with another case, other signs, and a few other words
        parts = text.split()
        texts += [", ".join(parts).upper() + "! 😀", " ".join([*parts[:-1], "sekali"]), " ".join(["wow", *parts, "top"])]
    rows = [{"review_id": i, "customer_id": pick.choice([1, 1, 2, 3, None]), "product_id": i % 3, "rating": 5, "review_text": text}
            for i, text in enumerate([*texts, None, "", *[texts[0]] * 20])]
    got = {r["review_id"]: r for r in reviews.near_copied_reviews(shop(spark, product_reviews=rows)).collect()}
    known = {row["review_id"]: (row["customer_id"], phrases_of(row["review_text"] or "")) for row in rows if row["customer_id"]}
    alike = lambda a, b: len(a & b) / len(a | b) if a and b else 0.0
    expected = {i for i, (customer, own) in known.items() if any(other != customer and alike(own, theirs) >= 0.8 for other, theirs in known.values())}
    assert set(got) == expected and len(expected) > 20
    for i, row in got.items():
        customer, theirs = known[row["matched_review_id"]]
        assert customer != row["customer_id"] and row["similarity"] == pytest.approx(alike(known[i][1], theirs))
