"""The warehouse over a tiny hand-made shop, against outputs worked out by hand."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest

from lumbung import jobs

from golden import T, golden, write_tables


@pytest.fixture(scope="module")
def shop(spark):
    return write_tables(spark, golden(), tempfile.mkdtemp(prefix="golden-"))


def variant(spark, change) -> str:
    tables = golden()
    change(tables)
    return write_tables(spark, tables, tempfile.mkdtemp(prefix="golden-case-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimensions(spark, shop):
    assert jobs.dim_customer(spark, shop).count() == 3
    assert rows(jobs.dim_product(spark, shop), "source_product_id", "category_name",
                "subcategory_name") == [(10, "Phones", "Electronics"),
                                        (11, "Electronics", "Electronics")]
    loc = {r["city"]: r for r in jobs.dim_location(spark, shop).collect()}
    assert loc["Bandung"]["latitude"] == D("-6.900000") and loc["Bandung"]["is_valid_coordinates"]
    assert loc["Pontianak"]["province"] is None and not loc["Pontianak"]["is_valid_coordinates"]
    assert rows(jobs.dim_payment_method(spark, shop), "payment_method", "payment_provider",
                "payment_type_category") == [("cod", None, "cash"), ("e_wallet", "OVO", "digital")]
    dev = {r["device_fingerprint"]: r for r in jobs.dim_device(spark, shop).collect()}
    assert dev["A"]["ip_prefix"] == "192.168.1" and dev["A"]["is_flagged"] is True
    assert dev["B"]["ip_prefix"] == "10.0.1" and dev["B"]["is_flagged"] is False
    assert dev["C"]["ip_address"] is None and dev["D"]["ip_address"] is None
    assert sorted(r["device_id"] for r in dev.values()) == [1, 2, 3, 4]


def test_facts(spark, shop):
    ft = jobs.fact_transactions(spark, shop)
    assert rows(ft, "order_id", "quantity", "unit_price") == [
        (100, 1, D("60.00")), (100, 2, D("20.00")), (101, 1, D("50.00")),
        (102, 1, D("20.00")), (102, 1, D("20.00"))]
    assert sorted(r["transaction_id"] for r in ft.collect()) == [1, 2, 3, 4, 5]
    assert rows(jobs.fact_reviews(spark, shop), "review_id") == [(1,), (3,)]
    assert rows(jobs.fact_refunds(spark, shop), "refund_id", "refund_to_different_account") == [
        (1, True), (2, False)]


def test_quality_metrics(spark, shop):
    m = jobs.quality_metrics(spark, shop).collect()[0].asDict()
    assert m == {"flagged_transactions": 2, "flagged_reviews": 1, "reviews_with_device": 1,
                 "refund_date_range": "20250402 to 20250402", "refunds_to_diff_account": 1,
                 "total_revenue": D("270.00")}


def test_daily_summary(spark, shop):
    got = rows(jobs.agg_daily_fraud_summary(spark, shop), "date_key", "city", "fraud_type",
               "total_transactions", "flagged_transactions", "total_amount", "fraud_amount",
               "fraud_rate")
    assert got == [
        (20250331, "Bandung", "transaction_fraud", 3, 2, D("230.00"), D("180.00"), D("0.6667")),
        (20250401, "ALL", "fake_review", 2, 1, D("0.00"), D("0.00"), D("0.5000")),
        (20250402, "Bandung", "refund_abuse", 1, 1, D("90.00"), D("90.00"), D("1.0000")),
        (20250402, "Unknown", "refund_abuse", 1, 0, D("50.00"), D("0.00"), D("0.0000")),
        (20250405, "Pontianak", "transaction_fraud", 2, 0, D("40.00"), D("0.00"), D("0.0000")),
    ]
    by_order = rows(jobs.summary_transaction_fraud_by_order(spark, shop), "date_key", "city",
                    "total_transactions", "total_amount")
    assert by_order == [(20250331, "Bandung", 2, D("140.00")), (20250405, "Pontianak", 1, D("20.00"))]


def _violations(df) -> dict[tuple[str, str], int]:
    return {(r["table_name"], r["rule"]): r["violations"] for r in df.collect()}


def test_clean_shop_has_no_violations(spark, shop):
    for check in (jobs.check_not_null, jobs.check_unique, jobs.check_ranges, jobs.check_widths):
        bad = {k: v for k, v in _violations(check(spark, shop)).items() if v}
        assert bad == {}, check.__name__
    fk = _violations(jobs.check_foreign_keys(spark, shop))
    assert len(fk) == 31 and not any(fk.values())


def test_missing_payment_is_a_null_payment_key(spark):
    shop = variant(spark, lambda t: t["payments"].pop())
    v = _violations(jobs.check_not_null(spark, shop))
    assert v[("fact_transactions", "not_null:payment_key")] == 2


def test_unknown_method_has_no_category(spark):
    shop = variant(spark, lambda t: t["payments"][0].update(payment_method="voucher"))
    v = _violations(jobs.check_not_null(spark, shop))
    assert v[("dim_payment_method", "not_null:payment_type_category")] == 1


def test_unprocessed_refund_has_no_date(spark):
    shop = variant(spark, lambda t: t["refund_records"][1].update(processed_at=None))
    v = _violations(jobs.check_not_null(spark, shop))
    assert v[("fact_refunds", "not_null:date_key")] == 1
    assert jobs.quality_metrics(spark, shop).collect()[0]["refund_date_range"] == "20250402 to 20250402"


def test_second_payment_repeats_refund_id(spark):
    shop = variant(spark, lambda t: t["payments"].append(
        {"payment_id": 4, "order_id": 100, "payment_method": "cod"}))
    v = _violations(jobs.check_unique(spark, shop))
    assert v[("fact_refunds", "unique:refund_id")] == 1


def test_order_outside_calendar_breaks_date_reference(spark):
    shop = variant(spark, lambda t: t["shop_orders"][2].update(order_date=T("2024-12-31 08:00:00")))
    v = _violations(jobs.check_foreign_keys(spark, shop))
    assert v[("fact_transactions", "fk:date_key->dim_date.date_id")] == 2
    assert v[("agg_daily_fraud_summary", "fk:date_key->dim_date.date_id")] == 1


def test_rating_out_of_range(spark):
    shop = variant(spark, lambda t: t["product_reviews"][0].update(rating=6))
    v = _violations(jobs.check_ranges(spark, shop))
    assert v[("fact_reviews", "range:rating")] == 1 and v[("product_reviews", "range:rating")] == 1


def test_too_wide_values(spark):
    def change(t):
        t["customer_devices"][0]["ip_address"] = "2001:db8:85a3::8a2e:370:7334"
        t["shop_orders"][0]["total_amount"] = D("12345678901.00")
    v = _violations(jobs.check_widths(spark, variant(spark, change)))
    assert v[("dim_device", "width:ip_prefix")] == 1
    assert v[("fact_transactions", "width:total_amount")] == 2


def test_latitude_exactly_a_tenth_is_invalid(spark):
    shop = variant(spark, lambda t: t["shop_orders"][0].update(shipping_lat=D("0.1")))
    loc = {r["city"]: r for r in jobs.dim_location(spark, shop).collect()}
    assert loc["Bandung"]["is_valid_coordinates"] is False


def test_null_and_unknown_city_share_a_refund_row(spark):
    shop = variant(spark, lambda t: t["customers"][0].update(city="Unknown"))
    got = rows(jobs.summary_refund_abuse(spark, shop), "city", "total_transactions",
               "flagged_transactions", "total_amount", "fraud_amount", "fraud_rate")
    assert got == [("Unknown", 2, 1, D("140.00"), D("90.00"), D("0.5000"))]


def test_empty_shop(spark):
    shop = write_tables(spark, {}, tempfile.mkdtemp(prefix="golden-empty-"))
    assert jobs.dim_date(spark, shop).count() == 730
    assert jobs.fact_transactions(spark, shop).count() == 0
    assert jobs.agg_daily_fraud_summary(spark, shop).count() == 0
    m = jobs.quality_metrics(spark, shop).collect()[0]
    assert m["total_revenue"] == D("0.00") and m["refund_date_range"] is None
