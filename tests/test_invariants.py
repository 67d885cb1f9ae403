"""Laws that hold whatever the data: partitioning and time zone do not change results,
the summary reconciles with the facts, and keys are dense and resolve."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from lumbung import jobs
from lumbung.plans import facts, summary
from lumbung.sources.tables import Sources


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", ["agg_daily_fraud_summary", "dim_device", "fact_refunds",
                                  "fraud_calendar_rollup", "shared_devices"])
def test_same_result_for_any_partitioning_and_time_zone(spark, sf001, name):
    base = rows(getattr(jobs, name)(spark, sf001))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        assert rows(getattr(jobs, name)(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_summary_reconciles_with_facts(spark, sf001):
    src = Sources(spark, sf001)
    dims = facts.Dimensions(src)
    ft, fr = facts.fact_transactions(src, dims), facts.fact_refunds(src, dims)
    rv = facts.fact_reviews(src, dims)
    s = summary.daily_fraud_summary(ft, rv, fr, dims.dim_location, dims.dim_customer)
    totals = {r["fraud_type"]: r for r in s.groupBy("fraud_type").agg(
        F.sum("total_transactions").alias("n"), F.sum("flagged_transactions").alias("f"),
        F.sum("total_amount").alias("a"), F.sum("fraud_amount").alias("fa")).collect()}
    located = ft.where(F.col("location_key").isNotNull())
    assert totals["transaction_fraud"]["n"] == located.count()
    assert totals["transaction_fraud"]["a"] == located.agg(F.sum("net_amount")).first()[0]
    assert totals["fake_review"]["n"] == rv.count()
    assert totals["refund_abuse"]["n"] == fr.count()
    assert totals["refund_abuse"]["a"] == fr.agg(F.sum("refund_amount")).first()[0]
    assert s.where(F.col("flagged_transactions") > F.col("total_transactions")).count() == 0


def test_keys_dense_unique_and_resolving(spark, sf001):
    src = Sources(spark, sf001)
    dims = facts.Dimensions(src)
    for name, key in [("dim_customer", "customer_id"), ("dim_product", "product_id"),
                      ("dim_location", "location_id"), ("dim_payment_method", "payment_method_id"),
                      ("dim_device", "device_id")]:
        df = getattr(dims, name)
        n = df.count()
        assert df.agg(F.min(key), F.max(key), F.countDistinct(key)).first() == (1, n, n), name
    ft = facts.fact_transactions(src, dims)
    n = ft.count()
    assert ft.agg(F.min("transaction_id"), F.max("transaction_id"),
                  F.countDistinct("transaction_id")).first() == (1, n, n)
    orphans = ft.where(F.col("device_key").isNotNull()).join(
        dims.dim_device.select(F.col("device_id").alias("device_key")), "device_key", "left_anti")
    assert orphans.count() == 0
