"""Streaming jobs: rows arrive in two batches with a restart between them.

After both batches, each sink must equal the same query over the whole table,
with nothing lost or counted twice across the restart.
"""

from __future__ import annotations

import os
import tempfile

import pyspark.sql.functions as F
import pytest

from lumbung.reference_sql import reference_sql
from lumbung.sources.tables import Sources
from lumbung.streaming import jobs as S

from compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def arrive(spark, src_folder, table, arrivals, first: bool):
    """Write the first or the second share of ``table`` into the arrivals folder."""
    df = Sources(spark, src_folder)[table]
    key = df.columns[0]
    # Late rows: the first batch holds ids not divisible by 3, the second the rest,
    # so the second batch reaches back across the whole date range.
    part = df.where((F.col(key) % 3 != 0) if first else (F.col(key) % 3 == 0))
    part.write.mode("append").parquet(os.path.join(arrivals, f"{table}.parquet"))


def run_twice(spark, sf001, table, start):
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    arrive(spark, sf001, table, arrivals, True)
    start(arrivals).awaitTermination()
    arrive(spark, sf001, table, arrivals, False)
    start(arrivals).awaitTermination()


def test_daily_summary_survives_restart(spark, sf001, con):
    base = tempfile.mkdtemp(prefix="stream-")
    sink = S.KeyedTable(spark, f"{base}/sink", ["date_key", "city"], S.DAILY_SUMMARY_SCHEMA)
    run_twice(spark, sf001, "shop_orders", lambda a: S.daily_fraud_summary_stream(
        S.stream_table(spark, a, "shop_orders"), sink, f"{base}/ckpt"))
    assert_same_rows(sink.read(), con, reference_sql("stream_daily_fraud_summary"))


def test_keyed_table_keeps_the_newest_rows(spark):
    base = tempfile.mkdtemp(prefix="keyed-")
    table = S.KeyedTable(spark, base, ["k", "day"], "k long, v string, day string", whole_every=2)
    assert table.read().collect() == []
    expected = {}
    for batch in range(7):
        rows = [(batch % 3, None if batch == 4 else f"{batch}", None), (batch, "new", "d")]
        expected.update({(k, day): v for k, v, day in rows})
        for _ in range(2):  # a replayed batch changes nothing
            table.upsert(spark.createDataFrame(rows, table.schema), batch)
        assert {(r.k, r.day): r.v for r in table.read().collect()} == expected
    assert table.read().count() == len(expected) and table.read().columns == ["k", "v", "day"]
    assert len(table._parts()) <= 3


def test_alerts_written_once(spark, sf001, con):
    base = tempfile.mkdtemp(prefix="stream-")
    run_twice(spark, sf001, "shop_orders", lambda a: S.flagged_order_alerts_stream(
        S.stream_table(spark, a, "shop_orders"), f"{base}/sink", f"{base}/ckpt"))
    assert_same_rows(spark.read.parquet(f"{base}/sink"), con,
                     reference_sql("stream_flagged_order_alerts"))


def test_review_bursts(spark, sf001, con):
    base = tempfile.mkdtemp(prefix="stream-")
    sink = S.KeyedTable(spark, f"{base}/sink", ["product_id", "window_start"], S.REVIEW_BURST_SCHEMA)
    run_twice(spark, sf001, "product_reviews", lambda a: S.review_bursts_stream(
        S.stream_table(spark, a, "product_reviews"), sink, f"{base}/ckpt"))
    assert_same_rows(sink.read(), con, reference_sql("stream_review_bursts"))


def test_promo_dedup_across_restart(spark, sf001, con):
    base = tempfile.mkdtemp(prefix="stream-")
    run_twice(spark, sf001, "promo_usage", lambda a: S.promo_usage_dedup_stream(
        S.stream_table(spark, a, "promo_usage"), f"{base}/sink", f"{base}/ckpt"))
    out = spark.read.parquet(f"{base}/sink")
    assert out.count() == out.select("usage_id").distinct().count()
    assert_same_rows(out, con, reference_sql("stream_promo_usage_dedup"))


def test_refund_alerts(spark, sf001, con):
    base = tempfile.mkdtemp(prefix="stream-")
    customers = Sources(spark, sf001).customers
    run_twice(spark, sf001, "refund_records", lambda a: S.refund_account_alerts_stream(
        S.stream_table(spark, a, "refund_records"), customers, f"{base}/sink", f"{base}/ckpt"))
    assert_same_rows(spark.read.parquet(f"{base}/sink"), con,
                     reference_sql("stream_refund_account_alerts"))


def test_replayed_batch_is_not_applied_twice(spark):
    base = tempfile.mkdtemp(prefix="keyed-")
    sink = S.KeyedTable(spark, base, ["k"], "k long, v long")
    sink.upsert(spark.createDataFrame([(1, 10), (2, 20)], "k long, v long"), 0)
    sink.upsert(spark.createDataFrame([(2, 25)], "k long, v long"), 1)
    sink.upsert(spark.createDataFrame([(2, 99)], "k long, v long"), 1)  # replay after a restart
    assert sorted(tuple(r) for r in sink.read().collect()) == [(1, 10), (2, 25)]
