"""Loads that go through databases, staged extracts, batches and quarantine."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

import pytest
from pyspark.sql import functions as F

from lumbung import schemas as S
from lumbung.plans import incremental
from lumbung.plans import valid as V
from lumbung.plans import warehouse as W
from lumbung.sources.batches import BatchTable
from lumbung.sources.sinks import Warehouse
from lumbung.sources.tables import Sources

from tables import assert_same_warehouse

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def memory_database() -> str:
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def rebuilt(spark, odd):
    """The warehouse built at once from the tables with NULLs and repeated rows."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="rebuilt-"))
    return W.build_tables(spark, W.SourcePlans(Sources(spark, odd)), wh, "all")


def test_valid_rows_are_published_and_others_set_aside(spark, odd, rebuilt):
    root = tempfile.mkdtemp(prefix="valid-")
    counts = {row["table_name"]: row for row in V.publish_valid_warehouse(spark, Sources(spark, odd), root).collect()}
    wh = Warehouse(spark, root)
    published = {name: wh.read(name) for name in S.WAREHOUSE_TABLES}
    for name, row in counts.items():
        assert row["built_rows"] == row["published_rows"] + row["quarantined_rows"]
        assert published[name].count() == row["published_rows"] and wh.quarantined(name).count() == row["quarantined_rows"]
        declared = {c.name: "string" if c.width else c.published for c in S.WAREHOUSE[name]}
        assert {f.name: f.dataType.simpleString() for f in published[name].schema} == {
            column: kind.replace("bigint", "bigint") for column, kind in declared.items()}
        missing = reduce(lambda a, b: a | b, (F.col(column).isNull() for column in S.required_columns(name)))
        assert published[name].where(missing).isEmpty()
        assert wh.quarantined(name).where(F.size(V.RULES) == 0).isEmpty()
        if name != "agg_daily_fraud_summary":
            assert row["built_rows"] == rebuilt[name].count()
    for child, column, parent, parent_column in S.WAREHOUSE_REFERENCES:
        parents = published[parent].select(F.col(parent_column).alias(column))
        assert published[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti").isEmpty()
    assert counts["fact_refunds"]["quarantined_rows"] > 0 and counts["dim_device"]["quarantined_rows"] > 0

    spark.sql("CREATE DATABASE IF NOT EXISTS valid_shop")
    W.register_tables(spark, root, "valid_shop")
    assert spark.catalog.getTable("valid_shop.dim_device").description == S.TABLE_COMMENTS["dim_device"]
    assert dict(spark.sql("DESCRIBE valid_shop.dim_device").select("col_name", "data_type").collect())["device_fingerprint"] == "varchar(64)"


def test_every_row_with_a_repeated_key_is_set_aside(spark):
    reviews = spark.createDataFrame(
        [(1, 1, 1, 20250101, None, 5, "web", True, False), (1, 1, 1, 20250101, None, 4, "web", True, False),
         (2, 1, 1, 20250101, 9, 6, "web", True, None), (3, 1, 1, 20250101, None, 3, "web", True, False)],
        ", ".join(f"{c.name} {c.built}" for c in S.WAREHOUSE["fact_reviews"]))
    one = lambda column: spark.createDataFrame([(1,)], f"{column} long")
    parents = {"dim_product": one("product_id"), "dim_customer": one("customer_id"), "dim_device": one("device_id"),
               "dim_date": spark.createDataFrame([(20250101,)], "date_id int")}
    found = {(row["review_id"], row["rating"]): set(row[V.RULES]) for row in V.judged("fact_reviews", reviews, parents).collect()}
    assert found == {(1, 5): {"unique:review_id"}, (1, 4): {"unique:review_id"}, (3, 3): set(),
                     (2, 6): {"range:rating", "not_null:is_flagged", "fk:device_key->dim_device.device_id"}}


def test_strict_run_without_violations_publishes_declared_types(spark, sf0001, monkeypatch):
    monkeypatch.setattr(W, "check_builds", lambda tables, src: {
        f"_check_{name}": lambda: spark.createDataFrame([], "table_name string, rule string, violations long") for name in W.CHECKS})
    few = Sources(spark, sf0001)
    few = few.with_tables(shop_orders=few.shop_orders.where("total_amount < 1000000"), products=few.products.where("base_price < 1000000"))
    root = tempfile.mkdtemp(prefix="strict-")
    W.warehouse_refresh(spark, few, root, strict=True)
    assert Warehouse(spark, root).read("fact_transactions").schema["net_amount"].dataType.simpleString() == "decimal(12,2)"


def test_incremental_refresh_equals_a_rebuild(spark, odd, rebuilt):
    src = Sources(spark, odd)
    late = F.col("customer_id") % 7 == 3  # customers who arrive after their orders, reviews and refunds
    new = {"customers": late, "shop_orders": F.col("order_id") % 5 == 0, "product_reviews": F.col("review_id") % 4 == 0,
           "refund_records": F.col("refund_id") % 3 == 0, "customer_devices": F.lit(False)}
    new |= {table: F.coalesce(F.col("order_id") % 5 == 0, F.lit(True)) for table in ("order_items", "payments", "shipments")}
    old = src.with_tables(**{table: src[table].where(~F.coalesce(is_new, F.lit(False))) for table, is_new in new.items()})
    batch = src.with_tables(**{table: src[table].where(F.coalesce(is_new, F.lit(False))) for table, is_new in new.items()})
    root = tempfile.mkdtemp(prefix="incremental-")
    W.warehouse_refresh(spark, old, root)
    merged = incremental.incremental_warehouse_refresh(spark, src, batch, root)
    after = {name: tables[1] for name, tables in merged.items()}
    assert_same_warehouse(after | {"dim_device": after["dim_device"].select("device_id", "device_fingerprint")},
                          rebuilt | {"dim_device": rebuilt["dim_device"].select("device_id", "device_fingerprint")})

    for name, column, natural in [("dim_customer", "customer_id", "source_customer_id"), ("dim_device", "device_id", "device_fingerprint"),
                                  ("fact_transactions", "transaction_id", "order_id")]:
        before, now = merged[name]
        assert now.select(column).distinct().count() == now.count()
        moved = before.alias("a").join(now.alias("b"), column).where(~F.col(f"a.{natural}").eqNullSafe(F.col(f"b.{natural}")))
        assert moved.isEmpty(), name
    kept = merged["fact_transactions"][0].join(after["fact_transactions"], "transaction_id", "left_semi").count()
    assert kept > 0.7 * merged["fact_transactions"][0].count()

    again = incremental.incremental_warehouse_refresh(spark, src, batch, root)
    for name, (before, now) in again.items():
        assert before.exceptAll(now).isEmpty() and now.exceptAll(before).isEmpty(), name


def test_batches_count_in_full_or_not_at_all(spark):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="batches-") + "/orders")
    assert table.append(spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")) == 2
    reversed_columns = spark.createDataFrame([("c", 3)], "name string, id int")
    assert table.append(reversed_columns, "monday") == 1 and table.append(reversed_columns, "monday") == 0
    assert table.append(reversed_columns.limit(0)) == 0
    stops = spark.range(4, 40, 1, 4).select("id", F.when(F.col("id") > 30, F.raise_error(F.lit("stopped midway"))).otherwise("x").alias("name"))
    with pytest.raises(Exception, match="stopped midway"):
        table.append(stops, "tuesday")
    assert rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(ValueError):
        table.append(spark.range(3))
