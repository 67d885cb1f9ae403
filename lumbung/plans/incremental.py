"""Bringing the warehouse up to date from a batch of new source rows.

Only what the batch touches is built again.  An order is touched when it, one
of its items, payments or shipments, or its customer is in the batch, so a
customer who arrives late also completes earlier orders.  Reviews and refunds
that were left out for want of a customer or product appear once it is there.
Rows keep the surrogate keys they have; new ones are numbered above them.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung import schemas as S
from lumbung.operators.keys import next_keys
from lumbung.plans import dimensions as D
from lumbung.plans import facts as FT
from lumbung.plans import summary as SM
from lumbung.plans import warehouse as W
from lumbung.sources.sinks import Warehouse
from lumbung.sources.tables import Sources, stored

# What tells the lines of an order apart in the published fact.
LINE = ["order_id", "product_key", "payment_key", "quantity", "unit_price"]
# The fact behind each part of the summary, and the column that tells which of its rows are touched.
PART_FACTS = {"transaction_fraud": ("fact_transactions", "order_id"), "fake_review": ("fact_reviews", "review_id"),
              "refund_abuse": ("fact_refunds", "refund_id")}


def ids(column: str, *tables: DataFrame) -> DataFrame:
    """The different values of a column of several tables."""
    return reduce(DataFrame.union, (table.select(column).where(F.col(column).isNotNull()) for table in tables)).distinct()


def touched_orders(src: Sources, batch: Sources) -> DataFrame:
    """Ids of the orders whose lines or keys the batch may change."""
    of_customers = src.shop_orders.join(ids("customer_id", batch.customers), "customer_id", "left_semi")
    touched = ids("order_id", batch.shop_orders, batch.order_items, batch.payments, batch.shipments, of_customers)
    return touched.join(src.shop_orders, "order_id", "left_semi")


def only(src: Sources, orders: DataFrame) -> Sources:
    """The source with only these orders and what belongs to them."""
    return src.with_tables(**{name: src[name].join(orders, "order_id", "left_semi")
                              for name in ("shop_orders", "order_items", "payments", "shipments")})


def same_places(orders: DataFrame, touched: DataFrame) -> DataFrame:
    """All orders to the places of the touched ones: an earlier one may have arrived that describes the place."""
    places = touched.where("shipping_city IS NOT NULL").select("shipping_city", F.col("shipping_province").alias("_province")).distinct()
    return orders.join(places, (orders.shipping_city == places.shipping_city) & orders.shipping_province.eqNullSafe(places._province), "left_semi")


def upsert(table: str, old: DataFrame, rows: DataFrame) -> DataFrame:
    """``old`` with ``rows`` in place of those with the same natural key; these keep their surrogate key."""
    key, natural = D.DIMENSION_KEYS[table]
    same = reduce(lambda a, b: a & b, (F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in natural))
    known = old.select(key, *natural).alias("old")
    rows = rows.alias("new").join(known, same, "left").select("new.*", f"old.{key}")
    untouched = old.alias("old").join(rows.select(*natural).alias("new"), same, "left_anti")
    return untouched.unionByName(next_keys(rows, key, natural, old)).select(*old.columns)


def dimension_plans(src: Sources, batch: Sources, touched: Sources, old: dict[str, DataFrame]) -> dict:
    return {
        "dim_date": lambda: old["dim_date"],
        "dim_customer": lambda: upsert("dim_customer", old["dim_customer"], D.customer_rows(batch.customers)),
        "dim_product": lambda: upsert("dim_product", old["dim_product"], D.product_rows(touched)),
        "dim_location": lambda: upsert("dim_location", old["dim_location"], D.location_rows(same_places(src.shop_orders, touched.shop_orders))),
        "dim_payment_method": lambda: upsert("dim_payment_method", old["dim_payment_method"], D.payment_method_rows(touched.payments)),
        "dim_device": lambda: D.upsert_devices(old["dim_device"], batch.customer_devices, batch.shop_orders, batch.product_reviews),
    }


def merged_transactions(old: DataFrame, touched: Sources, dims: FT.Dimensions) -> DataFrame:
    """The fact with the touched orders built again; a line that was there keeps its ``transaction_id``."""
    orders = ids("order_id", touched.shop_orders)
    rows = stored(FT.transaction_rows(touched, dims), "touched-lines")
    nth = lambda *order: F.row_number().over(Window.partitionBy(*LINE).orderBy(*order))  # equal lines of one order
    before = old.join(orders, "order_id", "left_semi").select("transaction_id", *LINE, nth("transaction_id").alias("nth")).alias("old")
    same = reduce(lambda a, b: a & b, (F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in [*LINE, "nth"]))
    rows = rows.withColumn("nth", nth(*FT.TRANSACTION_ORDER)).alias("new").join(before, same, "left").select("new.*", "old.transaction_id")
    numbered = next_keys(rows, "transaction_id", FT.TRANSACTION_ORDER, old)
    return old.join(orders, "order_id", "left_anti").unionByName(numbered.select(*old.columns))


def merged(old: DataFrame, key: str, touched: DataFrame, rebuilt: DataFrame) -> DataFrame:
    return old.join(touched.select(key), key, "left_anti").select(*old.columns).unionByName(rebuilt.select(*old.columns))


def merged_summary(old: dict[str, DataFrame], new: dict[str, DataFrame], touched: dict[str, DataFrame]) -> DataFrame:
    """The summary with the days built again on which a touched fact row lies or lay."""
    summary = old["agg_daily_fraud_summary"]
    days, facts = [], {}
    for part, (name, key) in PART_FACTS.items():
        changed = [table.join(touched[name], key, "left_semi").select("date_key") for table in (old[name], new[name])]
        day = changed[0].union(changed[1]).distinct()
        facts[name] = new[name].alias("f").join(day.alias("d"), F.col("f.date_key").eqNullSafe(F.col("d.date_key")), "left_semi")
        days.append(day.withColumn("fraud_type", F.lit(part)))
    day = reduce(DataFrame.union, days).alias("d")
    again = SM.daily_fraud_summary(*(facts[name] for name in W.FACTS), new["dim_location"], new["dim_customer"])
    same = F.col("s.date_key").eqNullSafe(F.col("d.date_key")) & (F.col("s.fraud_type") == F.col("d.fraud_type"))
    return summary.alias("s").join(day, same, "left_anti").unionByName(again)


def incremental_warehouse_refresh(spark: SparkSession, src: Sources, batch: Sources, root: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Merge ``batch`` into the warehouse published under ``root`` and publish the result, all tables at once.

    ``src`` is the whole source with the batch in it, ``batch`` the new rows
    alone.  Merging a batch again changes nothing.  A known device keeps its
    row.  Returns each table as it was and as it is.
    """
    wh, run_id = Warehouse(spark, root), W.new_run_id()
    old = {name: wh.read(name) for name in S.WAREHOUSE_TABLES}
    orders = stored(touched_orders(src, batch), "touched-orders")
    touched = only(src, orders)
    new = W.steps(wh, run_id, dimension_plans(src, batch, touched, old))
    dims = FT.Dimensions(src, **{name: new[name] for name in W.DIMENSIONS[1:]})

    customers = ids("customer_id", batch.customers)
    products = (new["dim_product"].join(old["dim_product"], "source_product_id", "left_anti")
                .select(F.col("source_product_id").alias("product_id")))
    reviews = src.product_reviews
    reviews = stored(reduce(DataFrame.union, [
        batch.product_reviews.select("review_id"), reviews.join(customers, "customer_id", "left_semi").select("review_id"),
        reviews.join(products, "product_id", "left_semi").select("review_id")]).distinct(), "touched-reviews")
    refunds = src.refund_records
    refunds = stored(reduce(DataFrame.union, [
        batch.refund_records.select("refund_id"), refunds.join(customers, "customer_id", "left_semi").select("refund_id"),
        refunds.join(orders, "order_id", "left_semi").select("refund_id")]).distinct(), "touched-refunds")
    some = src.with_tables(product_reviews=src.product_reviews.join(reviews, "review_id", "left_semi"),
                           refund_records=src.refund_records.join(refunds, "refund_id", "left_semi"))
    new |= W.steps(wh, run_id, {
        "fact_transactions": partial(merged_transactions, old["fact_transactions"], touched, dims),
        "fact_reviews": lambda: merged(old["fact_reviews"], "review_id", reviews, FT.fact_reviews(some, dims)),
        "fact_refunds": lambda: merged(old["fact_refunds"], "refund_id", refunds, FT.fact_refunds(some, dims)),
    })
    touched_rows = {"fact_transactions": orders, "fact_reviews": reviews, "fact_refunds": refunds}
    new |= W.steps(wh, run_id, {"agg_daily_fraud_summary": partial(merged_summary, old, new, touched_rows)})
    wh.publish(run_id)
    return {name: (old[name], new[name]) for name in S.WAREHOUSE_TABLES}
