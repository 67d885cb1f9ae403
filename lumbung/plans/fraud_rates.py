"""Flagged shares sliced by customer profile, product category, place, payment channel and time.

Where a slice needs a join against a table keyed by a skewed column (the
customer of an order, the product of a line), the rows are aggregated per key
first: the partial aggregate shrinks a hot key to one row per task before the
shuffle, and only the small per-key aggregate is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.plans.extracts import category_names
from lumbung.sources.tables import Sources


def _order_measures(flag: str = "is_flagged", amount: str = "net_amount") -> list[Column]:
    flagged = C.is_true(flag)
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(flagged).cast("long").alias("flagged_orders"),
        C.sum_or_zero(amount).alias("net_amount"),
        C.sum_or_zero(amount, flagged).alias("flagged_net_amount"),
    ]


def _reaggregate() -> list[Column]:
    return [
        F.sum("orders").cast("long").alias("orders"),
        F.sum("flagged_orders").cast("long").alias("flagged_orders"),
        C.sum_or_zero("net_amount").alias("net_amount"),
        C.sum_or_zero("flagged_net_amount").alias("flagged_net_amount"),
    ]


def _with_rate(df: DataFrame, flagged: str = "flagged_orders", total: str = "orders") -> DataFrame:
    return df.withColumn("fraud_rate", C.flag_rate(flagged, total))


def fraud_rate_by_account_type(src: Sources) -> DataFrame:
    """Orders per account type of their customer; unknown customers fall in the NULL row."""
    per_customer = src.shop_orders.groupBy("customer_id").agg(*_order_measures())
    customers = src.customers.select("customer_id", "account_type")
    joined = per_customer.join(customers, "customer_id", "left")
    out = joined.groupBy("account_type").agg(*_reaggregate())
    return _with_rate(out).select("account_type", "orders", "flagged_orders", "net_amount",
                                  "flagged_net_amount", "fraud_rate")


def fraud_rate_by_province(src: Sources) -> DataFrame:
    out = (src.shop_orders.groupBy(F.col("shipping_province").alias("province"))
           .agg(*_order_measures()))
    return _with_rate(out)


def fraud_rate_by_category(src: Sources) -> DataFrame:
    """Order lines (of existing orders) per category and parent category."""
    orders = src.shop_orders.select("order_id", C.is_true("is_flagged").alias("_flag"))
    lines = src.order_items.select("order_id", "product_id", "subtotal").join(orders, "order_id")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_flag").cast("long").alias("flagged_lines"),
        C.sum_or_zero("subtotal").alias("subtotal"),
        C.sum_or_zero("subtotal", F.col("_flag")).alias("flagged_subtotal"))
    products = src.products.select("product_id", F.col("category_id").alias("_cat"))
    cats = category_names(src)
    joined = (per_product.join(products, "product_id", "left")
              .join(cats, F.col("_cat") == cats.category_id, "left"))
    out = joined.groupBy("category_name", "parent_category").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("flagged_lines").cast("long").alias("flagged_lines"),
        C.sum_or_zero("subtotal").alias("subtotal"),
        C.sum_or_zero("flagged_subtotal").alias("flagged_subtotal"))
    return out.withColumn("fraud_rate", C.flag_rate("flagged_lines", "lines"))


def fraud_rate_by_payment_channel(src: Sources) -> DataFrame:
    """Payments of existing orders per (method, provider)."""
    orders = src.shop_orders.select("order_id", C.is_true("is_flagged").alias("_order_flag"))
    pays = src.payments.join(orders, "order_id")
    out = pays.groupBy("payment_method", "payment_provider").agg(
        F.count(F.lit(1)).alias("payments"),
        C.count_true("is_flagged").alias("flagged_payments"),
        F.count_if("_order_flag").cast("long").alias("on_flagged_orders"),
        C.sum_or_zero("amount").alias("amount"))
    return out.select(
        "payment_method", "payment_provider",
        C.payment_type_category("payment_method").alias("payment_type_category"),
        "payments", "flagged_payments", "on_flagged_orders", "amount",
        C.flag_rate("on_flagged_orders", "payments").alias("fraud_rate"))


def _daily_orders(src: Sources) -> DataFrame:
    """Orders aggregated per calendar day: every time slice below re-aggregates these."""
    return (src.shop_orders.groupBy(F.to_date("order_date").alias("d"))
            .agg(*_order_measures()))


def fraud_calendar_rollup(src: Sources) -> DataFrame:
    """Year > quarter > month drill-down with subtotals and a grand total."""
    daily = _daily_orders(src).select(
        F.year("d").alias("year"), F.quarter("d").alias("quarter"), F.month("d").alias("month"),
        "orders", "flagged_orders", "net_amount", "flagged_net_amount")
    out = daily.rollup("year", "quarter", "month").agg(*_reaggregate())
    return _with_rate(out).select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"),
        "orders", "flagged_orders", "net_amount", "flagged_net_amount", "fraud_rate")


def fraud_weekend_holiday(src: Sources, holidays: list[int] | None = None) -> DataFrame:
    daily = _daily_orders(src).select(
        C.is_weekend("d").alias("is_weekend"), C.is_holiday("d", holidays).alias("is_holiday"),
        "orders", "flagged_orders", "net_amount", "flagged_net_amount")
    out = daily.groupBy("is_weekend", "is_holiday").agg(
        F.count(F.lit(1)).alias("days"), *_reaggregate())
    return _with_rate(out).select("is_weekend", "is_holiday", "days", "orders",
                                  "flagged_orders", "net_amount", "flagged_net_amount",
                                  "fraud_rate")


def monthly_fraud_trend(src: Sources) -> DataFrame:
    """Monthly share with the change from the closest earlier month that has orders.

    The window runs over one row per month, so its single partition is bounded
    by the calendar span, not by the data.
    """
    monthly = (src.shop_orders.groupBy(F.trunc("order_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    C.count_true("is_flagged").alias("flagged_orders"))
               .withColumn("fraud_rate", C.flag_rate("flagged_orders", "orders")))
    w = Window.orderBy("month")
    return monthly.select(
        "month", "orders", "flagged_orders", "fraud_rate",
        (F.col("fraud_rate") - F.lag("fraud_rate").over(w)).cast("decimal(6,4)")
        .alias("rate_change"),
        (F.col("orders") - F.lag("orders").over(w)).cast("long").alias("orders_change"))


def flag_consistency(src: Sources) -> DataFrame:
    """Combinations of order, payment, shipment and refund flags per order."""
    def any_flag(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(F.bool_or(C.is_true("is_flagged")).alias(name))

    orders = src.shop_orders.select("order_id", "net_amount",
                                    C.is_true("is_flagged").alias("order_flag"))
    joined = (orders.join(any_flag(src.payments, "payment_flag"), "order_id", "left")
              .join(any_flag(src.shipments, "shipment_flag"), "order_id", "left")
              .join(any_flag(src.refund_records, "refund_flag"), "order_id", "left"))
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c)
             for c in ("payment_flag", "shipment_flag", "refund_flag")]
    out = joined.select("order_flag", *flags, "net_amount")
    return out.groupBy("order_flag", "payment_flag", "shipment_flag", "refund_flag").agg(
        F.count(F.lit(1)).alias("orders"), C.sum_or_zero("net_amount").alias("net_amount"))


def fraud_rate_by_device_type(src: Sources) -> DataFrame:
    """Orders per type of the device that placed them (NULL: no or unknown device).

    The device type is the one the device dimension chose for the order's
    fingerprint; orders are first aggregated per fingerprint, so a widely
    shared device is one row before the join.
    """
    from lumbung.plans.dimensions import dim_device

    per_fp = src.shop_orders.groupBy("device_fingerprint").agg(*_order_measures())
    devices = dim_device(src).select("device_fingerprint", "device_type")
    joined = per_fp.join(devices, "device_fingerprint", "left")
    out = joined.groupBy("device_type").agg(*_reaggregate())
    return _with_rate(out)
