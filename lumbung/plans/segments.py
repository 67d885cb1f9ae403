"""Segments of orders in which fraud is concentrated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.sources.tables import Sources

ATTRIBUTES = ["account_type", "shipping_province", "payment_method", "category_id", "weekend"]


def fraud_segments(src: Sources, least_orders: int = 50, least_lift: int = 2) -> DataFrame:
    """Combinations of up to five attributes whose orders are flagged at least ``least_lift`` times as often as all orders.

    An attribute that a segment leaves open is NULL.  An order has all payment
    methods of its payments and all categories of its lines, but counts once in
    a segment.  Orders with the same attributes are counted before they are
    dealt out to their segments.
    """
    methods = src.payments.groupBy("order_id").agg(F.sort_array(F.collect_set("payment_method")).alias("payment_method"))
    categories = (src.order_items.select("order_id", "product_id").join(src.products.select("product_id", "category_id"), "product_id")
                  .groupBy("order_id").agg(F.sort_array(F.collect_set("category_id")).alias("category_id")))
    orders = (src.shop_orders.select("order_id", "customer_id", "shipping_province", C.is_weekend("order_date").alias("weekend"),
                                     C.is_true("is_flagged").alias("flagged"))
              .join(methods, "order_id", "left").join(categories, "order_id", "left")
              .join(src.customers.select("customer_id", "account_type"), "customer_id", "left"))
    alike = orders.groupBy(*ATTRIBUTES).agg(F.count("*").alias("orders"), F.count_if("flagged").alias("flagged_orders"))

    def or_open(name: str) -> Column:
        """The values of an attribute, each once, and NULL for leaving it open."""
        several = name in ("payment_method", "category_id")
        values = F.coalesce(F.col(name), F.array()) if several else F.array(name)
        return F.array_distinct(F.concat(values, F.array(F.lit(None))))

    for name in ATTRIBUTES:
        alike = alike.withColumn(name, F.explode(or_open(name)))
    counts = alike.groupBy(*ATTRIBUTES).agg(F.sum("orders").alias("orders"), F.sum("flagged_orders").alias("flagged_orders"))

    everything, flagged = src.shop_orders.agg(F.count("*"), F.count_if(C.is_true("is_flagged"))).first()
    if not flagged:
        counts = counts.limit(0)  # no rate to compare with
    whole = lambda value: F.lit(value).cast("decimal(19,0)")
    lifted = F.col("flagged_orders") * whole(everything) >= F.col("orders") * whole(flagged * least_lift)  # exact at the limit
    rate = F.col("flagged_orders") / F.col("orders")
    return (counts.where(F.coalesce(*(F.col(name).cast("string") for name in ATTRIBUTES)).isNotNull())
            .where((F.col("orders") >= least_orders) & lifted)
            .select(*ATTRIBUTES, "orders", "flagged_orders", rate.alias("fraud_rate"),
                    (rate / F.lit(flagged / max(everything, 1))).alias("lift")))
