"""Orders seen against what the shop knew just before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.operators.earlier import with_earlier
from lumbung.sources.tables import Sources


def order_risk_features(src: Sources) -> DataFrame:
    """Every order with the past of its customer and device up to, not including, its own instant.

    No later row affects these features, so a model trained on them sees what
    it will see when it scores a new order.
    """
    orders = src.shop_orders.select("order_id", "customer_id", "order_date", "net_amount", "device_fingerprint", "is_flagged")
    at = lambda time: (F.col("customer_id"), F.col(time).alias("order_date"))
    one = F.lit(1).cast("long")
    events = (orders.select(*at("order_date"), one.alias("past_orders"), F.col("net_amount").alias("past_spent"),
                            F.col("order_date").alias("last_order_at"))
              .unionByName(src.refund_records.select(*at("created_at"), one.alias("past_refunds")), allowMissingColumns=True)
              .unionByName(src.profile_changes.select(*at("changed_at"), F.col("changed_at").alias("last_change_at")),
                           allowMissingColumns=True))
    known = with_earlier(orders, events, "customer_id", "order_date", {
        "past_orders": F.sum, "past_spent": F.sum, "last_order_at": F.max, "past_refunds": F.sum, "last_change_at": F.max})

    # A customer counts for a device from their first order with it on.
    first = (orders.where("customer_id IS NOT NULL AND device_fingerprint IS NOT NULL")
             .groupBy("customer_id", "device_fingerprint").agg(F.min("order_date").alias("first_use")))
    users = first.select("device_fingerprint", F.col("first_use").alias("order_date"), one.alias("users"))
    seen = (with_earlier(known, users, "device_fingerprint", "order_date", {"users": F.sum})
            .join(first, ["customer_id", "device_fingerprint"], "left")
            .withColumn("known_device", F.coalesce(F.col("first_use") < F.col("order_date"), F.lit(False))))
    none = F.lit(0).cast("long")
    return seen.select(
        "order_id", "customer_id", F.coalesce("past_orders", none).alias("past_orders"),
        F.coalesce("past_spent", none).cast("decimal(25,2)").alias("past_spent"), "last_order_at",
        F.coalesce("past_refunds", none).alias("past_refunds"), "last_change_at", "known_device",
        (F.coalesce("users", none) - F.col("known_device").cast("long")).alias("device_customers"), "is_flagged")


def unusual_purchases(src: Sources, least_orders: int = 3, times: int = 5) -> DataFrame:
    """Orders worth over ``times`` the customer's dearest earlier order, or with over ``times`` the pieces of the largest.

    Customers with fewer than ``least_orders`` earlier orders have no habit yet to compare with.
    """
    pieces = src.order_items.groupBy("order_id").agg(F.sum("quantity").alias("pieces"))
    orders = (src.shop_orders.where("customer_id IS NOT NULL").join(pieces, "order_id", "left")
              .select("order_id", "customer_id", "order_date", "net_amount", F.coalesce("pieces", F.lit(0)).alias("pieces"), "is_flagged"))
    events = orders.select("customer_id", "order_date", F.lit(1).cast("long").alias("earlier_orders"),
                           F.col("net_amount").alias("highest_amount_before"), F.col("pieces").alias("highest_pieces_before"))
    past = with_earlier(orders, events, "customer_id", "order_date", {
        "earlier_orders": F.sum, "highest_amount_before": F.max, "highest_pieces_before": F.max})
    larger = (F.col("net_amount") > times * F.col("highest_amount_before")) | (F.col("pieces") > times * F.col("highest_pieces_before"))
    return past.where((F.col("earlier_orders") >= least_orders) & larger).select(
        "order_id", "customer_id", "earlier_orders", "net_amount", "highest_amount_before", "pieces", "highest_pieces_before", "is_flagged")
