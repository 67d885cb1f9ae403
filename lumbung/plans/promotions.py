"""Price manipulation and promotion abuse.

The promo usage log delivers some rows twice verbatim (same ``usage_id``);
every count here is over distinct usages.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.sources.tables import Sources


def distinct_usages(src: Sources) -> DataFrame:
    """The promo usage log with each ``usage_id`` once (repeats are verbatim copies)."""
    return src.promo_usage.dropDuplicates(["usage_id"])


def suspicious_pricing(src: Sources, ratio: float = 0.5) -> DataFrame:
    """Order lines priced below ``ratio`` times the product's list price."""
    orders = src.shop_orders.select("order_id", "is_flagged")
    products = src.products.select("product_id", "base_price")
    lines = (src.order_items.select("order_item_id", "order_id", "product_id", "unit_price")
             .join(orders, "order_id").join(products, "product_id"))
    priced = lines.withColumn(
        "price_ratio", C.round_ratio("unit_price", "base_price", 4, "decimal(30,4)"))
    return (priced.where(F.col("price_ratio") < F.lit(ratio))
            .select("order_item_id", "order_id", "product_id", "unit_price", "base_price",
                    F.col("price_ratio").cast("decimal(10,4)").alias("price_ratio"), "is_flagged"))


def promo_abuse_per_user(src: Sources) -> DataFrame:
    """(promo, customer) pairs with more usages than the promo's per-user limit."""
    promos = (src.promo_codes.where(F.col("usage_limit_per_user").isNotNull())
              .select("promo_id", "promo_code", "usage_limit_per_user"))
    usage = distinct_usages(src).where(F.col("customer_id").isNotNull())
    per_user = usage.groupBy("promo_id", "customer_id").agg(
        F.count(F.lit(1)).alias("usages"),
        F.count_distinct("order_id").cast("long").alias("distinct_orders"),
        C.count_true("is_flagged").alias("flagged_usages"))
    joined = per_user.join(promos, "promo_id")
    return (joined.where(F.col("usages") > F.col("usage_limit_per_user"))
            .select("promo_id", "customer_id", "promo_code", "usages", "distinct_orders",
                    "usage_limit_per_user",
                    (F.col("usages") - F.col("usage_limit_per_user")).cast("long").alias("excess"),
                    "flagged_usages"))


def promo_usage_by_device(src: Sources, min_usages: int = 2) -> DataFrame:
    usage = distinct_usages(src).where(F.col("device_fingerprint").isNotNull())
    out = usage.groupBy("promo_id", "device_fingerprint").agg(
        F.count(F.lit(1)).alias("usages"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
        C.count_true("is_flagged").alias("flagged_usages"))
    return out.where(F.col("usages") >= min_usages)


def promo_total_limit(src: Sources) -> DataFrame:
    """Per promo code: distinct usages against its total limit, orders and discount given."""
    usages = distinct_usages(src).groupBy("promo_id").agg(F.count(F.lit(1)).alias("usages"))
    orders = (src.shop_orders.where(F.col("promo_id").isNotNull()).groupBy("promo_id")
              .agg(F.count(F.lit(1)).alias("orders"),
                   C.sum_or_zero(F.coalesce("discount_amount", F.lit(0))).alias("discount_total")))
    promos = src.promo_codes.select("promo_id", "promo_code", "usage_limit_total")
    joined = promos.join(usages, "promo_id", "left").join(orders, "promo_id", "left")
    usages_c = F.coalesce("usages", F.lit(0)).cast("long")
    return joined.select(
        "promo_id", "promo_code", "usage_limit_total", usages_c.alias("usages"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("discount_total", F.lit(0)).cast("decimal(25,2)").alias("discount_total"),
        F.when(F.col("usage_limit_total").isNotNull(), usages_c > F.col("usage_limit_total"))
        .alias("over_limit"))


def promo_outside_window(src: Sources) -> DataFrame:
    """Orders using a promo before its ``valid_from`` or after its ``valid_until``."""
    promos = src.promo_codes.select("promo_id", "valid_from", "valid_until")
    orders = src.shop_orders.where(F.col("promo_id").isNotNull()).select(
        "order_id", "promo_id", "order_date", "discount_amount", "is_flagged")
    joined = orders.join(promos, "promo_id")
    outside = (F.col("order_date") < F.col("valid_from")) | (F.col("order_date") > F.col("valid_until"))
    return joined.where(outside).select("order_id", "promo_id", "order_date", "valid_from",
                                        "valid_until", "discount_amount", "is_flagged")


def allowed_discount(total: Column, discount_type: Column, value: Column, max_discount: Column,
                     min_purchase: Column) -> Column:
    """The discount a promo allows on an order total; NULL for an unknown discount type.

    Below ``min_purchase`` nothing is allowed.  A percentage promo allows
    ``total * value / 100`` rounded half up to cents, a fixed one ``value``;
    either is capped by ``max_discount`` when that is set.
    """
    raw = (F.when(discount_type == "percentage",
                  F.round(total * value * F.lit(Decimal("0.01")), 2))
           .when(discount_type == "fixed", value))
    capped = F.when(max_discount.isNull(), raw).otherwise(F.least(raw, max_discount))
    below = min_purchase.isNotNull() & (total < min_purchase)
    return F.when(below & raw.isNotNull(), F.lit(Decimal("0"))).otherwise(capped).cast("decimal(25,2)")


def promo_discount_overrun(src: Sources) -> DataFrame:
    """Orders whose discount is larger than their promo code allows."""
    promos = src.promo_codes.select("promo_id", "discount_type", "discount_value",
                                    "max_discount", "min_purchase")
    orders = src.shop_orders.where(F.col("promo_id").isNotNull()).select(
        "order_id", "promo_id", "total_amount", "discount_amount", "is_flagged")
    j = orders.join(promos, "promo_id").withColumn(
        "allowed_discount", allowed_discount(F.col("total_amount"), F.col("discount_type"),
                                             F.col("discount_value"), F.col("max_discount"),
                                             F.col("min_purchase")))
    given = F.coalesce("discount_amount", F.lit(0))
    return (j.where(given > F.col("allowed_discount"))
            .select("order_id", "promo_id", "discount_type", "total_amount", "discount_amount",
                    "allowed_discount",
                    (given - F.col("allowed_discount")).cast("decimal(25,2)").alias("excess"),
                    "is_flagged"))


def promo_stacking(src: Sources) -> DataFrame:
    """Orders redeemed with two or more different promos of which at least one may not be combined.

    A promo may be combined only if ``can_stack`` is true.
    """
    promos = src.promo_codes.select("promo_id", C.is_true("can_stack").alias("stackable"))
    used = (src.order_promos.select("order_id", "promo_id").distinct().join(promos, "promo_id")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("promos"),
                                     F.count_if(~F.col("stackable")).alias("unstackable_promos"))
            .where("promos >= 2 AND unstackable_promos >= 1"))
    orders = src.shop_orders.select("order_id", "customer_id", "discount_amount", "net_amount", "is_flagged")
    return used.join(orders, "order_id").select(
        "order_id", "customer_id", "promos", "unstackable_promos", "discount_amount", "net_amount", "is_flagged")
