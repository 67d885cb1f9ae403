"""Links between accounts, devices, addresses and places; order shape and timing anomalies.

Counts of distinct customers per shared token are two-level aggregates
(distinct (token, customer) pairs first), so a device or account shared by a
large share of all customers never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.graph import connected_components
from lumbung.sources.tables import Sources

# Surrounding white space, Unicode-aware (Java's \s alone is ASCII-only).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def trim_space(c: str | Column) -> Column:
    return F.regexp_replace(C.col(c), _EDGE_SPACE, "")


def normalize_city(c: str | Column) -> Column:
    """Trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(trim_space(c), _INNER_SPACE, " "))


def _order_counts(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(F.count(F.lit(1)).alias("orders"),
                                   C.count_true("is_flagged").alias("flagged_orders"))


def shared_devices(src: Sources, min_customers: int = 2) -> DataFrame:
    """Fingerprints linked to two or more distinct customers by orders or the registry."""
    orders = src.shop_orders.select("device_fingerprint", "customer_id", "is_flagged")
    registry = src.customer_devices.select("device_fingerprint", "customer_id")
    links = (orders.select("device_fingerprint", "customer_id").unionByName(registry)
             .where(F.col("device_fingerprint").isNotNull() & F.col("customer_id").isNotNull())
             .distinct())
    shared = (links.groupBy("device_fingerprint").agg(F.count(F.lit(1)).alias("customers"))
              .where(F.col("customers") >= min_customers))
    order_counts = _order_counts(orders.where(F.col("device_fingerprint").isNotNull()),
                                 "device_fingerprint")
    registry_rows = registry.groupBy("device_fingerprint").agg(
        F.count(F.lit(1)).alias("registry_rows"))
    out = (shared.join(order_counts, "device_fingerprint", "left")
           .join(registry_rows, "device_fingerprint", "left"))
    return out.select("device_fingerprint", "customers",
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("flagged_orders", F.lit(0)).cast("long").alias("flagged_orders"),
                      F.coalesce("registry_rows", F.lit(0)).cast("long").alias("registry_rows"))


def shared_subnets(src: Sources, min_customers: int = 2) -> DataFrame:
    orders = (src.shop_orders.where(F.col("ip_address").isNotNull())
              .select(C.ip_prefix("ip_address").alias("ip_prefix"), "customer_id", "is_flagged"))
    out = orders.groupBy("ip_prefix").agg(
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count(F.lit(1)).alias("orders"), C.count_true("is_flagged").alias("flagged_orders"))
    return (out.where(F.col("customers") >= min_customers)
            .withColumn("fraud_rate", C.flag_rate("flagged_orders", "orders")))


def shared_bank_accounts(src: Sources, min_customers: int = 2) -> DataFrame:
    """Accounts tied to two or more customers through profiles or refund destinations."""
    profiles = src.customers.where(F.col("bank_account").isNotNull()).select(
        F.col("bank_account").alias("account"), "customer_id")
    refunds = src.refund_records.where(F.col("refund_to_account").isNotNull()).select(
        F.col("refund_to_account").alias("account"), "customer_id", "refund_amount", "is_flagged")
    links = (profiles.unionByName(refunds.select("account", "customer_id"))
             .where(F.col("customer_id").isNotNull()).distinct())
    shared = (links.groupBy("account").agg(F.count(F.lit(1)).alias("customers"))
              .where(F.col("customers") >= min_customers))
    profile_counts = profiles.groupBy("account").agg(
        F.count_distinct("customer_id").cast("long").alias("profile_customers"))
    refund_counts = refunds.groupBy("account").agg(
        F.count(F.lit(1)).alias("refunds"), C.sum_or_zero("refund_amount").alias("refund_amount"),
        C.count_true("is_flagged").alias("flagged_refunds"))
    out = (shared.join(profile_counts, "account", "left").join(refund_counts, "account", "left"))
    return out.select(
        "account", "customers",
        F.coalesce("profile_customers", F.lit(0)).cast("long").alias("profile_customers"),
        F.coalesce("refunds", F.lit(0)).cast("long").alias("refunds"),
        F.coalesce("refund_amount", F.lit(0)).cast("decimal(25,2)").alias("refund_amount"),
        F.coalesce("flagged_refunds", F.lit(0)).cast("long").alias("flagged_refunds"))


def device_velocity(src: Sources, min_customers: int = 2) -> DataFrame:
    """Fingerprint-days on which one device ordered for several customers."""
    o = src.shop_orders.where(F.col("device_fingerprint").isNotNull())
    out = o.groupBy("device_fingerprint", F.to_date("order_date").alias("order_day")).agg(
        F.count_distinct("customer_id").cast("long").alias("customers"),
        F.count(F.lit(1)).alias("orders"), C.count_true("is_flagged").alias("flagged_orders"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return out.where(F.col("customers") >= min_customers)


def ring_edges(src: Sources) -> DataFrame:
    """(customer, token) links: devices from orders and the registry, bank accounts."""
    def edges(df: DataFrame, token: str, kind: str) -> DataFrame:
        return (df.where(F.col(token).isNotNull() & F.col("customer_id").isNotNull())
                .select(F.col("customer_id").alias("node"),
                        F.concat(F.lit(kind), F.col(token)).alias("token")))
    return (edges(src.shop_orders, "device_fingerprint", "d:")
            .unionByName(edges(src.customer_devices, "device_fingerprint", "d:"))
            .unionByName(edges(src.customers, "bank_account", "a:"))
            .unionByName(edges(src.refund_records, "refund_to_account", "a:")))


def fraud_ring_components(src: Sources, min_size: int = 2) -> DataFrame:
    """Customers in components of at least ``min_size`` linked by shared devices or accounts."""
    comp = connected_components(ring_edges(src))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    flagged = (src.shop_orders.where(C.is_true("is_flagged")).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("_f")))
    members = (comp.join(sizes, "component").where(F.col("component_size") >= min_size)
               .join(flagged, comp.node == flagged.customer_id, "left"))
    per_comp = members.groupBy("component").agg(
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("flagged_orders"))
    out = members.select("node", "component", "component_size").join(per_comp, "component")
    return out.select(F.col("node").alias("customer_id"), F.col("component").alias("component_id"),
                      F.col("component_size").cast("long"), "flagged_orders")


def geo_mismatch(src: Sources) -> DataFrame:
    """Orders shipped to a city other than the customer's home city (case and edge space ignored)."""
    orders = src.shop_orders.where(F.col("shipping_city").isNotNull()).select(
        "order_id", "customer_id", "shipping_city", "net_amount", "is_flagged")
    customers = src.customers.where(F.col("city").isNotNull()).select(
        "customer_id", F.col("city").alias("home_city"))
    joined = orders.join(customers, "customer_id")
    differ = F.lower(trim_space("home_city")) != F.lower(trim_space("shipping_city"))
    return joined.where(differ).select("order_id", "customer_id", "home_city", "shipping_city",
                                       "net_amount", "is_flagged")


def new_account_orders(src: Sources, days: int = 7) -> DataFrame:
    """Orders placed within ``days`` days after the customer registered."""
    customers = src.customers.where(F.col("registered_at").isNotNull()).select(
        "customer_id", "registered_at")
    joined = src.shop_orders.select("order_id", "customer_id", "order_date", "net_amount",
                                    "is_flagged").join(customers, "customer_id")
    window_end = F.col("registered_at") + F.expr(f"INTERVAL {days} DAYS")
    inside = (F.col("order_date") >= F.col("registered_at")) & (F.col("order_date") < window_end)
    return joined.where(inside).select(
        "order_id", "customer_id", "registered_at", "order_date",
        F.timestamp_diff("SECOND", F.col("registered_at"), F.col("order_date"))
        .cast("long").alias("seconds_since_registration"),
        "net_amount", "is_flagged")


def city_name_variants(src: Sources) -> DataFrame:
    """Normalised city names written in two or more raw spellings across orders and customers."""
    o = src.shop_orders.where(F.col("shipping_city").isNotNull()).select(
        F.col("shipping_city").alias("raw"), F.lit(1).alias("_o"), F.lit(0).alias("_c"))
    c = src.customers.where(F.col("city").isNotNull()).select(
        F.col("city").alias("raw"), F.lit(0).alias("_o"), F.lit(1).alias("_c"))
    per_raw = o.unionByName(c).groupBy("raw").agg(F.sum("_o").alias("o"), F.sum("_c").alias("c"))
    out = per_raw.groupBy(normalize_city("raw").alias("normalized_city")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("o").cast("long").alias("order_rows"),
        F.sum("c").cast("long").alias("customer_rows"))
    return out.where(F.col("spellings") >= 2)


def late_arriving_orders(src: Sources, hours: int = 24) -> DataFrame:
    o = src.shop_orders
    lag = F.timestamp_diff("SECOND", F.col("order_date"), F.col("created_at")).cast("long")
    late = F.col("created_at") > F.col("order_date") + F.expr(f"INTERVAL {hours} HOURS")
    return o.where(late).select("order_id", "order_date", "created_at", lag.alias("lag_seconds"),
                                "is_flagged")


def order_completeness(src: Sources) -> DataFrame:
    """Per order: items, payments (and successful ones), shipments, refunds and fact rows."""
    def count_by_order(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
    pays = src.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("payment_status") == "success").cast("long").alias("successful_payments"))
    joined = (src.shop_orders.select("order_id")
              .join(count_by_order(src.order_items, "items"), "order_id", "left")
              .join(pays, "order_id", "left")
              .join(count_by_order(src.shipments, "shipments"), "order_id", "left")
              .join(count_by_order(src.refund_records, "refunds"), "order_id", "left"))
    z = {c: F.coalesce(c, F.lit(0)).cast("long")
         for c in ("items", "payments", "successful_payments", "shipments", "refunds")}
    one = F.lit(1).cast("long")
    return joined.select(
        "order_id", *[z[c].alias(c) for c in z],
        (F.greatest(z["items"], one) * F.greatest(z["payments"], one)
         * F.greatest(z["shipments"], one)).alias("fact_rows"))


def customer_risk_profile(src: Sources) -> DataFrame:
    """Per customer: orders, flags, spend, refunds, refunds to other accounts, devices, reviews."""
    customers = src.customers.select("customer_id", "bank_account")
    orders = src.shop_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), C.count_true("is_flagged").alias("flagged_orders"),
        C.sum_or_zero("net_amount").alias("net_spent"),
        F.count_distinct("device_fingerprint").cast("long").alias("devices"))
    refunds = (src.refund_records.select("customer_id", "refund_amount", "refund_to_account")
               .join(customers, "customer_id")
               .groupBy("customer_id").agg(
                   F.count(F.lit(1)).alias("refunds"),
                   C.sum_or_zero("refund_amount").alias("refund_amount"),
                   F.count_if(F.col("refund_to_account") != F.col("bank_account")).cast("long")
                   .alias("refunds_to_other_account")))
    reviews = src.product_reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"), C.count_true("is_flagged").alias("flagged_reviews"))
    joined = (customers.select("customer_id").join(orders, "customer_id", "left")
              .join(refunds, "customer_id", "left").join(reviews, "customer_id", "left"))
    counts = ["orders", "flagged_orders", "refunds", "refunds_to_other_account", "devices",
              "reviews", "flagged_reviews"]
    z = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts}
    m = {c: F.coalesce(c, F.lit(0)).cast("decimal(25,2)").alias(c)
         for c in ("net_spent", "refund_amount")}
    return joined.select("customer_id", z["orders"], z["flagged_orders"], m["net_spent"],
                         z["refunds"], m["refund_amount"], z["refunds_to_other_account"],
                         z["devices"], z["reviews"], z["flagged_reviews"])
