"""Refund and payment abuse: frequent and high-value refunders, over-refunds, double payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.sources.tables import Sources


def _per_customer_refunds(src: Sources) -> DataFrame:
    r = src.refund_records.where(F.col("customer_id").isNotNull())
    return r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        C.sum_or_zero("refund_amount").alias("refund_amount"),
        F.count_distinct("order_id").cast("long").alias("distinct_orders"),
        C.count_true("is_flagged").alias("flagged_refunds"))


def frequent_refunders_top_k(src: Sources, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most refunds (then the largest amount, then smallest id).

    ``orderBy(...).limit(k)`` plans as a top-k per partition followed by one
    merge of those candidates, so only ``k`` rows per partition move.
    """
    order = [F.col("refunds").desc(), F.col("refund_amount").desc(), F.col("customer_id").asc()]
    top = _per_customer_refunds(src).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "refunds", "refund_amount", "distinct_orders",
                      "flagged_refunds")


def refund_to_spend_ratio(src: Sources) -> DataFrame:
    refunds = _per_customer_refunds(src).select("customer_id", "refunds", "refund_amount")
    spent = (src.shop_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(C.sum_or_zero("net_amount").alias("spent")))
    joined = refunds.join(spent, "customer_id", "left").withColumn(
        "spent", F.coalesce("spent", F.lit(0)).cast("decimal(25,2)"))
    return joined.select("customer_id", "refunds", "refund_amount", "spent",
                         C.round_ratio("refund_amount", "spent", 4, "decimal(20,4)").alias("ratio"))


def refund_exceeds_order(src: Sources) -> DataFrame:
    """Orders whose non-rejected refunds add up to more than the order's net amount."""
    r = src.refund_records.where(~F.col("refund_status").eqNullSafe("rejected"))
    per_order = r.groupBy("order_id").agg(F.count(F.lit(1)).alias("refunds"),
                                          C.sum_or_zero("refund_amount").alias("refunded"))
    orders = src.shop_orders.select("order_id", "net_amount", "is_flagged")
    joined = per_order.join(orders, "order_id")
    return (joined.where(F.col("refunded") > F.col("net_amount"))
            .select("order_id", "net_amount", "refunds", "refunded",
                    (F.col("refunded") - F.col("net_amount")).cast("decimal(25,2)").alias("excess"),
                    "is_flagged"))


def duplicate_payments(src: Sources) -> DataFrame:
    """Orders with two or more successful payments."""
    ok = src.payments.where(F.col("payment_status") == "success")
    per_order = ok.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("successful_payments"),
        C.sum_or_zero("amount").alias("paid_total"),
        F.count_distinct("payment_method").cast("long").alias("methods"))
    orders = src.shop_orders.select("order_id", "net_amount", "is_flagged")
    joined = per_order.where(F.col("successful_payments") >= 2).join(orders, "order_id")
    return joined.select("order_id", "successful_payments", "paid_total", "net_amount", "methods",
                         "is_flagged")


def _hours(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double") / 3.6e9


def refund_processing_lag(src: Sources) -> DataFrame:
    """Request-to-processing time per refund category and status."""
    r = src.refund_records
    processed = F.col("processed_at").isNotNull()
    lag = F.when(processed, _hours("created_at", "processed_at"))
    return r.groupBy("refund_category", "refund_status").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count("processed_at").cast("long").alias("processed"),
        F.avg(lag).alias("avg_lag_hours"), F.max(lag).alias("max_lag_hours"),
        F.count_if(processed & (F.to_date("processed_at") == F.to_date("created_at")))
        .cast("long").alias("same_day"),
        C.count_true("is_flagged").alias("flagged"))


def delivery_disputes(src: Sources) -> DataFrame:
    """'Not received' refunds on orders with a shipment recorded as delivered."""
    delivered = (src.shipments.where(F.col("shipping_status") == "delivered").groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("delivered_shipments"),
                      F.max("delivered_at").alias("last_delivered_at"),
                      F.count("delivery_proof").cast("long").alias("proofs")))
    claims = src.refund_records.where(F.col("refund_category") == "not_received")
    joined = claims.join(delivered, "order_id")
    return joined.select("refund_id", "order_id", "customer_id", "refund_amount",
                         "delivered_shipments", "last_delivered_at", "proofs", "is_flagged")


def payment_failure_bursts(src: Sources, min_failed: int = 2) -> DataFrame:
    """Orders with at least ``min_failed`` failed payment attempts before their first success.

    Attempts are ordered by the payment's ``created_at``; an attempt without a
    time is not counted as before anything.  One grouped pass over payments.
    """
    p = src.payments
    first_ok = (p.where(F.col("payment_status") == "success").groupBy("order_id")
                .agg(F.min("created_at").alias("first_success_at")))
    failed = p.where(F.col("payment_status") == "failed").join(first_ok, "order_id")
    before = failed.where(F.col("created_at") < F.col("first_success_at"))
    out = before.groupBy("order_id", "first_success_at").agg(
        F.count(F.lit(1)).alias("failed_before_success"),
        F.count_distinct("payment_method").cast("long").alias("methods_tried"),
        F.min("created_at").alias("first_failed_at"))
    orders = src.shop_orders.select("order_id", "customer_id", "net_amount", "is_flagged")
    return (out.where(F.col("failed_before_success") >= min_failed).join(orders, "order_id")
            .select("order_id", "customer_id", "failed_before_success", "methods_tried",
                    "first_failed_at", "first_success_at",
                    F.timestamp_diff("SECOND", F.col("first_failed_at"), F.col("first_success_at"))
                    .cast("long").alias("seconds_to_success"),
                    "net_amount", "is_flagged"))


def refund_velocity(src: Sources, factor: int = 2, min_refunds: int = 2) -> DataFrame:
    """Customer-months whose refund requests exceed ``factor`` times the customer's earlier monthly mean.

    Requests are counted per (customer, calendar month of ``created_at``);
    the mean is over all months since the customer's first refund, quiet ones
    included, and compared in integers: refunds * prior_months > factor * prior_refunds.  The window runs over one row per customer-month, so even
    the customer with the most refunds has a partition bounded by the calendar.
    """
    r = src.refund_records.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    monthly = r.groupBy("customer_id", F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("refunds"), C.sum_or_zero("refund_amount").alias("refund_amount"))
    w = (Window.partitionBy("customer_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, -1))
    hist = monthly.select("*", F.months_between("month", F.min("month").over(w)).cast("long").alias("prior_months"),
                          F.coalesce(F.sum("refunds").over(w), F.lit(0)).cast("long")
                          .alias("prior_refunds"))
    rising = ((F.col("prior_months") >= 1) & (F.col("refunds") >= min_refunds)
              & (F.col("refunds") * F.col("prior_months") > F.col("prior_refunds") * factor))
    return hist.where(rising).select("customer_id", "month", "refunds", "refund_amount",
                                     F.col("prior_months").cast("long"), "prior_refunds")


def refund_clusters(src: Sources, days: int = 1, least: int = 2) -> DataFrame:
    """Runs of refunds to one account in which none came more than ``days`` times 24 hours after the one before.

    Refunds of one calendar day always belong together, so they are summed up
    first; even an account with very many refunds has a row for each day only.
    """
    keys = ["refund_to_account", "day"]
    refunds = (src.refund_records.where("refund_to_account IS NOT NULL AND created_at IS NOT NULL")
               .withColumn("day", F.to_date("created_at")))
    daily = refunds.groupBy(*keys).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("refunds"),
        F.sum("refund_amount").alias("amount"), C.count_true("is_flagged").alias("flagged"))
    account = Window.partitionBy("refund_to_account").orderBy("day")
    begins = F.col("first") > F.lag("last").over(account) + F.expr(f"INTERVAL {24 * days} HOURS")
    daily = (daily.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
             .withColumn("cluster", F.sum("begins").over(account)))
    cluster = ["refund_to_account", "cluster"]
    customers = (refunds.where("customer_id IS NOT NULL").select(*keys, "customer_id").distinct()
                 .join(daily.select(*keys, "cluster"), keys)
                 .groupBy(*cluster).agg(F.count_distinct("customer_id").alias("customers")))
    clusters = daily.groupBy(*cluster).agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("refunds").alias("refunds"),
        C.sum_or_zero("amount").alias("refund_amount"), F.sum("flagged").alias("flagged_refunds"))
    return clusters.where(F.col("refunds") >= least).join(customers, cluster, "left").select(
        "refund_to_account", "started_at", "ended_at", "refunds", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "refund_amount", "flagged_refunds")


def order_reconciliation(src: Sources) -> DataFrame:
    """Orders whose amounts differ between header, order lines and payments received.

    An order without items or without a completed payment has no such sum to
    compare with; that difference is NULL.
    """
    items = src.order_items.groupBy("order_id").agg(F.sum("subtotal").alias("items"))
    paid = (src.payments.where(F.col("payment_status").isin("success", "refunded"))
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))
    orders = src.shop_orders.join(items, "order_id", "left").join(paid, "order_id", "left")
    part = lambda name: F.coalesce(name, F.lit(0))
    differences = {
        "items_difference": F.col("total_amount") - F.col("items"),
        "net_difference": part("net_amount") - (part("total_amount") - part("discount_amount") + part("shipping_cost")),
        "paid_difference": F.col("paid") - F.col("net_amount"),
    }
    found = orders.select("order_id", *(d.cast("decimal(25,2)").alias(name) for name, d in differences.items()), "is_flagged")
    return found.where("items_difference != 0 OR net_difference != 0 OR paid_difference != 0")
