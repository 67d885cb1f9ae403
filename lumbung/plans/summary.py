"""The daily fraud summary: transaction, review and refund shares per day and city.

Each part is one grouped aggregate (partial aggregation before the shuffle),
and the published table is their union, written in one step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.plans.facts import Dimensions, fact_refunds, fact_reviews
from lumbung.sources.tables import Sources

SUMMARY_COLUMNS = ["date_key", "city", "fraud_type", "total_transactions",
                   "flagged_transactions", "total_amount", "fraud_amount", "fraud_rate"]


# Wider than the published column, so that a sum that is too large is reported by the width check.
AMOUNT = "decimal(25,2)"


def _measures(flag: str, amount: Column | None) -> list[Column]:
    flagged = C.is_true(flag)
    zero = F.lit(Decimal("0.00")).cast(AMOUNT)
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(flagged).cast("long").alias("flagged_transactions"),
        (F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT) if amount is not None
         else zero).alias("total_amount"),
        (F.coalesce(F.sum(F.when(flagged, amount)), F.lit(0)).cast(AMOUNT)
         if amount is not None else zero).alias("fraud_amount"),
    ]


def _finish(grouped: DataFrame, fraud_type: str) -> DataFrame:
    return grouped.select(
        "date_key", "city", F.lit(fraud_type).alias("fraud_type"), "total_transactions",
        "flagged_transactions", "total_amount", "fraud_amount",
        C.flag_rate("flagged_transactions", "total_transactions").alias("fraud_rate"))


def transaction_summary(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per date and shipping city over fact rows; same-named cities in two provinces merge."""
    loc = dim_location.select(F.col("location_id").alias("location_key"), "city")
    joined = fact.join(loc, "location_key", "inner")
    g = joined.groupBy("date_key", "city").agg(*_measures("is_flagged", F.col("net_amount")))
    return _finish(g, "transaction_fraud")


def review_summary(fact: DataFrame) -> DataFrame:
    """Per review date over all cities; amounts are 0."""
    g = (fact.groupBy("date_key").agg(*_measures("is_flagged", None))
         .withColumn("city", F.lit("ALL")))
    return _finish(g, "fake_review")


def refund_summary(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per processing date and the customer's home city ('Unknown' when missing)."""
    cust = dim_customer.select(F.col("customer_id").alias("customer_key"),
                               F.coalesce("city", F.lit("Unknown")).alias("city"))
    joined = fact.join(cust, "customer_key", "inner")
    g = joined.groupBy("date_key", "city").agg(*_measures("is_flagged", F.col("refund_amount")))
    return _finish(g, "refund_abuse")


def daily_fraud_summary(transactions: DataFrame, reviews: DataFrame, refunds: DataFrame,
                        dim_location: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """All three summaries in one table, each row tagged with its fraud type."""
    return (transaction_summary(transactions, dim_location)
            .unionByName(review_summary(reviews))
            .unionByName(refund_summary(refunds, dim_customer)))


def summary_transaction_fraud(src: Sources) -> DataFrame:
    """``transaction_summary`` straight from the sources.

    An order has a fact row for each combination of its items, payments and
    shipments, all with the same amount and flag, so their number is enough
    and the rows themselves are never made.
    """
    orders = src.shop_orders.where(F.col("shipping_city").isNotNull()).select(
        "order_id", C.date_key("order_date").alias("date_key"), F.col("shipping_city").alias("city"),
        "net_amount", C.is_true("is_flagged").alias("flagged"), F.lit(1).cast("long").alias("rows"))
    for lines in (src.order_items, src.payments, src.shipments):
        counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
        orders = (orders.join(counts, "order_id", "left")
                  .withColumn("rows", F.col("rows") * F.coalesce("lines", F.lit(1))).drop("lines"))
    amount = F.col("net_amount") * F.col("rows").cast("decimal(18,0)")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return _finish(orders.groupBy("date_key", "city").agg(
        total(F.col("rows")).alias("total_transactions"),
        total(F.when(F.col("flagged"), F.col("rows"))).alias("flagged_transactions"),
        total(amount).cast(AMOUNT).alias("total_amount"),
        total(F.when(F.col("flagged"), amount)).cast(AMOUNT).alias("fraud_amount")), "transaction_fraud")


def summary_fake_review(src: Sources) -> DataFrame:
    return review_summary(fact_reviews(src))


def summary_refund_abuse(src: Sources) -> DataFrame:
    dims = Dimensions(src)
    return refund_summary(fact_refunds(src, dims), dims.dim_customer)


def agg_daily_fraud_summary(src: Sources) -> DataFrame:
    dims = Dimensions(src)
    return (summary_transaction_fraud(src)
            .unionByName(review_summary(fact_reviews(src, dims)))
            .unionByName(refund_summary(fact_refunds(src, dims), dims.dim_customer)))


def summary_transaction_fraud_by_order(src: Sources) -> DataFrame:
    """Per date and shipping city counting each order once (not once per line combination)."""
    orders = (src.shop_orders.where(F.col("shipping_city").isNotNull())
              .select(C.date_key("order_date").alias("date_key"),
                      F.col("shipping_city").alias("city"), "net_amount", "is_flagged"))
    g = orders.groupBy("date_key", "city").agg(*_measures("is_flagged", F.col("net_amount")))
    return _finish(g, "transaction_fraud")
