"""The three warehouse facts.

``fact_transactions`` resolves every dimension key on the narrow table that
carries it (customer, location and device on the order, product on the item,
payment method on the payment) before the order is multiplied by its items,
payments and shipments.  The multiplied rows are then written once, and
shuffled by a hash bucket of the line key to number ``transaction_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.keys import dense_key, lookup
from lumbung.plans import dimensions as D
from lumbung.plans.extracts import extract_refunds
from lumbung.sources.tables import Sources

FACT_TRANSACTION_COLUMNS = [
    "transaction_id", "order_id", "customer_key", "product_key", "date_key", "location_key",
    "payment_key", "device_key", "quantity", "unit_price", "total_amount", "discount_amount",
    "shipping_cost", "net_amount", "has_promo", "promo_id", "is_flagged",
]
FACT_REVIEW_COLUMNS = ["review_id", "product_key", "customer_key", "date_key", "device_key",
                       "rating", "review_source", "is_verified", "is_flagged"]
FACT_REFUND_COLUMNS = ["refund_id", "order_id", "customer_key", "date_key", "payment_key",
                       "refund_amount", "refund_category", "refund_reason",
                       "refund_to_different_account", "is_flagged"]


class Dimensions:
    """The dimensions a fact build looks keys up in; built from ``src`` unless supplied."""

    def __init__(self, src: Sources, **built: DataFrame):
        self.src = src
        self._built = dict(built)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._built:
            builder = getattr(D, name)
            self._built[name] = builder(self.src)
        return self._built[name]


def transaction_rows(src: Sources, dims: Dimensions) -> DataFrame:
    """Fact rows before numbering, with the line's item, payment and shipment ids."""
    o = src.shop_orders.select("order_id", "customer_id", "order_date", "total_amount",
                      "discount_amount", "shipping_cost", "net_amount", "promo_id",
                      "shipping_city", "shipping_province", "device_fingerprint", "is_flagged")
    o = lookup(o, dims.dim_customer, [("customer_id", "source_customer_id")], "customer_id",
               "customer_key")
    o = lookup(o, dims.dim_location, [("shipping_city", "city"), ("shipping_province", "province")],
               "location_id", "location_key", null_safe=True)
    o = lookup(o, dims.dim_device, [("device_fingerprint", "device_fingerprint")], "device_id",
               "device_key")
    items = src.order_items.select("order_item_id", "order_id", "product_id", "quantity",
                                   "unit_price")
    items = lookup(items, dims.dim_product, [("product_id", "source_product_id")], "product_id",
                   "product_key").drop("product_id")
    pays = src.payments.select("payment_id", "order_id", "payment_method", "payment_provider")
    pays = lookup(pays, dims.dim_payment_method,
                  [("payment_method", "payment_method"), ("payment_provider", "payment_provider")],
                  "payment_method_id", "payment_key", null_safe=True)
    pays = pays.select("payment_id", "order_id", "payment_key")
    ships = src.shipments.select("shipment_id", "order_id")
    return line_columns(o.join(items, "order_id", "left").join(pays, "order_id", "left")
                        .join(ships, "order_id", "left"))


def extract_rows(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """The same rows from a staged transaction extract, whose lines are joined already."""
    for dim, on, key, alias in (
            (dims.dim_customer, [("customer_id", "source_customer_id")], "customer_id", "customer_key"),
            (dims.dim_location, [("shipping_city", "city"), ("shipping_province", "province")], "location_id", "location_key"),
            (dims.dim_device, [("device_fingerprint", "device_fingerprint")], "device_id", "device_key"),
            (dims.dim_product, [("product_id", "source_product_id")], "product_id", "product_key"),
            (dims.dim_payment_method, [("payment_method", "payment_method"), ("payment_provider", "payment_provider")],
             "payment_method_id", "payment_key")):
        lines = lookup(lines, dim, on, key, alias, null_safe=len(on) > 1)
    return line_columns(lines.withColumn("payment_key", F.when(F.col("payment_id").isNotNull(), F.col("payment_key"))))


def line_columns(lines: DataFrame) -> DataFrame:
    """Fact columns of joined lines; an order without items counts as one piece at its total."""
    ghost = F.col("order_item_id").isNull()
    return lines.select(
        "order_id", "order_item_id", "payment_id", "shipment_id", "customer_key",
        "product_key", C.date_key("order_date").alias("date_key"), "location_key",
        "payment_key", "device_key",
        F.when(ghost, F.lit(1)).otherwise(F.col("quantity")).cast("int").alias("quantity"),
        F.when(ghost, F.col("total_amount")).otherwise(F.col("unit_price"))
        .cast("decimal(15,2)").alias("unit_price"),
        "total_amount", "discount_amount", "shipping_cost", "net_amount",
        F.col("promo_id").isNotNull().alias("has_promo"), "promo_id", "is_flagged")


# Line key: numbering buckets hash all four ids, so a very large order's lines spread.
TRANSACTION_ORDER = ["order_id", "order_item_id", "payment_id", "shipment_id"]


def number_transactions(rows: DataFrame) -> DataFrame:
    return dense_key(rows, "transaction_id", TRANSACTION_ORDER).select(*FACT_TRANSACTION_COLUMNS)


def fact_transactions(src: Sources, dims: Dimensions | None = None) -> DataFrame:
    """One row per order line combination, ghost orders included, numbered 1..N."""
    return number_transactions(transaction_rows(src, dims or Dimensions(src)))


def fact_reviews(src: Sources, dims: Dimensions | None = None) -> DataFrame:
    """Reviews whose customer and product resolve, with date and device keys."""
    dims = dims or Dimensions(src)
    r = src.product_reviews.select("review_id", "product_id", "customer_id", "rating",
                                   "review_source", "is_verified", "is_flagged",
                                   "device_fingerprint", "reviewed_at")
    cust = dims.dim_customer.select(F.col("source_customer_id").alias("customer_id"),
                                    F.col("customer_id").alias("customer_key"))
    prod = dims.dim_product.select(F.col("source_product_id").alias("product_id"),
                                   F.col("product_id").alias("product_key"))
    r = r.join(cust, "customer_id", "inner").join(prod, "product_id", "inner")
    r = lookup(r, dims.dim_device, [("device_fingerprint", "device_fingerprint")], "device_id",
               "device_key")
    return r.select("review_id", "product_key", "customer_key",
                    C.date_key("reviewed_at").alias("date_key"), "device_key", "rating",
                    "review_source", "is_verified", "is_flagged")


def fact_refunds(src: Sources, dims: Dimensions | None = None,
                 refunds: DataFrame | None = None) -> DataFrame:
    """Refunds (any status) whose customer resolves, one row per payment of the order."""
    dims = dims or Dimensions(src)
    r = extract_refunds(src) if refunds is None else refunds
    cust = dims.dim_customer.select(F.col("source_customer_id").alias("customer_id"),
                                    F.col("customer_id").alias("customer_key"))
    r = r.join(cust, "customer_id", "inner")
    r = lookup(r, dims.dim_payment_method,
               [("payment_method", "payment_method"), ("payment_provider", "payment_provider")],
               "payment_method_id", "payment_key", null_safe=True)
    different = F.coalesce(F.col("refund_to_account") != F.col("customer_bank_account"),
                           F.lit(False))
    return r.select("refund_id", "order_id", "customer_key",
                    C.date_key("processed_at").alias("date_key"),
                    F.when(F.col("payment_id").isNotNull(), F.col("payment_key"))
                    .alias("payment_key"),
                    "refund_amount", "refund_category", "refund_reason",
                    different.alias("refund_to_different_account"), "is_flagged")


def ghost_orders(src: Sources) -> DataFrame:
    """Orders with no order lines; the transaction fact gives each one a single line."""
    items = src.order_items.select("order_id").where(F.col("order_id").isNotNull())
    return (src.shop_orders.join(items, "order_id", "left_anti")
            .select("order_id", "customer_id", "order_date", "total_amount", "net_amount",
                    "is_flagged"))
