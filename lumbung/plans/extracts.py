"""Source extracts: the wide, joined views the warehouse is built from.

``extract_transactions`` multiplies every order by its items, payments and
shipments.  The lookups that do not depend on that multiplication (customer
on the order, product and category on the item) are joined to the narrow base
tables first, so the multiplied rows themselves are never shuffled: all four
``order_id`` joins share one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.sources.tables import Sources

TRANSACTION_COLUMNS = [
    "order_id", "order_item_id", "payment_id", "shipment_id", "customer_id", "order_date",
    "status", "total_amount", "discount_amount", "shipping_cost", "net_amount", "promo_id",
    "shipping_city", "shipping_province", "shipping_lat", "shipping_lng", "shipping_method",
    "device_fingerprint", "order_ip", "is_flagged", "product_id", "quantity", "unit_price",
    "subtotal", "discount_per_item", "full_name", "customer_city", "customer_province",
    "account_type", "registered_at", "product_name", "base_price", "cost_price",
    "category_name", "parent_category", "payment_method", "payment_provider",
    "payment_amount", "source_account", "courier", "shipping_status", "recipient_name",
]

REFUND_COLUMNS = [
    "refund_id", "payment_id", "order_id", "customer_id", "refund_amount", "refund_reason",
    "refund_category", "refund_to_account", "refund_to_bank", "refund_status", "processed_by",
    "processed_at", "is_flagged", "created_at", "payment_method", "payment_provider",
    "customer_bank_account",
]


def category_names(src: Sources) -> DataFrame:
    """``category_id`` -> own name and parent name (own name when there is no parent)."""
    c = src.categories.select("category_id", "category_name", "parent_category_id")
    parent = src.categories.select(
        F.col("category_id").alias("_pid"), F.col("category_name").alias("_pname"))
    return (c.join(parent, c.parent_category_id == parent._pid, "left")
            .select("category_id", "category_name",
                    F.coalesce("_pname", "category_name").alias("parent_category")))


def order_lines(src: Sources) -> DataFrame:
    """Order items with their product and category columns (not yet tied to orders)."""
    items = src.order_items.select("order_item_id", "order_id", "product_id", "quantity",
                                   "unit_price", "subtotal", "discount_per_item")
    products = src.products.select("product_id", "product_name", "base_price", "cost_price",
                                   F.col("category_id").alias("_category_id"))
    cats = category_names(src)
    return (items.join(products, "product_id", "left")
            .join(cats, F.col("_category_id") == cats.category_id, "left")
            .drop("_category_id", "category_id"))


def orders_with_customer(src: Sources) -> DataFrame:
    orders = src.shop_orders.select(
        "order_id", "customer_id", "order_date", "status", "total_amount", "discount_amount",
        "shipping_cost", "net_amount", "promo_id", "shipping_city", "shipping_province",
        "shipping_lat", "shipping_lng", "shipping_method", "device_fingerprint",
        F.col("ip_address").alias("order_ip"), "is_flagged")
    customers = src.customers.select(
        F.col("customer_id").alias("_cid"), "full_name",
        F.col("city").alias("customer_city"), F.col("province").alias("customer_province"),
        "account_type", "registered_at")
    return (orders.join(customers, orders.customer_id == customers._cid, "left")
            .drop("_cid"))


def extract_transactions(src: Sources) -> DataFrame:
    """Every order left-joined to its items, payments and shipments (one row per combination)."""
    payments = src.payments.select("payment_id", "order_id", "payment_method", "payment_provider",
                                   F.col("amount").alias("payment_amount"), "source_account")
    shipments = src.shipments.select("shipment_id", "order_id", "courier", "shipping_status",
                                     "recipient_name")
    out = (orders_with_customer(src)
           .join(order_lines(src), "order_id", "left")
           .join(payments, "order_id", "left")
           .join(shipments, "order_id", "left"))
    return out.select(*TRANSACTION_COLUMNS)


def extract_refunds(src: Sources) -> DataFrame:
    """Refunds with each payment of their (known) order and the refund customer's bank account."""
    known_payments = (src.payments
                      .select("payment_id", "order_id", "payment_method", "payment_provider")
                      .join(src.shop_orders.select("order_id"), "order_id", "left_semi"))
    customers = src.customers.select(F.col("customer_id").alias("_cid"),
                                     F.col("bank_account").alias("customer_bank_account"))
    refunds = src.refund_records
    out = (refunds.join(known_payments, "order_id", "left")
           .join(customers, refunds.customer_id == customers._cid, "left"))
    return out.select(*REFUND_COLUMNS)


def customers_extract(src: Sources) -> DataFrame:
    return src.customers.select("customer_id", "full_name", "city", "province", "account_type",
                                "registered_at")


def reviews_extract(src: Sources) -> DataFrame:
    return src.product_reviews


def devices_extract(src: Sources) -> DataFrame:
    return src.customer_devices.select("device_id", "device_fingerprint", "device_type", "os",
                                       "browser", "ip_address", "is_flagged")
