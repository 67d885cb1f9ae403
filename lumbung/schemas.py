"""Declared schemas of the operational source tables and the published warehouse.

Source tables are read with these types instead of trusting whatever a file
carries, so a drifted column fails loudly at read time.  Warehouse tables are
described twice: the *built* type (source precision, what the jobs produce) and
the *published* type of the warehouse DDL (narrower money, bounded text).  The
constraints of the warehouse DDL -- NOT NULL, keys, references, widths -- are
kept here as plain data so the quality checks can iterate over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType, VarcharType)

MONEY = "decimal(15,2)"
COORD = "decimal(10,7)"
TS = "timestamp_ntz"


_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "boolean": BooleanType(), "date": DateType(), "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(), "timestamp": TimestampType(),
}


def spark_type(name: str) -> DataType:
    """Spark type for a type name as written in this module (``decimal(p,s)`` included)."""
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return DecimalType(int(p), int(s))
    if name.startswith("varchar("):
        return StringType()
    return _SIMPLE_TYPES[name]


def ddl(columns: list[tuple[str, str]]) -> StructType:
    """Build a nullable StructType from ``(name, type)`` pairs."""
    return StructType([StructField(n, spark_type(t), True) for n, t in columns])


SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "categories": [
        ("category_id", "bigint"), ("category_name", "string"),
        ("parent_category_id", "bigint"), ("is_active", "boolean"),
    ],
    "promo_codes": [
        ("promo_id", "bigint"), ("promo_code", "string"), ("description", "string"),
        ("discount_type", "string"), ("discount_value", MONEY), ("min_purchase", MONEY),
        ("max_discount", MONEY), ("usage_limit_total", "int"), ("usage_limit_per_user", "int"),
        ("valid_from", TS), ("valid_until", TS), ("is_active", "boolean"),
        ("can_stack", "boolean"), ("created_by", "string"),
    ],
    "customers": [
        ("customer_id", "bigint"), ("customer_uuid", "string"), ("full_name", "string"),
        ("email", "string"), ("phone", "string"), ("address", "string"), ("city", "string"),
        ("province", "string"), ("postal_code", "string"), ("latitude", COORD),
        ("longitude", COORD), ("bank_account", "string"), ("bank_name", "string"),
        ("is_active", "boolean"), ("registered_at", TS), ("account_type", "string"),
    ],
    "customer_devices": [
        ("device_id", "bigint"), ("customer_id", "bigint"), ("device_fingerprint", "string"),
        ("device_type", "string"), ("os", "string"), ("browser", "string"),
        ("ip_address", "string"), ("first_seen", TS), ("last_seen", TS), ("is_flagged", "boolean"),
    ],
    "products": [
        ("product_id", "bigint"), ("product_uuid", "string"), ("product_name", "string"),
        ("category_id", "bigint"), ("base_price", MONEY), ("cost_price", MONEY),
        ("weight_kg", "decimal(8,3)"), ("is_active", "boolean"), ("created_at", TS),
        ("discontinued_at", TS),
    ],
    "shop_orders": [
        ("order_id", "bigint"), ("order_uuid", "string"), ("customer_id", "bigint"),
        ("order_date", TS), ("status", "string"), ("total_amount", MONEY),
        ("discount_amount", MONEY), ("shipping_cost", MONEY), ("net_amount", MONEY),
        ("promo_id", "bigint"), ("shipping_address", "string"), ("shipping_city", "string"),
        ("shipping_province", "string"), ("shipping_postal", "string"), ("shipping_lat", COORD),
        ("shipping_lng", COORD), ("shipping_method", "string"), ("notes", "string"),
        ("device_fingerprint", "string"), ("ip_address", "string"), ("is_flagged", "boolean"),
        ("created_at", TS),
    ],
    "order_items": [
        ("order_item_id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"),
        ("quantity", "int"), ("unit_price", MONEY), ("subtotal", MONEY),
        ("discount_per_item", MONEY),
    ],
    "payments": [
        ("payment_id", "bigint"), ("order_id", "bigint"), ("payment_method", "string"),
        ("payment_provider", "string"), ("amount", MONEY), ("payment_status", "string"),
        ("payment_ref", "string"), ("source_account", "string"),
        ("destination_account", "string"), ("paid_at", TS), ("is_flagged", "boolean"),
        ("created_at", TS),
    ],
    "shipments": [
        ("shipment_id", "bigint"), ("order_id", "bigint"), ("courier", "string"),
        ("tracking_number", "string"), ("shipped_at", TS), ("delivered_at", TS),
        ("shipping_status", "string"), ("delivery_proof", "string"),
        ("recipient_name", "string"), ("delivery_notes", "string"), ("is_flagged", "boolean"),
    ],
    "product_reviews": [
        ("review_id", "bigint"), ("product_id", "bigint"), ("customer_id", "bigint"),
        ("order_id", "bigint"), ("rating", "int"), ("review_title", "string"),
        ("review_text", "string"), ("is_verified", "boolean"), ("review_source", "string"),
        ("device_fingerprint", "string"), ("ip_address", "string"), ("is_flagged", "boolean"),
        ("reviewed_at", TS),
    ],
    "refund_records": [
        ("refund_id", "bigint"), ("order_id", "bigint"), ("customer_id", "bigint"),
        ("refund_amount", MONEY), ("refund_reason", "string"), ("refund_category", "string"),
        ("refund_to_account", "string"), ("refund_to_bank", "string"),
        ("refund_status", "string"), ("processed_by", "string"), ("processed_at", TS),
        ("is_flagged", "boolean"), ("created_at", TS),
    ],
    "promo_usage": [
        ("usage_id", "bigint"), ("promo_id", "bigint"), ("order_id", "bigint"),
        ("customer_id", "bigint"), ("device_fingerprint", "string"), ("ip_address", "string"),
        ("used_at", TS), ("is_flagged", "boolean"),
    ],
    "order_promos": [
        ("order_promo_id", "bigint"), ("order_id", "bigint"), ("promo_id", "bigint"), ("applied_at", TS),
    ],
    "profile_changes": [
        ("change_id", "bigint"), ("customer_id", "bigint"), ("changed_field", "string"),
        ("ip_address", "string"), ("changed_at", TS),
    ],
}

SOURCE_SCHEMAS: dict[str, StructType] = {t: ddl(c) for t, c in SOURCE_COLUMNS.items()}

# Source references: (child table, child column, parent table, parent column).
SOURCE_REFERENCES: list[tuple[str, str, str, str]] = [
    ("categories", "parent_category_id", "categories", "category_id"),
    ("products", "category_id", "categories", "category_id"),
    ("customer_devices", "customer_id", "customers", "customer_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("shop_orders", "promo_id", "promo_codes", "promo_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("product_reviews", "product_id", "products", "product_id"),
    ("product_reviews", "customer_id", "customers", "customer_id"),
    ("product_reviews", "order_id", "shop_orders", "order_id"),
    ("refund_records", "order_id", "shop_orders", "order_id"),
    ("refund_records", "customer_id", "customers", "customer_id"),
    ("promo_usage", "promo_id", "promo_codes", "promo_id"),
    ("promo_usage", "order_id", "shop_orders", "order_id"),
    ("promo_usage", "customer_id", "customers", "customer_id"),
]


@dataclass(frozen=True)
class Column:
    """One warehouse column: built type, published type and constraints."""

    name: str
    built: str
    published: str
    required: bool = False
    width: int | None = None  # varchar(n) limit of the published column


def _c(name: str, built: str, published: str | None = None, required: bool = False) -> Column:
    published = published or built
    width = None
    if published.startswith("varchar("):
        width = int(published[len("varchar("):-1])
    return Column(name, built, published, required, width)


WAREHOUSE: dict[str, list[Column]] = {
    "dim_date": [
        _c("date_id", "int", required=True), _c("full_date", "date", required=True),
        _c("day_of_week", "int", required=True),
        _c("day_name", "string", "varchar(10)", True), _c("month", "int", required=True),
        _c("month_name", "string", "varchar(10)", True), _c("quarter", "int", required=True),
        _c("year", "int", required=True), _c("is_weekend", "boolean", required=True),
        _c("is_holiday", "boolean", required=True),
    ],
    "dim_customer": [
        _c("customer_id", "bigint", required=True),
        _c("source_customer_id", "bigint", required=True),
        _c("full_name", "string", "varchar(200)", True),
        _c("city", "string", "varchar(100)"), _c("province", "string", "varchar(100)"),
        _c("account_type", "string", "varchar(20)", True),
        _c("is_active", "boolean", required=True), _c("registered_date", "date", required=True),
    ],
    "dim_product": [
        _c("product_id", "bigint", required=True),
        _c("source_product_id", "bigint", required=True),
        _c("product_name", "string", "varchar(300)", True),
        _c("category_name", "string", "varchar(100)"),
        _c("subcategory_name", "string", "varchar(100)"),
        _c("base_price", MONEY, "decimal(12,2)", True), _c("is_active", "boolean", required=True),
    ],
    "dim_location": [
        _c("location_id", "bigint", required=True), _c("city", "string", "varchar(100)"),
        _c("province", "string", "varchar(100)"), _c("postal_code", "string", "varchar(10)"),
        _c("latitude", "decimal(9,6)"), _c("longitude", "decimal(9,6)"),
        _c("is_valid_coordinates", "boolean", required=True),
    ],
    "dim_payment_method": [
        _c("payment_method_id", "bigint", required=True),
        _c("payment_method", "string", "varchar(50)", True),
        _c("payment_provider", "string", "varchar(100)"),
        _c("payment_type_category", "string", "varchar(50)", True),
    ],
    "dim_device": [
        _c("device_id", "bigint", required=True),
        _c("device_fingerprint", "string", "varchar(64)", True),
        _c("device_type", "string", "varchar(30)"), _c("os", "string", "varchar(50)"),
        _c("browser", "string", "varchar(50)"), _c("ip_address", "string", "varchar(45)"),
        _c("ip_prefix", "string", "varchar(15)"), _c("is_flagged", "boolean", required=True),
    ],
    "fact_transactions": [
        _c("transaction_id", "bigint", required=True), _c("order_id", "bigint", required=True),
        _c("customer_key", "bigint", required=True), _c("product_key", "bigint"),
        _c("date_key", "int", required=True), _c("location_key", "bigint", required=True),
        _c("payment_key", "bigint", required=True), _c("device_key", "bigint"),
        _c("quantity", "int", required=True), _c("unit_price", MONEY, "decimal(12,2)"),
        _c("total_amount", MONEY, "decimal(12,2)", True),
        _c("discount_amount", MONEY, "decimal(12,2)", True),
        _c("shipping_cost", MONEY, "decimal(12,2)", True),
        _c("net_amount", MONEY, "decimal(12,2)", True),
        _c("has_promo", "boolean", required=True), _c("promo_id", "bigint"),
        _c("is_flagged", "boolean", required=True),
    ],
    "fact_reviews": [
        _c("review_id", "bigint", required=True), _c("product_key", "bigint", required=True),
        _c("customer_key", "bigint", required=True), _c("date_key", "int", required=True),
        _c("device_key", "bigint"), _c("rating", "int", required=True),
        _c("review_source", "string", "varchar(30)", True),
        _c("is_verified", "boolean", required=True), _c("is_flagged", "boolean", required=True),
    ],
    "fact_refunds": [
        _c("refund_id", "bigint", required=True), _c("order_id", "bigint", required=True),
        _c("customer_key", "bigint", required=True), _c("date_key", "int", required=True),
        _c("payment_key", "bigint", required=True),
        _c("refund_amount", MONEY, "decimal(12,2)", True),
        _c("refund_category", "string", "varchar(50)", True), _c("refund_reason", "string"),
        _c("refund_to_different_account", "boolean", required=True),
        _c("is_flagged", "boolean", required=True),
    ],
    "agg_daily_fraud_summary": [
        _c("date_key", "int", required=True), _c("city", "string", "varchar(100)", True),
        _c("fraud_type", "string", "varchar(50)", True),
        _c("total_transactions", "bigint", required=True),
        _c("flagged_transactions", "bigint", required=True),
        _c("total_amount", MONEY, required=True), _c("fraud_amount", MONEY, required=True),
        _c("fraud_rate", "decimal(5,4)", required=True),
    ],
}

# Published tables in build order: calendar and dimensions, then facts, then the summary.
WAREHOUSE_TABLES = [
    "dim_date", "dim_customer", "dim_product", "dim_location", "dim_payment_method",
    "dim_device", "fact_transactions", "fact_reviews", "fact_refunds", "agg_daily_fraud_summary",
]

# Primary and unique keys of the warehouse, each a tuple of columns.
WAREHOUSE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("dim_customer", ("customer_id",)), ("dim_customer", ("source_customer_id",)),
    ("dim_product", ("product_id",)), ("dim_product", ("source_product_id",)),
    ("dim_date", ("date_id",)), ("dim_date", ("full_date",)),
    ("dim_location", ("location_id",)), ("dim_payment_method", ("payment_method_id",)),
    ("dim_device", ("device_id",)), ("fact_transactions", ("transaction_id",)),
    ("fact_reviews", ("review_id",)), ("fact_refunds", ("refund_id",)),
    ("agg_daily_fraud_summary", ("date_key", "city", "fraud_type")),
]

# Warehouse references: (child table, child column, parent table, parent column).
WAREHOUSE_REFERENCES: list[tuple[str, str, str, str]] = [
    ("fact_transactions", "customer_key", "dim_customer", "customer_id"),
    ("fact_transactions", "product_key", "dim_product", "product_id"),
    ("fact_transactions", "date_key", "dim_date", "date_id"),
    ("fact_transactions", "location_key", "dim_location", "location_id"),
    ("fact_transactions", "payment_key", "dim_payment_method", "payment_method_id"),
    ("fact_transactions", "device_key", "dim_device", "device_id"),
    ("fact_reviews", "product_key", "dim_product", "product_id"),
    ("fact_reviews", "customer_key", "dim_customer", "customer_id"),
    ("fact_reviews", "date_key", "dim_date", "date_id"),
    ("fact_reviews", "device_key", "dim_device", "device_id"),
    ("fact_refunds", "customer_key", "dim_customer", "customer_id"),
    ("fact_refunds", "date_key", "dim_date", "date_id"),
    ("fact_refunds", "payment_key", "dim_payment_method", "payment_method_id"),
    ("agg_daily_fraud_summary", "date_key", "dim_date", "date_id"),
]


# What each table is for, published with it.
TABLE_COMMENTS = {
    "dim_date": "One row for each calendar day, with weekend and holiday flags, to follow fraud over time",
    "dim_customer": "Customers of the shop, with home city and account type, to break fraud down by who buys",
    "dim_product": "Products sold at least once, with their category and its parent, to break fraud down by goods",
    "dim_location": "Places that orders are shipped to; is_valid_coordinates is false where coordinates are missing or implausible",
    "dim_payment_method": "Ways to pay with their provider and kind, to compare fraud between payment channels",
    "dim_device": "Devices by fingerprint, with their system and address; is_flagged marks those under suspicion before",
    "fact_transactions": "Order lines with keys of all dimensions; amounts of an order repeat on each of its lines",
    "fact_reviews": "Product reviews, to find fake ones and manipulated ratings",
    "fact_refunds": "Refund requests, to find abuse and refunds to accounts of others",
    "agg_daily_fraud_summary": "Share and amount of flagged transactions, reviews and refunds by day and city",
}


def declared_schema(table: str) -> StructType:
    """The types that the warehouse declares, bounded text included."""
    return StructType([StructField(c.name, VarcharType(c.width) if c.width else spark_type(c.published), True) for c in WAREHOUSE[table]])


def required_columns(table: str) -> list[str]:
    return [c.name for c in WAREHOUSE[table] if c.required]
