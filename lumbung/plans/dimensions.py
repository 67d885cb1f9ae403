"""The six warehouse dimensions.

Each dimension is a full rebuild from the narrow source tables it needs, with
a dense surrogate key 1..N numbered in natural-key order (see
``lumbung.operators.keys.dense_key``).  Numbering by natural key makes a
rebuild over the same source reproduce the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.keys import dense_key, keep_first, next_keys
from lumbung.plans.extracts import category_names
from lumbung.schemas import WAREHOUSE
from lumbung.sources.tables import Sources

DEFAULT_CALENDAR = (dt.date(2025, 1, 1), dt.date(2026, 12, 31))

# Surrogate and natural key of each dimension.
DIMENSION_KEYS = {
    "dim_customer": ("customer_id", ["source_customer_id"]),
    "dim_product": ("product_id", ["source_product_id"]),
    "dim_location": ("location_id", ["city", "province"]),
    "dim_payment_method": ("payment_method_id", ["payment_method", "payment_provider"]),
    "dim_device": ("device_id", ["device_fingerprint"]),
}


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0],
             end: dt.date = DEFAULT_CALENDAR[1], holidays: list[int] | None = None) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    The calendar is bounded by its date range (730 rows by default), so it is
    generated in one small partition.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d"))
    return days.select(
        C.date_key("d").alias("date_id"),
        F.col("d").alias("full_date"),
        C.day_of_week("d").alias("day_of_week"),
        C.day_name("d").alias("day_name"),
        F.month("d").alias("month"),
        C.month_name("d").alias("month_name"),
        F.quarter("d").alias("quarter"),
        F.year("d").alias("year"),
        C.is_weekend("d").alias("is_weekend"),
        C.is_holiday("d", holidays).alias("is_holiday"),
    )


def numbered(table: str, rows: DataFrame) -> DataFrame:
    """The rows of a dimension under dense surrogate keys in the order of their natural key."""
    key, natural = DIMENSION_KEYS[table]
    return dense_key(rows, key, natural).select(*(column.name for column in WAREHOUSE[table]))


def customer_rows(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("customer_id").alias("source_customer_id"), "full_name", "city", "province",
        "account_type", F.lit(True).alias("is_active"),
        F.to_date("registered_at").alias("registered_date"))


def dim_customer(src: Sources) -> DataFrame:
    """Every source customer; ``is_active`` is always true; keys follow the source id."""
    return numbered("dim_customer", customer_rows(src.customers))


def sold_product_ids(src: Sources) -> DataFrame:
    """Distinct non-NULL product ids on order lines whose order exists."""
    items = src.order_items.select("order_id", "product_id").where(F.col("product_id").isNotNull())
    return (items.join(src.shop_orders.select("order_id"), "order_id", "left_semi")
            .select("product_id").distinct())


def product_rows(src: Sources) -> DataFrame:
    products = src.products.select("product_id", "product_name", "base_price",
                                   F.col("category_id").alias("_category_id"))
    cats = category_names(src)
    return (sold_product_ids(src)
            .join(products, "product_id", "left")
            .join(cats, F.col("_category_id") == cats.category_id, "left")
            .select(F.col("product_id").alias("source_product_id"), "product_name",
                    "category_name", F.col("parent_category").alias("subcategory_name"),
                    "base_price", F.lit(True).alias("is_active")))


def dim_product(src: Sources) -> DataFrame:
    """Products sold at least once, with their category and parent category names."""
    return numbered("dim_product", product_rows(src))


def location_rows(orders: DataFrame) -> DataFrame:
    first = keep_first(orders.where(F.col("shipping_city").isNotNull()), ["shipping_city", "shipping_province"],
                       ["order_date", "order_id"], ["shipping_lat", "shipping_lng"])
    lat, lng = F.col("shipping_lat"), F.col("shipping_lng")
    return first.select(
        F.col("shipping_city").alias("city"), F.col("shipping_province").alias("province"),
        F.lit(None).cast("string").alias("postal_code"),
        F.round(lat, 6).cast("decimal(9,6)").alias("latitude"),
        F.round(lng, 6).cast("decimal(9,6)").alias("longitude"),
        (lat.isNotNull() & lng.isNotNull() & (F.abs(lat) > 0.1)).alias("is_valid_coordinates"))


def dim_location(src: Sources) -> DataFrame:
    """Shipping (city, province) pairs with the coordinates of their earliest order."""
    return numbered("dim_location", location_rows(src.shop_orders))


def payment_method_rows(payments: DataFrame) -> DataFrame:
    return (payments.select("payment_method", "payment_provider").distinct()
            .withColumn("payment_type_category", C.payment_type_category("payment_method")))


def dim_payment_method(src: Sources) -> DataFrame:
    """Distinct (method, provider) among payments of known orders, with a type category."""
    return numbered("dim_payment_method", payment_method_rows(
        src.payments.join(src.shop_orders.select("order_id"), "order_id", "left_semi")))


def device_candidates(devices: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """All rows that could describe a fingerprint, with their priority columns.

    Priority: a known device type first, then registry (0) before order (1)
    before review (2), then the registry's ``device_id`` or the order's
    (``order_date``, ``order_id``) so an order-only device takes its earliest order.
    """
    null_s = F.lit(None).cast("string")
    registry = devices.select(
        "device_fingerprint", "device_type", "os", "browser", "ip_address", "is_flagged",
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("_t"),
        F.col("device_id").alias("_id"))
    from_orders = orders.where(F.col("device_fingerprint").isNotNull()).select(
        "device_fingerprint", null_s.alias("device_type"), null_s.alias("os"),
        null_s.alias("browser"), "ip_address", F.lit(False).alias("is_flagged"),
        F.lit(1).alias("_src"), F.col("order_date").alias("_t"), F.col("order_id").alias("_id"))
    from_reviews = reviews.where(F.col("device_fingerprint").isNotNull()).select(
        "device_fingerprint", null_s.alias("device_type"), null_s.alias("os"),
        null_s.alias("browser"), null_s.alias("ip_address"), F.lit(False).alias("is_flagged"),
        F.lit(2).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("_t"),
        F.lit(0).cast("long").alias("_id"))
    return (registry.unionByName(from_orders).unionByName(from_reviews)
            .withColumn("_typed", F.when(F.col("device_type").isNotNull(), 0).otherwise(1)))


def choose_devices(candidates: DataFrame) -> DataFrame:
    """One row per fingerprint: the best candidate by priority; fields are not merged.

    One aggregate with map-side combining, so a fingerprint shared by a large
    share of all rows is reduced in every task before it is shuffled.
    """
    best = keep_first(candidates, ["device_fingerprint"], ["_typed", "_src", "_t", "_id"],
                      ["device_type", "os", "browser", "ip_address", "is_flagged"])
    return best.withColumn("ip_prefix", C.ip_prefix("ip_address"))


def dim_device(src: Sources) -> DataFrame:
    """One row per fingerprint seen in the device registry, orders or reviews."""
    cands = device_candidates(src.customer_devices, src.shop_orders, src.product_reviews)
    return numbered("dim_device", choose_devices(cands))


def upsert_devices(existing: DataFrame, devices: DataFrame, orders: DataFrame,
                   reviews: DataFrame) -> DataFrame:
    """Add fingerprints first seen in a batch to an existing device dimension.

    Existing rows keep every value and their ``device_id``; new fingerprints,
    chosen among the batch candidates by the same priority, get ids above the
    current maximum, dense, in fingerprint order.  Re-running the same batch
    adds nothing, because its fingerprints are then already present.
    """
    cands = device_candidates(devices, orders, reviews)
    new = (choose_devices(cands)
           .join(existing.select("device_fingerprint"), "device_fingerprint", "left_anti"))
    added = next_keys(new.withColumn("device_id", F.lit(None).cast("long")), "device_id", ["device_fingerprint"], existing)
    return existing.unionByName(added.select(*existing.columns))


def device_sightings(src: Sources) -> DataFrame:
    """Every row that names a device: registry rows, orders and reviews with a fingerprint.

    Order rows carry only an IP address and review rows nothing beyond the
    fingerprint; neither is flagged here.  ``source_id`` is the row's own id.
    """
    null_s = F.lit(None).cast("string")
    reg = src.customer_devices.select(
        "device_fingerprint", "device_type", "os", "browser", "ip_address", "is_flagged",
        F.lit("registry").alias("source"), F.col("device_id").alias("source_id"))
    orders = src.shop_orders.where(F.col("device_fingerprint").isNotNull()).select(
        "device_fingerprint", null_s.alias("device_type"), null_s.alias("os"),
        null_s.alias("browser"), "ip_address", F.lit(False).alias("is_flagged"),
        F.lit("order").alias("source"), F.col("order_id").alias("source_id"))
    reviews = src.product_reviews.where(F.col("device_fingerprint").isNotNull()).select(
        "device_fingerprint", null_s.alias("device_type"), null_s.alias("os"),
        null_s.alias("browser"), null_s.alias("ip_address"), F.lit(False).alias("is_flagged"),
        F.lit("review").alias("source"), F.col("review_id").alias("source_id"))
    return reg.unionByName(orders).unionByName(reviews)
