"""A tiny hand-made shop, small enough to work out every expected output by hand.

All rows are made up for the tests.  Columns a case does not mention get a
fixed valid value (ids that reference other tables get NULL), so the
warehouse's NOT NULL rules hold unless a case breaks them on purpose.
"""

from __future__ import annotations

import copy
import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType,
                               TimestampNTZType)

from lumbung.schemas import SOURCE_SCHEMAS

T = dt.datetime.fromisoformat
D = decimal.Decimal

# Reference columns left NULL unless a row sets them.
_NULL_BY_DEFAULT = {"parent_category_id", "category_id", "promo_id", "customer_id", "order_id",
                    "product_id", "device_fingerprint", "ip_address", "bank_account", "city",
                    "province", "payment_provider", "shipping_city", "shipping_province",
                    "shipping_lat", "shipping_lng", "refund_to_account", "processed_at",
                    "reviewed_at", "review_text", "latitude", "longitude", "delivered_at",
                    "paid_at"}

_DEFAULTS = {
    "customers": {"account_type": "regular", "registered_at": T("2025-01-01 00:00:00")},
    "orders": {"discount_amount": D("0"), "shipping_cost": D("0")},
    "product_reviews": {"rating": 5, "review_source": "web", "is_verified": True,
                        "is_flagged": False},
    "refund_records": {"refund_category": "other", "refund_reason": "r"},
    "payments": {"payment_status": "success", "amount": D("1")},
}


def _default(table: str, name: str, dtype):
    if name in _DEFAULTS.get(table, {}):
        return _DEFAULTS[table][name]
    if name in _NULL_BY_DEFAULT:
        return None
    if isinstance(dtype, StringType):
        return "x"
    if isinstance(dtype, (LongType, IntegerType)):
        return 1
    if isinstance(dtype, DecimalType):
        return D("1")
    if isinstance(dtype, BooleanType):
        return False
    if isinstance(dtype, TimestampNTZType):
        return T("2025-04-01 00:00:00")
    return None


GOLDEN: dict[str, list[dict]] = {
    "customers": [
        {"customer_id": 1, "city": "Bandung", "bank_account": "A1"},
        {"customer_id": 2},
        {"customer_id": 3, "city": "Medan", "bank_account": "C3"},
    ],
    "categories": [
        {"category_id": 1, "category_name": "Electronics"},
        {"category_id": 2, "category_name": "Phones", "parent_category_id": 1},
    ],
    "products": [
        {"product_id": 10, "category_id": 2},
        {"product_id": 11, "category_id": 1},
        {"product_id": 12, "category_id": 2},
    ],
    "promo_codes": [{"promo_id": 1, "promo_code": "P1",
                     "valid_from": T("2025-01-01 00:00:00"), "valid_until": T("2026-12-31 00:00:00")}],
    "shop_orders": [
        {"order_id": 100, "customer_id": 1, "order_date": T("2025-03-31 09:00:00"),
         "total_amount": D("100"), "net_amount": D("90"), "promo_id": 1,
         "shipping_city": "Bandung", "shipping_province": "Jawa Barat",
         "shipping_lat": D("-6.9"), "shipping_lng": D("107.6"), "device_fingerprint": "A",
         "ip_address": "10.0.0.9", "is_flagged": True},
        {"order_id": 101, "customer_id": 2, "order_date": T("2025-03-31 10:00:00"),
         "total_amount": D("50"), "net_amount": D("50"), "shipping_city": "Bandung",
         "shipping_province": "Jawa Barat", "shipping_lat": D("0"), "shipping_lng": D("0"),
         "device_fingerprint": "B", "ip_address": "10.0.1.5", "is_flagged": False},
        {"order_id": 102, "customer_id": 1, "order_date": T("2025-04-05 08:00:00"),
         "total_amount": D("20"), "net_amount": D("20"), "shipping_city": "Pontianak",
         "shipping_lat": D("-0.02"), "shipping_lng": D("109.3"), "is_flagged": False},
    ],
    "order_items": [
        {"order_item_id": 1, "order_id": 100, "product_id": 10, "quantity": 1, "unit_price": D("60")},
        {"order_item_id": 2, "order_id": 100, "product_id": 11, "quantity": 2, "unit_price": D("20")},
        {"order_item_id": 3, "order_id": 102, "product_id": 11, "quantity": 1, "unit_price": D("20")},
    ],
    "payments": [
        {"payment_id": 1, "order_id": 100, "payment_method": "e_wallet", "payment_provider": "OVO"},
        {"payment_id": 2, "order_id": 101, "payment_method": "cod"},
        {"payment_id": 3, "order_id": 102, "payment_method": "cod"},
    ],
    "shipments": [
        {"shipment_id": 1, "order_id": 100},
        {"shipment_id": 2, "order_id": 102},
        {"shipment_id": 3, "order_id": 102},
    ],
    "customer_devices": [
        {"device_id": 1, "device_fingerprint": "A", "device_type": "mobile",
         "ip_address": "192.168.1.7", "is_flagged": True},
    ],
    "product_reviews": [
        {"review_id": 1, "product_id": 10, "customer_id": 3, "device_fingerprint": "C",
         "is_flagged": True, "reviewed_at": T("2025-04-01 12:00:00")},
        {"review_id": 2, "product_id": 12, "customer_id": 1, "device_fingerprint": "D",
         "is_flagged": False, "reviewed_at": T("2025-04-01 13:00:00")},
        {"review_id": 3, "product_id": 11, "customer_id": 1, "is_flagged": False,
         "reviewed_at": T("2025-04-01 14:00:00")},
    ],
    "refund_records": [
        {"refund_id": 1, "order_id": 100, "customer_id": 1, "refund_amount": D("90"),
         "refund_to_account": "X9", "is_flagged": True, "processed_at": T("2025-04-02 09:00:00")},
        {"refund_id": 2, "order_id": 101, "customer_id": 2, "refund_amount": D("50"),
         "refund_to_account": "Z1", "is_flagged": False, "processed_at": T("2025-04-02 10:00:00")},
    ],
    "promo_usage": [],
}


def golden() -> dict[str, list[dict]]:
    return copy.deepcopy(GOLDEN)


def write_tables(spark: SparkSession, tables: dict[str, list[dict]], folder: str) -> str:
    """Write each table (missing columns filled) as ``<folder>/<table>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for table, schema in SOURCE_SCHEMAS.items():
        key = "orders" if table == "shop_orders" else table
        rows = []
        for given in tables.get(table, []):
            unknown = set(given) - set(schema.fieldNames())
            assert not unknown, f"{table}: unknown columns {unknown}"
            rows.append(tuple(given[f.name] if f.name in given else _default(key, f.name, f.dataType)
                              for f in schema.fields))
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    return folder
