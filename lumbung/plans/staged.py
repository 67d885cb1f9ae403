"""Building the warehouse from staged extracts, without the operational source.

The five extracts hold all that the dimensions and facts need.  A load that
stopped after the extracts were staged starts again from them, however the
source has changed since or whether it can be reached.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.plans import dimensions as D
from lumbung.plans import facts as FT
from lumbung.sources.tables import Sources


class StagedPlans:
    """How each dimension and fact follows from the extracts under ``stage_root``."""

    def __init__(self, spark: SparkSession, stage_root: str):
        read = lambda name: spark.read.parquet(f"{stage_root.rstrip('/')}/{name}")
        self.lines = read("transactions").withColumnRenamed("order_ip", "ip_address")
        self.refunds = read("refunds")
        self.src = Sources(spark, overrides={
            "customers": read("customers"), "customer_devices": read("devices"), "product_reviews": read("reviews")})

    def dimensions(self) -> dict[str, Callable[[], DataFrame]]:
        """An order's columns repeat on all its lines, which changes no minimum and no distinct row."""
        lines, src = self.lines, self.src
        return {
            "dim_customer": lambda: D.dim_customer(src),
            "dim_product": lambda: D.numbered("dim_product", sold_products(lines)),
            "dim_location": lambda: D.numbered("dim_location", D.location_rows(lines)),
            "dim_payment_method": lambda: D.numbered(
                "dim_payment_method", D.payment_method_rows(lines.where("payment_id IS NOT NULL"))),
            "dim_device": lambda: D.numbered("dim_device", D.choose_devices(
                D.device_candidates(src.customer_devices, lines, src.product_reviews))),
        }

    def facts(self, built: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
        dims = FT.Dimensions(self.src, **built)
        return {
            "fact_transactions": lambda: FT.number_transactions(FT.extract_rows(self.lines, dims)),
            "fact_reviews": lambda: FT.fact_reviews(self.src, dims),
            "fact_refunds": lambda: FT.fact_refunds(self.src, dims, refunds=self.refunds),
        }


def sold_products(lines: DataFrame) -> DataFrame:
    """One row for each product on an order line, with the names that the extract found for it."""
    return (lines.where("product_id IS NOT NULL")
            .select(F.col("product_id").alias("source_product_id"), "product_name", "category_name",
                    F.col("parent_category").alias("subcategory_name"), "base_price", F.lit(True).alias("is_active"))
            .distinct())
