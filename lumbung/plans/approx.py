"""Approximate aggregates: distinct customers per device, amount quantiles, hot devices.

All three are mergeable sketches, so each task summarises its rows in bounded
memory and only the summaries are shuffled:

* distinct customers: DataSketches HLL (``hll_sketch_agg``), which stores small
  groups as an exact coupon list and switches to an HLL array when they grow;
* quantiles: Spark's Greenwald-Khanna ``percentile_approx``;
* heavy hitters: Spark's frequent-items sketch ``approx_top_k``, then an exact
  recount of the few candidates it leaves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.sources.tables import Sources


def approx_customers_per_device(src: Sources, lg_config_k: int = 14) -> DataFrame:
    """Orders and estimated distinct customers per fingerprint.

    Groups below a few hundred customers are counted from the sketch's exact
    coupon list; larger ones have a relative standard error of about 0.8%
    (lg_config_k = 14), so the 5% bound is over six standard errors.
    """
    o = src.shop_orders.where(F.col("device_fingerprint").isNotNull()
                              & F.col("customer_id").isNotNull())
    out = o.groupBy("device_fingerprint").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
    return out.select("device_fingerprint", "orders",
                      F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers"))


def approx_order_amount_quantiles(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of net amount per shipping city."""
    o = src.shop_orders.select(F.col("shipping_city").alias("city"),
                               F.col("net_amount").cast("double").alias("amount"))
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    out = o.groupBy("city").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("city", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_heavy_fingerprints(src: Sources, share: float = 0.005,
                              error: float = 0.001) -> DataFrame:
    """Fingerprints behind at least ``share`` of all orders that carry one.

    ``approx_top_k`` tracks enough items to be off by at most ``error`` of all
    orders, so every such fingerprint is among its first ``1 / (share - error)``
    -- a bound independent of the data size.  These are recounted exactly by a
    broadcast join.
    """
    fps = src.shop_orders.where(F.col("device_fingerprint").isNotNull()).select(
        F.col("device_fingerprint").alias("key"))
    # A sketch of m counters is off by at most 3.5 / m of the rows.
    most, tracked = math.ceil(1 / (share - error)), math.ceil(3.5 / error)
    summary = fps.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(key, {most}, {tracked})").alias("top"))
    candidates = summary.select("n", F.explode("top.item").alias("key"))
    exact = (fps.join(F.broadcast(candidates), "key").groupBy("key", "n")
             .agg(F.count(F.lit(1)).alias("orders")))
    return (exact.where(F.col("orders") >= share * F.col("n"))
            .select(F.col("key").alias("device_fingerprint"),
                    F.col("orders").cast("double").alias("approx_orders")))
