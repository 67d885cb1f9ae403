"""Signals of fraud on single orders and days, and how well the order signals predict the shop's own flag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.keys import key_text
from lumbung.operators.medians import exact_medians
from lumbung.plans import linking, promotions, refunds, summary
from lumbung.sources.tables import Sources

LONG_AGO = "0001-01-01 00:00:00"  # stands for a first sighting without a time
EARTH_RADIUS_KM = 6371


def changes_before(orders: DataFrame, changes: DataFrame, hours: int) -> DataFrame:
    """``orders`` with the first and the number of their customer's ``changes`` in the hours before, both ends included.

    Orders and changes meet in slots of that many hours, so a customer with
    very many of both is compared slot by slot and not as a whole.
    """
    slot = lambda time: F.expr(f"timestampdiff(HOUR, TIMESTAMP_NTZ'{LONG_AGO}', {time}) div {hours}")
    near = changes.select("customer_id", "changed_at", F.explode(F.array(slot("changed_at"), slot("changed_at") + 1)).alias("slot"))
    recent = F.col("changed_at").between(F.col("order_date") - F.expr(f"INTERVAL {hours} HOURS"), F.col("order_date"))
    return (orders.withColumn("slot", slot("order_date")).join(near, ["customer_id", "slot"]).where(recent)
            .groupBy(*orders.columns).agg(F.min("changed_at").alias("first_change_at"), F.count("*").alias("changes")))


def account_takeover_signals(src: Sources, hours: int = 72) -> DataFrame:
    """Orders soon after a profile change, from a device and to a city that the customer had never used before it.

    Whether something was used before the change follows from its first use, so
    the customer's past is never joined row by row.
    """
    place = F.lower(linking.trim_space("shipping_city")).alias("place")
    known = "customer_id IS NOT NULL"
    orders = src.shop_orders.where(known)
    asked = orders.where("device_fingerprint IS NOT NULL AND shipping_city IS NOT NULL").select(
        "order_id", "customer_id", "order_date", "device_fingerprint", "shipping_city", "net_amount", "is_flagged", place)
    suspects = changes_before(asked, src.profile_changes.where(known).where("changed_at IS NOT NULL"), hours)

    seen = F.coalesce("first_seen", F.lit(LONG_AGO).cast("timestamp_ntz"))
    sightings = orders.select("customer_id", "device_fingerprint", "order_date").union(
        src.customer_devices.where(known).select("customer_id", "device_fingerprint", seen))
    first = lambda rows, *keys: rows.groupBy(*keys).agg(F.min("order_date").alias("first_use"))
    for uses, is_new in ((first(orders, "customer_id"), False),
                         (first(sightings, "customer_id", "device_fingerprint"), True),
                         (first(orders.select("customer_id", place, "order_date"), "customer_id", "place"), True)):
        before = F.col("first_use") < F.col("first_change_at")
        keys = [name for name in uses.columns if name != "first_use"]
        suspects = suspects.join(uses, keys).where(~before if is_new else before).drop("first_use")
    return suspects.select("order_id", "customer_id", "first_change_at", "changes", "order_date", "device_fingerprint",
                           "shipping_city", "net_amount", "is_flagged")


def distance_km(lat1: F.Column, lng1: F.Column, lat2: F.Column, lng2: F.Column) -> F.Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def shipping_location_outliers(src: Sources, km: float = 50) -> DataFrame:
    """Orders shipped farther than ``km`` from the median coordinates of all orders to the same city and province."""
    tidy = lambda name: F.lower(linking.trim_space(name))
    orders = (src.shop_orders.where("shipping_city IS NOT NULL AND shipping_lat BETWEEN -90 AND 90 AND shipping_lng BETWEEN -180 AND 180")
              .select("order_id", "customer_id", "shipping_city", "shipping_province", "shipping_lat", "shipping_lng", "is_flagged",
                      tidy("shipping_city").alias("city"), tidy("shipping_province").alias("province"))
              .withColumn("place", key_text(["city", "province"])))
    axes = orders.select("place", F.expr("stack(2, 'lat', shipping_lat, 'lng', shipping_lng) AS (axis, degrees)"))
    # A hundredth of a degree holds at most 100,000 different coordinates of seven decimals.
    medians = exact_medians(axes, ["place", "axis"], "degrees", F.floor(F.col("degrees") * 100))
    of = lambda axis: F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(f"centre_{axis}")
    centres = medians.groupBy("place").agg(of("lat"), of("lng"))
    degrees = [F.col(name).cast("double") for name in ("shipping_lat", "shipping_lng", "centre_lat", "centre_lng")]
    return (orders.join(centres, "place").withColumn("distance_km", distance_km(*degrees)).where(F.col("distance_km") > km)
            .select("order_id", "customer_id", "shipping_city", "shipping_province", "distance_km", "is_flagged"))


def fraud_spikes(src: Sources, days: int = 28, cases: int = 3, deviations: float = 3) -> DataFrame:
    """Days with at least ``cases`` flagged rows that lie far above the same city's last ``days`` days.

    Mean and deviation follow from the sum and the sum of squares of the days
    that have rows; all others count as zero without being made up.
    """
    parts = (summary.summary_transaction_fraud_by_order(src), summary.summary_fake_review(src), summary.summary_refund_abuse(src))
    day = F.unix_date(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
    rows = reduce(DataFrame.unionByName, parts).where("date_key IS NOT NULL").withColumn("day", day)
    past = Window.partitionBy("city", "fraud_type").orderBy("day").rangeBetween(-days, -1)
    total = lambda value: F.coalesce(F.sum(value).over(past), F.lit(0))
    flagged = F.col("flagged_transactions")
    begins = rows.groupBy("fraud_type").agg(F.min("day").alias("first_day"))
    found = (rows.withColumns({"cases_before": total(flagged), "squares": total(flagged * flagged)}).join(begins, "fraud_type")
             .where((F.col("day") - F.col("first_day") >= days) & (flagged >= cases))
             .withColumns({"expected": F.col("cases_before") / days,
                           "deviation": F.sqrt(days * F.col("squares") - F.col("cases_before") * F.col("cases_before")) / days}))
    return found.where(flagged > F.col("expected") + deviations * F.col("deviation")).select(
        "date_key", "city", "fraud_type", "flagged_transactions", "total_transactions", "fraud_amount", "expected", "deviation")


def orders_with_signals(src: Sources) -> dict[str, DataFrame]:
    """For each signal the orders that have it."""
    shared = linking.shared_devices(src).select("device_fingerprint")
    return {
        "new_account_orders": linking.new_account_orders(src), "geo_mismatch": linking.geo_mismatch(src),
        "suspicious_pricing": promotions.suspicious_pricing(src), "promo_outside_window": promotions.promo_outside_window(src),
        "duplicate_payments": refunds.duplicate_payments(src), "promo_stacking": promotions.promo_stacking(src),
        "account_takeover_signals": account_takeover_signals(src),
        "shared_devices": src.shop_orders.join(shared, "device_fingerprint", "left_semi"),
    }


def fraud_signal_lift(src: Sources) -> DataFrame:
    """Per signal: orders that have it, how many of them are flagged, and how that compares with all orders.

    "any" stands for orders with at least one signal, "none" for the others.
    """
    found = orders_with_signals(src)
    pairs = reduce(DataFrame.union, (orders.select("order_id", F.lit(name).alias("signal")) for name, orders in found.items()))
    per_order = pairs.groupBy("order_id").agg(F.collect_set("signal").alias("signals"))
    signals = F.coalesce(F.concat("signals", F.array(F.lit("any"))), F.array(F.lit("none")))
    counts = (src.shop_orders.select("order_id", C.is_true("is_flagged").alias("flagged")).join(per_order, "order_id", "left")
              .select("flagged", F.explode(signals).alias("signal"))
              .groupBy("signal").agg(F.count("*").alias("orders"), F.count_if("flagged").alias("flagged_orders")))
    names = src.spark.createDataFrame([(name,) for name in [*found, "any", "none"]], "signal string")
    everything = Window.partitionBy()  # ten rows
    whole = lambda name: F.sum(F.when(F.col("signal").isin("any", "none"), F.col(name))).over(everything)
    ratio = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    rows = names.join(counts, "signal", "left").na.fill(0).select("*", whole("orders").alias("all"), whole("flagged_orders").alias("all_flagged"))
    rate = ratio(F.col("flagged_orders"), F.col("orders"))
    return rows.select("signal", "orders", "flagged_orders", rate.alias("fraud_rate"),
                       ratio(rate, ratio(F.col("all_flagged"), F.col("all"))).alias("lift"),
                       ratio(F.col("flagged_orders"), F.col("all_flagged")).alias("caught_share"))
