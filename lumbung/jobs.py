"""Every job of the library as a function of ``(spark, source_folder)``.

Each function reads the source tables it needs from ``source_folder`` (one
``<table>.parquet`` per table) and returns the job's result as a DataFrame.
Jobs that write (staging, loading, publishing, streaming) write below a fresh
folder inside ``spark.checkpoint.dir`` and return what they wrote, read back.

The functions here only wire a folder to the builders in ``lumbung.plans``
and ``lumbung.streaming``, which take DataFrames and can be reused on any
input, e.g. a batch of new rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lumbung.plans import approx, dimensions, extracts, facts, fraud_rates, history, linking, models, profile
from lumbung.plans import promotions, quality, refunds, reviews, segments, signals, summary, valid, warehouse
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.sinks import Warehouse
from lumbung.sources.tables import Sources, fresh_dir
from lumbung.streaming import jobs as streaming


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


def _job(build: Callable[[Sources], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A builder over source tables as a job over their folder."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return build(_src(spark, folder))
    job.__doc__ = build.__doc__
    return job


# Extracts and the warehouse tables.
extract_transactions = _job(extracts.extract_transactions)
extract_refunds = _job(extracts.extract_refunds)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_date(spark)


dim_customer = _job(dimensions.dim_customer)
dim_product = _job(dimensions.dim_product)
dim_location = _job(dimensions.dim_location)
dim_payment_method = _job(dimensions.dim_payment_method)
dim_device = _job(dimensions.dim_device)
fact_transactions = _job(facts.fact_transactions)
fact_reviews = _job(facts.fact_reviews)
fact_refunds = _job(facts.fact_refunds)
summary_transaction_fraud = _job(summary.summary_transaction_fraud)
summary_fake_review = _job(summary.summary_fake_review)
summary_refund_abuse = _job(summary.summary_refund_abuse)
agg_daily_fraud_summary = _job(summary.agg_daily_fraud_summary)
summary_transaction_fraud_by_order = _job(summary.summary_transaction_fraud_by_order)


# Running the warehouse.
def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "warehouse")
    return warehouse.warehouse_refresh(spark, _src(spark, folder), root)


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.load_warehouse(spark, _src(spark, folder), fresh_dir(spark, "load"))


def stage_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.stage_extracts(spark, _src(spark, folder), fresh_dir(spark, "stage"))


def publish_valid_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return valid.publish_valid_warehouse(spark, _src(spark, folder), fresh_dir(spark, "valid-warehouse"))


# Quality checks and the post-load report, over the tables built from the source.
def _built_tables(spark: SparkSession, folder: str) -> tuple[Sources, dict[str, DataFrame]]:
    """Build the ten warehouse tables once into a fresh folder and return them read back.

    Every check touches several tables that share dimensions; building them
    inside one plan would recompute each dimension wherever it is used.
    """
    src = _src(spark, folder)
    wh = Warehouse(spark, fresh_dir(spark, "checked"))
    return src, warehouse.build_tables(spark, warehouse.SourcePlans(src), wh, "build")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_built_tables(spark, folder)[1])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_built_tables(spark, folder)[1])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    src, t = _built_tables(spark, folder)
    return quality.check_foreign_keys(t, {n: src[n] for n in SOURCE_SCHEMAS})


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    src = _src(spark, folder)
    return quality.check_ranges(facts.fact_reviews(src), src.product_reviews, src.order_items)


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_widths(_built_tables(spark, folder)[1])


def quality_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_row_counts(spark, _built_tables(spark, folder)[1])


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _built_tables(spark, folder)[1]
    return quality.quality_metrics(t["fact_transactions"], t["fact_reviews"], t["fact_refunds"])


# Fraud analyses.
suspicious_pricing = _job(promotions.suspicious_pricing)
promo_abuse_per_user = _job(promotions.promo_abuse_per_user)
promo_usage_by_device = _job(promotions.promo_usage_by_device)
promo_total_limit = _job(promotions.promo_total_limit)
promo_outside_window = _job(promotions.promo_outside_window)
promo_stacking = _job(promotions.promo_stacking)
order_reconciliation = _job(refunds.order_reconciliation)
review_bombing = _job(reviews.review_bombing)
duplicate_reviews = _job(reviews.duplicate_reviews)
frequent_refunders_top_k = _job(refunds.frequent_refunders_top_k)
refund_to_spend_ratio = _job(refunds.refund_to_spend_ratio)
refund_exceeds_order = _job(refunds.refund_exceeds_order)
duplicate_payments = _job(refunds.duplicate_payments)
refund_processing_lag = _job(refunds.refund_processing_lag)
delivery_disputes = _job(refunds.delivery_disputes)
fraud_rate_by_account_type = _job(fraud_rates.fraud_rate_by_account_type)
fraud_rate_by_category = _job(fraud_rates.fraud_rate_by_category)
fraud_rate_by_province = _job(fraud_rates.fraud_rate_by_province)
fraud_rate_by_payment_channel = _job(fraud_rates.fraud_rate_by_payment_channel)
fraud_calendar_rollup = _job(fraud_rates.fraud_calendar_rollup)
fraud_weekend_holiday = _job(fraud_rates.fraud_weekend_holiday)
monthly_fraud_trend = _job(fraud_rates.monthly_fraud_trend)
flag_consistency = _job(fraud_rates.flag_consistency)
customer_risk_profile = _job(linking.customer_risk_profile)
shared_devices = _job(linking.shared_devices)
shared_subnets = _job(linking.shared_subnets)
shared_bank_accounts = _job(linking.shared_bank_accounts)
device_velocity = _job(linking.device_velocity)
fraud_ring_components = _job(linking.fraud_ring_components)
geo_mismatch = _job(linking.geo_mismatch)
new_account_orders = _job(linking.new_account_orders)
city_name_variants = _job(linking.city_name_variants)
late_arriving_orders = _job(linking.late_arriving_orders)
order_completeness = _job(linking.order_completeness)
approx_customers_per_device = _job(approx.approx_customers_per_device)
approx_order_amount_quantiles = _job(approx.approx_order_amount_quantiles)
approx_heavy_fingerprints = _job(approx.approx_heavy_fingerprints)


def _reported(name: str, result: models.ModelResult) -> DataFrame:
    """The scores; the held-out area under the ROC curve goes to the log."""
    logging.getLogger(__name__).info("%s: held-out area under the ROC curve %s", name, result.holdout_auc)
    return result.scores


def order_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    return _reported("order_fraud_model", models.order_fraud_model(_src(spark, folder)))


def review_flag_model(spark: SparkSession, folder: str) -> DataFrame:
    return _reported("review_flag_model", models.review_flag_model(_src(spark, folder)))


def refund_abuse_model(spark: SparkSession, folder: str) -> DataFrame:
    return _reported("refund_abuse_model", models.refund_abuse_model(_src(spark, folder)))


# Streaming: each call runs the stream over everything that has arrived, then returns the sink.
def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_daily_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    sink_dir, ckpt = _stream_dirs(spark, "stream_daily_fraud_summary")
    sink = streaming.KeyedTable(spark, sink_dir, ["date_key", "city"],
                                streaming.DAILY_SUMMARY_SCHEMA)
    q = streaming.daily_fraud_summary_stream(
        streaming.stream_table(spark, folder, "shop_orders"), sink, ckpt)
    q.awaitTermination()
    return sink.read()


def stream_flagged_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    sink_dir, ckpt = _stream_dirs(spark, "stream_flagged_order_alerts")
    q = streaming.flagged_order_alerts_stream(
        streaming.stream_table(spark, folder, "shop_orders"), sink_dir, ckpt)
    q.awaitTermination()
    return spark.read.parquet(sink_dir)


def stream_review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    sink_dir, ckpt = _stream_dirs(spark, "stream_review_bursts")
    sink = streaming.KeyedTable(spark, sink_dir, ["product_id", "window_start"],
                                streaming.REVIEW_BURST_SCHEMA)
    q = streaming.review_bursts_stream(
        streaming.stream_table(spark, folder, "product_reviews"), sink, ckpt)
    q.awaitTermination()
    return sink.read()


def stream_promo_usage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    sink_dir, ckpt = _stream_dirs(spark, "stream_promo_usage_dedup")
    q = streaming.promo_usage_dedup_stream(
        streaming.stream_table(spark, folder, "promo_usage"), sink_dir, ckpt)
    q.awaitTermination()
    return spark.read.parquet(sink_dir)


def stream_refund_account_alerts(spark: SparkSession, folder: str) -> DataFrame:
    sink_dir, ckpt = _stream_dirs(spark, "stream_refund_account_alerts")
    q = streaming.refund_account_alerts_stream(
        streaming.stream_table(spark, folder, "refund_records"), _src(spark, folder).customers,
        sink_dir, ckpt)
    q.awaitTermination()
    return spark.read.parquet(sink_dir)


promo_discount_overrun = _job(promotions.promo_discount_overrun)
rating_distortion = _job(reviews.rating_distortion)
fraud_rate_by_device_type = _job(fraud_rates.fraud_rate_by_device_type)
scan_customers = _job(extracts.customers_extract)
scan_devices = _job(extracts.devices_extract)
scan_reviews = _job(extracts.reviews_extract)
join_category_parent = _job(extracts.category_names)
ghost_orders = _job(facts.ghost_orders)
union_device_sources = _job(dimensions.device_sightings)
payment_failure_bursts = _job(refunds.payment_failure_bursts)
refund_velocity = _job(refunds.refund_velocity)
refund_clusters = _job(refunds.refund_clusters)
near_copied_reviews = _job(reviews.near_copied_reviews)
account_takeover_signals = _job(signals.account_takeover_signals)
shipping_location_outliers = _job(signals.shipping_location_outliers)
fraud_spikes = _job(signals.fraud_spikes)
fraud_signal_lift = _job(signals.fraud_signal_lift)
order_risk_features = _job(history.order_risk_features)
unusual_purchases = _job(history.unusual_purchases)
fraud_segments = _job(segments.fraud_segments)
profile_sources = _job(profile.profile_sources)
