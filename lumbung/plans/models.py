"""Supervised scores for the shop's three fraud flags: orders, reviews and refunds.

Features are built with joins and grouped aggregates over the source tables;
the learner is Spark ML's gradient-boosted trees, trained on the executors.
Rows whose id is divisible by 5 are held out: they are never used for
training, and the area under the ROC curve on them is reported with the
scores.  Every row, held out or not, gets a score in [0, 1].
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.plans.dimensions import sold_product_ids
from lumbung.plans.linking import trim_space
from lumbung.sources.tables import Sources, work_dir

HOLDOUT_MODULUS = 5


@dataclass
class ModelResult:
    scores: DataFrame          # (id, score)
    holdout_auc: float | None  # area under ROC on held-out rows with a label


def _num(c: str | Column) -> Column:
    return F.coalesce(C.col(c).cast("double"), F.lit(-1.0))


def _flag(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def train_and_score(features: DataFrame, id_col: str, label_col: str, score_col: str,
                    feature_cols: list[str], seed: int = 7) -> ModelResult:
    """Fit on non-held-out labelled rows, score every row, report held-out AUC."""
    work_dir(features.sparkSession)
    held_out = (F.col(id_col) % HOLDOUT_MODULUS) == 0
    # Training, evaluation and scores each read the features; their joins run once.
    data = features.withColumn("_label", F.col(label_col).cast("double")).checkpoint()
    train = data.where(~held_out & F.col("_label").isNotNull())
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_features",
                                handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=40, maxDepth=4,
                        stepSize=0.1, subsamplingRate=0.8, minInstancesPerNode=5, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(data).withColumn(
        score_col, vector_to_array("probability")[1].cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="_label",
                                              metricName="areaUnderROC")
    test = scored.where(held_out & F.col("_label").isNotNull())
    auc = evaluator.evaluate(test) if not test.isEmpty() else None
    return ModelResult(scored.select(id_col, score_col), auc)


def order_features(src: Sources) -> DataFrame:
    o = src.shop_orders
    customers = src.customers.select("customer_id", "registered_at", F.col("city").alias("home"),
                                     "account_type")
    registry = src.customer_devices.select("device_fingerprint").distinct().withColumn(
        "_registered", F.lit(1.0))
    fp_customers = (o.where(F.col("device_fingerprint").isNotNull())
                    .groupBy("device_fingerprint")
                    .agg(F.count_distinct("customer_id").alias("_fp_customers")))
    pays = src.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_payments"),
        F.count_if(F.col("payment_status") == "failed").alias("_failed"),
        F.count_distinct("payment_method").alias("_methods"))
    products = src.products.select("product_id", "base_price")
    items = (src.order_items.join(products, "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.min(F.try_divide(F.col("unit_price"), F.col("base_price"))).alias("_min_price_ratio"),
        F.max("quantity").alias("_max_qty")))
    f = (o.join(customers, "customer_id", "left").join(registry, "device_fingerprint", "left")
         .join(fp_customers, "device_fingerprint", "left").join(pays, "order_id", "left")
         .join(items, "order_id", "left"))
    days_since_reg = F.timestamp_diff("HOUR", F.col("registered_at"), F.col("order_date")) / 24.0
    return f.select(
        "order_id", "is_flagged",
        F.hour("order_date").cast("double").alias("hour"),
        _num(F.log1p(F.col("net_amount").cast("double"))).alias("log_net"),
        _num(F.try_divide(F.col("discount_amount"), F.col("total_amount"))).alias("discount_share"),
        _flag(F.col("promo_id").isNotNull()).alias("has_promo"),
        _flag(F.col("device_fingerprint").isNull()).alias("no_device"),
        F.coalesce("_registered", F.lit(0.0)).alias("device_registered"),
        _num("_fp_customers").alias("device_customers"),
        _num(days_since_reg).alias("days_since_registration"),
        _flag(F.lower(trim_space("home")) != F.lower(trim_space("shipping_city")))
        .alias("geo_mismatch"),
        _flag(F.col("customer_id").isNull()).alias("no_customer"),
        _num(F.timestamp_diff("HOUR", F.col("order_date"), F.col("created_at"))).alias("record_lag"),
        _num("_payments").alias("payments"), _num("_failed").alias("failed_payments"),
        _num("_methods").alias("payment_methods"), _num("_items").alias("items"),
        _num("_min_price_ratio").alias("min_price_ratio"), _num("_max_qty").alias("max_qty"),
        _flag(F.col("ip_address").contains(":")).alias("ipv6"))


ORDER_FEATURES = ["hour", "log_net", "discount_share", "has_promo", "no_device",
                  "device_registered", "device_customers", "days_since_registration",
                  "geo_mismatch", "no_customer", "record_lag", "payments", "failed_payments",
                  "payment_methods", "items", "min_price_ratio", "max_qty", "ipv6"]


def order_fraud_model(src: Sources) -> ModelResult:
    return train_and_score(order_features(src), "order_id", "is_flagged", "fraud_score",
                           ORDER_FEATURES)


def review_features(src: Sources) -> DataFrame:
    # Texts are only measured and told apart, so their lengths and hashes go through the joins in their place.
    r = src.product_reviews.select(
        "review_id", "product_id", "customer_id", "order_id", "rating", "is_verified", "review_source", "device_fingerprint",
        "is_flagged", "reviewed_at", F.char_length("review_text").alias("_text_length"),
        F.char_length("review_title").alias("_title_length"),
        F.when(F.col("review_text").isNotNull(), F.xxhash64("review_text")).alias("_text"))
    day = F.to_date("reviewed_at")
    per_day = (r.groupBy("product_id", day.alias("_d"))
               .agg(F.count(F.lit(1)).alias("_day_reviews"),
                    F.count_if(F.col("rating") <= 2).alias("_day_low")))
    per_customer = r.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cust_reviews"))
    copies = (r.groupBy("customer_id", "product_id", "_text_length", "_text")
              .agg(F.count(F.lit(1)).alias("_copies")))
    registry = src.customer_devices.select("device_fingerprint").distinct().withColumn(
        "_registered", F.lit(1.0))
    sold = sold_product_ids(src).withColumn("_sold", F.lit(1.0))
    f = (r.withColumn("_d", day).join(per_day, ["product_id", "_d"], "left")
         .join(per_customer, "customer_id", "left")
         .join(copies, ["customer_id", "product_id", "_text_length", "_text"], "left")
         .join(registry, "device_fingerprint", "left").join(sold, "product_id", "left"))
    return f.select(
        "review_id", "is_flagged",
        _num("rating").alias("rating"),
        _flag(F.col("rating") == 1).alias("one_star"),
        _flag(F.hour("reviewed_at").isin(20, 21)).alias("evening"),
        _flag(F.col("review_source") == "api_import").alias("api_import"),
        _flag(F.col("review_source") == "web").alias("web"),
        _flag(F.col("is_verified")).alias("verified"),
        _num("_text_length").alias("text_length"),
        _num("_title_length").alias("title_length"),
        _flag(F.col("order_id").isNotNull()).alias("has_order"),
        _flag(F.col("device_fingerprint").isNull()).alias("no_device"),
        F.coalesce("_registered", F.lit(0.0)).alias("device_registered"),
        _num(F.hour("reviewed_at")).alias("hour"),
        _num("_day_reviews").alias("product_day_reviews"),
        _num("_day_low").alias("product_day_low"),
        _num("_cust_reviews").alias("customer_reviews"),
        _num("_copies").alias("copies"),
        F.coalesce("_sold", F.lit(0.0)).alias("product_sold"))


REVIEW_FEATURES = ["rating", "one_star", "evening", "api_import", "web", "verified", "text_length", "title_length",
                   "has_order", "no_device", "device_registered", "hour", "product_day_reviews",
                   "product_day_low", "customer_reviews", "copies", "product_sold"]


def review_flag_model(src: Sources) -> ModelResult:
    return train_and_score(review_features(src), "review_id", "is_flagged", "flag_score",
                           REVIEW_FEATURES)


def refund_features(src: Sources) -> DataFrame:
    r = src.refund_records
    customers = src.customers.select("customer_id", "bank_account", "registered_at")
    orders = src.shop_orders.select(F.col("order_id"), F.col("customer_id").alias("_order_customer"),
                                    "net_amount", F.col("is_flagged").alias("_order_flagged"),
                                    "order_date")
    per_customer = r.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cust_refunds"))
    per_order = r.groupBy("order_id").agg(F.count(F.lit(1)).alias("_order_refunds"))
    account_customers = (r.where(F.col("refund_to_account").isNotNull())
                         .select("refund_to_account", "customer_id")
                         .unionByName(src.customers.where(F.col("bank_account").isNotNull())
                                      .select(F.col("bank_account").alias("refund_to_account"),
                                              "customer_id"))
                         .groupBy("refund_to_account")
                         .agg(F.count_distinct("customer_id").alias("_acct_customers")))
    account_refunds = (r.where(F.col("refund_to_account").isNotNull())
                       .groupBy("refund_to_account").agg(F.count(F.lit(1)).alias("_acct_refunds")))
    pays = src.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_payments"))
    # Joins on the same key follow each other, so that they share one shuffle.
    f = (r.join(customers, "customer_id", "left").join(per_customer, "customer_id", "left")
         .join(account_refunds, "refund_to_account", "left").join(account_customers, "refund_to_account", "left")
         .join(orders, "order_id", "left").join(per_order, "order_id", "left").join(pays, "order_id", "left"))
    categories = ["product_damage", "wrong_item", "not_received", "duplicate", "other"]
    return f.select(
        "refund_id", "is_flagged",
        _flag(C.col("refund_to_account") != C.col("bank_account")).alias("other_account"),
        _num(F.try_divide(F.col("refund_amount"), F.col("net_amount"))).alias("amount_share"),
        _num(F.log1p(F.col("refund_amount").cast("double"))).alias("log_amount"),
        *[_flag(F.col("refund_category") == c).alias(f"cat_{c}") for c in categories],
        _num(F.timestamp_diff("HOUR", F.col("created_at"), F.col("processed_at"))).alias("lag"),
        _num(F.timestamp_diff("HOUR", F.col("order_date"), F.col("created_at"))).alias("age"),
        _num("_cust_refunds").alias("customer_refunds"),
        _num("_order_refunds").alias("order_refunds"),
        _num("_acct_customers").alias("account_customers"),
        _num("_acct_refunds").alias("account_refunds"),
        _flag(F.col("refund_to_account").isNull()).alias("no_account"),
        _flag(F.col("_order_customer") != F.col("customer_id")).alias("other_customer"),
        _flag(F.col("_order_flagged")).alias("order_flagged"),
        _num("_payments").alias("payments"))


REFUND_FEATURES = ["other_account", "amount_share", "log_amount", "cat_product_damage",
                   "cat_wrong_item", "cat_not_received", "cat_duplicate", "cat_other", "lag",
                   "age", "customer_refunds", "order_refunds", "account_customers", "account_refunds",
                   "no_account",
                   "other_customer", "order_flagged", "payments"]


def refund_abuse_model(src: Sources) -> ModelResult:
    return train_and_score(refund_features(src), "refund_id", "is_flagged", "abuse_score",
                           REFUND_FEATURES)
