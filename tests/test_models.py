"""Fraud scores: every row scored in [0, 1], held-out rows unseen in training, AUC above 0.65."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from lumbung.plans import models
from lumbung.sources.tables import Sources


@pytest.mark.parametrize("build,table,id_col,score", [
    (models.order_fraud_model, "shop_orders", "order_id", "fraud_score"),
    (models.review_flag_model, "product_reviews", "review_id", "flag_score"),
    (models.refund_abuse_model, "refund_records", "refund_id", "abuse_score"),
])
def test_model_scores(spark, sf001, build, table, id_col, score):
    src = Sources(spark, sf001)
    result = build(src)
    scores = result.scores
    assert scores.columns == [id_col, score]
    assert scores.count() == src[table].count()
    bad = scores.where(F.col(score).isNull() | (F.col(score) < 0) | (F.col(score) > 1)).count()
    assert bad == 0
    assert result.holdout_auc is not None and result.holdout_auc >= 0.65


def test_held_out_labels_do_not_change_training(spark, sf001):
    """Flipping every held-out label leaves the scores of training rows unchanged."""
    src = Sources(spark, sf001)
    flipped = src.shop_orders.withColumn(
        "is_flagged", F.when(F.col("order_id") % 5 == 0, ~F.col("is_flagged")).otherwise(F.col("is_flagged")))
    a = models.order_fraud_model(src).scores
    b = models.order_fraud_model(src.with_tables(shop_orders=flipped)).scores
    diff = (a.join(b.withColumnRenamed("fraud_score", "other"), "order_id")
            .where(F.abs(F.col("fraud_score") - F.col("other")) > 1e-9).count())
    assert diff == 0


def test_scores_do_not_repeat_the_joins_of_the_features(spark, sf0001, capsys):
    models.review_flag_model(Sources(spark, sf0001)).scores.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Join" not in plan and "Exchange" not in plan
