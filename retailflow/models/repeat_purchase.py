"""Repeat purchase prediction using logistic regression on order recency and frequency.

The model is trained on earlier cutoffs whose labels are fully observed by the prediction cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.session import run_in_parallel
from retailflow.shop import Shop
from retailflow.workspace import materialize

HORIZON_DAYS = 90
DAYS_PER_YEAR = 365
NUM_FEATURES = 7
RIDGE_PENALTY = 0.001
TOLERANCE = 1e-4


def build_customer_histories(
    shop: Shop, cut_offs: Sequence[date], season: date
) -> DataFrame:
    """Build features (``signals``) and labels (``ordered_again``) per customer and ``cut_off``.

    Features use only orders before the cutoff, and customers with none are excluded. One feature
    flags cutoffs at the same time of year as ``season``, since repeat purchases are highly seasonal.
    """
    order_age = F.datediff("cut_off", "datePlaced")
    past_order_age = F.when(order_age > 0, order_age)
    features = (
        F.count(past_order_age),
        F.count_if(past_order_age <= HORIZON_DAYS),
        F.count_if(past_order_age <= DAYS_PER_YEAR),
        F.min(past_order_age),
        F.max(past_order_age),
    )
    same_season = F.datediff(F.lit(season), "cut_off") % DAYS_PER_YEAR == 0
    recency_years = F.min(past_order_age) / DAYS_PER_YEAR
    return (
        shop.orders.withColumn("cut_off", F.explode(F.lit(list(cut_offs))))
        .groupBy("customer_id", "cut_off")
        .agg(
            F.count(past_order_age).alias("past_orders"),
            F.array(
                *map(F.log1p, features), recency_years, same_season.cast("int")
            ).alias("signals"),
            (F.count_if(order_age.between(1 - HORIZON_DAYS, 0)) > 0).alias(
                "ordered_again"
            ),
        )
        .filter("past_orders > 0")
        .join(shop.customers, "customer_id", "left_semi")
    )


def train(histories: DataFrame) -> LogisticRegressionModel:
    # Add one all-zero example per class so the fit is defined even if the data has a single class.
    dummy_rows = histories.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), NUM_FEATURES), F.col("id") == 1
    )
    examples = histories.select("signals", "ordered_again").union(dummy_rows)
    train_df = examples.select(
        _feature_vector(), F.col("ordered_again").cast("double").alias("label")
    )
    return LogisticRegression(regParam=RIDGE_PENALTY, tol=TOLERANCE).fit(train_df)


def predict(model: LogisticRegressionModel, histories: DataFrame) -> DataFrame:
    probability = vector_to_array("probability")[1].alias("probability")
    scored = model.transform(histories.select("*", _feature_vector()))
    return scored.select("customer_id", "past_orders", probability, "ordered_again")


def train_and_score(
    shop: Shop, cut_off: date, model_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    """Predict repeat purchases within ``HORIZON_DAYS`` of the cutoff, and save the model."""
    train_cut_offs = [
        cut_off - timedelta(days) for days in (HORIZON_DAYS, DAYS_PER_YEAR)
    ]
    histories = materialize(
        build_customer_histories(shop, [cut_off, *train_cut_offs], season=cut_off)
    )
    model = train(histories.filter(F.col("cut_off") < cut_off))
    predictions = predict(model, histories.filter(F.col("cut_off") == cut_off))

    evaluation_df = predictions.withColumn(
        "label", F.col("ordered_again").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc, _ = run_in_parallel(
        histories.sparkSession,
        lambda: evaluator.evaluate(evaluation_df),
        lambda: model.save(model_dir),
    )
    return predictions, {"area_under_roc": auc}


def _feature_vector() -> Column:
    return array_to_vector("signals").alias("features")
