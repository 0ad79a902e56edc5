"""Days-to-ship prediction using linear regression on state, weekday, month and order size."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.plans.fulfilment.waiting import days_to_ship
from retailflow.session import run_in_parallel, create_single_row_df
from retailflow.shop import Shop
from retailflow.workspace import materialize

ORDER_SIZE_CAP = 10
WAIT_QUANTILE = 0.98
RIDGE_PENALTY = 0.01


def build_order_features(shop: Shop, order_size_cap: int = ORDER_SIZE_CAP) -> DataFrame:
    """Return each dated order with the features known at order time and the ``actual_days`` label."""
    customer_states = shop.located_customers.select("customer_id", "state")
    features = {
        "state": F.col("state"),
        "weekday": F.dayofweek("datePlaced"),
        "month": F.month("datePlaced"),
        "size": F.least(F.coalesce("count", F.lit(0)), F.lit(order_size_cap)),
    }
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return (
        shop.orders.filter("datePlaced IS NOT NULL")
        .join(shop.lines.groupBy("order_id").count(), "order_id", "left")
        .join(customer_states, "customer_id", "left")
        .select(
            "order_id",
            "datePlaced",
            "dateShipped",
            F.when(days_to_ship() >= 0, days_to_ship()).alias("actual_days"),
            F.array(*tokens).alias("traits"),
        )
    )


def train(shipped_orders: DataFrame, max_wait_days: float) -> PipelineModel:
    """Fit a ridge regression on one weighted row per feature combination."""
    clipped_days = F.least("actual_days", F.lit(max_wait_days))
    train_df = shipped_orders.groupBy("traits").agg(
        F.mean(clipped_days).alias("label"), F.count("*").alias("orders")
    )
    # Add a row with negligible weight so the fit is defined even if no order has shipped yet.
    dummy_row = create_single_row_df(
        train_df.sparkSession, traits=["none"], label=0.0, orders=1e-6
    )
    train_df = materialize(train_df.union(dummy_row))
    vocab_size = train_df.select(F.explode("traits")).distinct().count()
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=vocab_size
    )
    regression = LinearRegression(weightCol="orders", regParam=RIDGE_PENALTY)
    return Pipeline(stages=[encoder, regression]).fit(train_df)


def predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    predicted_days = F.greatest("prediction", F.lit(0.0)).alias("predicted_days")
    return model.transform(orders).select("order_id", predicted_days, "actual_days")


def train_and_score(
    shop: Shop,
    cut_off: date,
    model_dir: str,
    order_size_cap: int = ORDER_SIZE_CAP,
    wait_quantile: float = WAIT_QUANTILE,
) -> tuple[DataFrame, dict[str, float]]:
    """Train on orders shipped before the cutoff and score orders placed on or after it.

    The model is saved to ``model_dir``. The baseline always predicts the median days to ship.
    """
    orders = materialize(build_order_features(shop, order_size_cap))
    shipped_orders = orders.filter(
        (F.col("dateShipped") < cut_off) & F.col("actual_days").isNotNull()
    )
    (quantiles,) = shipped_orders.agg(
        F.percentile("actual_days", [0.5, wait_quantile])
    ).first()
    median, max_wait_days = quantiles or (0.0, 0.0)

    model = train(shipped_orders, max_wait_days)
    predictions = predict(model, orders.filter(F.col("datePlaced") >= cut_off))
    errors = predictions.agg(
        F.mean(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias(
            "model_error"
        ),
        F.mean(F.abs(median - F.col("actual_days"))).alias("baseline_error"),
    )
    metrics, _ = run_in_parallel(
        orders.sparkSession, errors.first, lambda: model.save(model_dir)
    )
    return predictions, metrics.asDict()
