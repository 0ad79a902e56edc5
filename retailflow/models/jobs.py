"""Model training and batch inference jobs.

Each job writes to ``folder``, which defaults to a new temporary directory. The model is saved to
``model`` and its holdout metrics to ``metrics.json``. The metrics are also logged.
"""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retailflow.models import (
    demand,
    recommendations,
    repeat_purchase,
    segments,
    shipping_days,
)
from retailflow.sources.filesystem import Location
from retailflow.sources.inputs import Inputs
from retailflow.workspace import materialize, new_temp_path

logger = logging.getLogger(__name__)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: date = date(2024, 7, 1),
    top_k: int = 10,
    num_neighbours: int = recommendations.NUM_NEIGHBOURS,
) -> DataFrame:
    """Train a recommender and return the top products for each customer, excluding best sellers.

    ``num_neighbours`` controls model size: the number of eligible neighbours kept per product.
    """
    folder = folder or new_temp_path(spark, "recommendations")
    shop = Inputs(spark, data_dir).shop
    results = recommendations.train_and_score(
        shop, cut_off, top_k, f"{folder}/model", num_neighbours
    )
    return _report_results(folder, *results)


def segment_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None, num_segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) for targeting."""
    customers = materialize(
        segments.build_customer_features(Inputs(spark, data_dir).shop)
    )
    model = segments.Segmentation.train(customers, num_segments)
    model.save(spark, f"{folder or new_temp_path(spark, 'segments')}/model")
    return model.assign(customers)


def predict_shipping_days(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: date = date(2024, 7, 1),
    order_size_cap: int = shipping_days.ORDER_SIZE_CAP,
    wait_quantile: float = shipping_days.WAIT_QUANTILE,
) -> DataFrame:
    """Train a days-to-ship model and apply it to orders placed on or after the cutoff.

    The order size feature is capped at ``order_size_cap`` lines. Training labels are clipped at the
    ``wait_quantile`` quantile so that the few orders delayed for weeks do not skew the fit. Set it
    to 1 to disable clipping.
    """
    folder = folder or new_temp_path(spark, "shipping-days")
    shop = Inputs(spark, data_dir).shop
    model_dir = f"{folder}/model"
    results = shipping_days.train_and_score(
        shop, cut_off, model_dir, order_size_cap, wait_quantile
    )
    return _report_results(folder, *results)


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict which customers are likely to order again within 90 days of the cutoff."""
    folder = folder or new_temp_path(spark, "repeat-purchase")
    shop = Inputs(spark, data_dir).shop
    return _report_results(
        folder, *repeat_purchase.train_and_score(shop, cut_off, f"{folder}/model")
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cut_off: date = date(2024, 10, 1),
    horizon_months: int = 3,
    half_life: float = demand.HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast monthly units per product from the cutoff month onward, for inventory planning.

    All earlier months are used, with weights that halve every ``half_life`` months.
    """
    folder = folder or new_temp_path(spark, "demand")
    shop = Inputs(spark, data_dir).shop
    return _report_results(
        folder, *demand.train_and_score(shop, cut_off, horizon_months, half_life)
    )


def _report_results(
    folder: str, predictions: DataFrame, metrics: dict[str, float]
) -> DataFrame:
    Location(predictions.sparkSession, f"{folder}/metrics.json").create_text(
        json.dumps(metrics)
    )
    logger.info("held-out scores in %s: %s", folder, metrics)
    return predictions
