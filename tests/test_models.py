"""Test model holdout accuracy, absence of data leakage, and reloading of saved models."""

import json
from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.models import (
    demand,
    jobs,
    recommendations,
    repeat_purchase,
    segments,
    shipping_days,
)
from retailflow.sources.inputs import Inputs
from tests.building import frame, write_inputs
from tests.comparison import assert_matches_sql, rows_of, run_sql

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)


def read_metrics(output_dir):
    return json.loads((output_dir / "metrics.json").read_text())


def filter_before_cutoff(shop, cutoff):
    return shop.replace(orders=shop.orders.filter(F.col("datePlaced") < cutoff))


@pytest.mark.parametrize("tables", ["sf0.1", "awkward"])
def test_recommendations(spark, sample_dir, awkward_dir, tmp_path, tables):
    data_dir = awkward_dir if tables == "awkward" else sample_dir(tables)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, order_date in run_sql(
        get_equivalent_sql("dated_purchases"), data_dir
    ):
        (train if order_date < JULY else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    candidates = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )[10:]

    recs_by_customer = defaultdict(list)
    for row in sorted(
        jobs.recommend_products(spark, data_dir, str(tmp_path)).collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    assert set(recs_by_customer) <= set(train)
    assert {
        row.product_id for rows in recs_by_customer.values() for row in rows
    } <= set(candidates)
    hits = Counter()
    for customer, products in train.items():
        rows = recs_by_customer[customer]
        baseline = set(
            islice((item for item in candidates if item not in products), 10)
        )
        recommended = {row.product_id for row in rows} - products
        assert [row.rank_no for row in rows] == list(range(1, len(baseline) + 1))
        assert len(recommended) == len(baseline)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits["model_hits"] += len(recommended & holdout[customer])
        hits["baseline_hits"] += len(baseline & holdout[customer])
    assert read_metrics(tmp_path) == hits
    assert tables == "awkward" or hits["model_hits"] > 2 * hits["baseline_hits"]

    model = recommendations.Recommender.load(spark, str(tmp_path / "model"))
    assert model.popularity.count() == len(buyer_counts)
    neighbours = model.neighbours.collect()
    assert {row.suggested for row in neighbours} <= set(candidates)
    assert (
        max(Counter(row.product_id for row in neighbours).values())
        == recommendations.NUM_NEIGHBOURS
    )


def test_segments_are_compact_and_match_after_reload(spark, sample_dir, tmp_path):
    result = jobs.segment_customers(spark, sample_dir("sf0.01"), str(tmp_path))
    rows = result.collect()
    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(rows)), labels].sum() <= 0.4 * (points**2).sum()

    model = segments.Segmentation.load(spark, str(tmp_path / "model"))
    assert rows_of(model.assign(result.drop("segment"))) == rows_of(result)


@pytest.mark.parametrize("kinds", [1, 2])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, kinds):
    customers = (
        spark.range(9).selectExpr(f"id % {kinds}", "3", "0.1").toDF(*segments.FEATURES)
    )
    assigned = segments.Segmentation.train(customers, 5).assign(customers)
    assert (
        len(set(assigned.collect()))
        == assigned.select("segment").distinct().count()
        == kinds
    )


def test_shipping_model_beats_median_baseline(spark, sample_dir, tmp_path):
    result = jobs.predict_shipping_days(spark, sample_dir("sf0.01"), str(tmp_path))
    mae = fmean(
        abs(row.predicted_days - row.actual_days) for row in result.dropna().collect()
    )
    assert read_metrics(tmp_path)["model_error"] == pytest.approx(mae)
    assert mae <= 0.8 * read_metrics(tmp_path)["baseline_error"]

    orders = shipping_days.build_order_features(
        Inputs(spark, sample_dir("sf0.01")).shop
    )
    rescored_df = shipping_days.predict(
        PipelineModel.load(str(tmp_path / "model")), orders
    )
    assert rows_of(result) <= rows_of(rescored_df)


def test_shipping_model_ignores_shipments_after_cutoff(spark, awkward_dir, tmp_path):
    shop = Inputs(spark, awkward_dir).shop
    shipped_by_july = F.when(F.col("dateShipped") < JULY, F.col("dateShipped"))
    censored_shop = shop.replace(
        orders=shop.orders.withColumn("dateShipped", shipped_by_july)
    )
    full_df, _ = shipping_days.train_and_score(shop, JULY, str(tmp_path / "full"))
    censored_df, _ = shipping_days.train_and_score(
        censored_shop, JULY, str(tmp_path / "past")
    )
    assert_matches_sql(
        full_df.drop("predicted_days"),
        get_equivalent_sql("held_out_waits"),
        awkward_dir,
    )
    assert dict(full_df.drop("actual_days").collect()) == pytest.approx(
        dict(censored_df.drop("actual_days").collect())
    )


def test_repeat_purchase_model_auc_and_calibration(spark, sample_dir, tmp_path):
    rows = jobs.predict_repeat_purchase(
        spark, sample_dir("sf0.01"), str(tmp_path)
    ).collect()
    probs = np.array([row.probability for row in rows])
    labels = np.array([row.ordered_again for row in rows])
    auc = (np.sign(probs[labels, None] - probs[~labels]).mean() + 1) / 2
    assert auc >= 0.75
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert abs(probs.mean() - labels.mean()) <= 0.1
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def test_repeat_purchase_model_ignores_orders_after_cutoff(
    spark, awkward_dir, tmp_path
):
    shop = Inputs(spark, awkward_dir).shop
    full_df, _ = repeat_purchase.train_and_score(shop, OCTOBER, str(tmp_path / "full"))
    censored_shop = filter_before_cutoff(shop, OCTOBER)
    censored_df, _ = repeat_purchase.train_and_score(
        censored_shop, OCTOBER, str(tmp_path / "past")
    )
    assert_matches_sql(
        full_df.drop("probability"), get_equivalent_sql("held_out_repeats"), awkward_dir
    )
    probs = [
        dict(df.select("customer_id", "probability").collect())
        for df in (full_df, censored_df)
    ]
    assert probs[0] == pytest.approx(probs[1])


def test_forecasts_beat_last_month_baseline(spark, sample_dir, tmp_path):
    rows = jobs.forecast_product_demand(
        spark, sample_dir("sf0.1"), str(tmp_path)
    ).collect()
    mae = fmean(abs(row.forecast_units - row.actual_units) for row in rows)
    assert read_metrics(tmp_path)["model_error"] == pytest.approx(mae)
    assert mae < 0.9 * read_metrics(tmp_path)["baseline_error"]


def test_forecasts_ignore_orders_after_cutoff(spark, awkward_dir):
    shop = Inputs(spark, awkward_dir).shop
    full_df, _ = demand.train_and_score(shop, OCTOBER, 3)
    censored_df, _ = demand.train_and_score(
        filter_before_cutoff(shop, OCTOBER), OCTOBER, 3
    )
    assert_matches_sql(
        full_df.drop("forecast_units"),
        get_equivalent_sql("held_out_demand"),
        awkward_dir,
    )
    assert rows_of(full_df.drop("actual_units")) == rows_of(
        censored_df.drop("actual_units")
    )


def test_forecasts_apply_time_decay_to_full_history(spark):
    months = [(1, month, 10 if month >= -24 else 50, 1) for month in range(-120, 0)]
    history = frame(
        spark, months, product_id="bigint", month="int", units="int", lines="int"
    )
    products = history.select("product_id").distinct()
    for half_life, expected in (12, 10), (600, 50):
        assert demand.forecast(products, history, 1, half_life).collect() == [
            (1, 0, expected)
        ]


def test_shipping_model_vocabulary_is_not_truncated(spark):
    train_df = spark.range(1100).selectExpr(
        "array(string(id)) AS traits", "id % 7 AS actual_days"
    )
    assert set(shipping_days.train(train_df, 9).stages[0].vocabulary) > set(
        map(str, range(1100))
    )


def test_segment_features(spark, awkward_dir):
    features = segments.build_customer_features(Inputs(spark, awkward_dir).shop)
    assert_matches_sql(features, get_equivalent_sql("segment_features"), awkward_dir)


def test_predictions_without_training_data(spark, tmp_path):
    customers = [(1, *[None] * 8)]
    data_dir = write_inputs(
        tmp_path, customers=customers, orders=[(7, date(2024, 9, 1), None, 1)]
    )
    assert jobs.predict_shipping_days(spark, data_dir).collect() == [(7, 0.0, None)]
    assert jobs.predict_repeat_purchase(spark, data_dir).collect() == [
        (1, 1, 0.5, False)
    ]
