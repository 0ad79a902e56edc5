"""Forecast monthly demand per product as its base level times a shop-wide seasonal factor.

The level is a weighted median, so a single bulk order does not inflate later forecasts.
The full history is used, with exponentially decaying weights that halve every ``half_life`` months.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.shop import Shop
from retailflow.workspace import materialize

HALF_LIFE_MONTHS = 12


def compute_monthly_demand(shop: Shop, cut_off: date) -> DataFrame:
    """Aggregate ``units`` and ``lines`` by product and ``month`` (offset from the cutoff month)."""
    month_offset = (
        (F.year("datePlaced") - cut_off.year) * 12
        + F.month("datePlaced")
        - cut_off.month
    )
    return (
        shop.lines_of(shop.orders.filter("datePlaced IS NOT NULL"))
        .filter("quantity > 0")
        .groupBy("product_id", month_offset.alias("month"))
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
    )


def compute_seasonal_factors(history: DataFrame, half_life: float) -> list[float]:
    """Return order line volume per ``month % 12`` relative to an average month, or 1 if unknown."""
    line_counts = dict(history.groupBy("month").agg(F.sum("lines")).collect())

    def weighted_mean(months: Collection[int]) -> float:
        # Decay by whole years so that recency does not favour any calendar month.
        latest_year = max(months) // 12
        weights = {
            month: 0.5 ** (12 * (latest_year - month // 12) / half_life)
            for month in months
        }
        return sum(line_counts[month] * weights[month] for month in months) / sum(
            weights.values()
        )

    seasons = (
        [month for month in line_counts if month % 12 == season] for season in range(12)
    )
    return [
        weighted_mean(months) / weighted_mean(line_counts) if months else 1.0
        for months in seasons
    ]


def forecast(
    products: DataFrame, history: DataFrame, horizon_months: int, half_life: float
) -> DataFrame:
    """Predict ``forecast_units`` per product for ``horizon_months`` from month 0, using prior demand."""
    seasonal_factor = F.lit(compute_seasonal_factors(history, half_life))[
        F.pmod("month", F.lit(12))
    ]
    decay = 0.5 ** (1 / half_life)

    def with_weight(units: Column, weight: Column) -> Column:
        return F.struct(units.alias("units"), weight.alias("weight"))

    def accumulate_to_median(acc: Column, month: Column) -> Column:
        updated = with_weight(month["units"], acc["weight"] + month["weight"])
        return F.when(acc["weight"] < F.col("half"), updated).otherwise(acc)

    # After a product's first sale, months without sales count as zero demand.
    half_weight = (1 - F.pow(decay, -F.min("month"))) / (1 - decay) / 2
    sales = F.collect_list(
        with_weight(F.col("units") / seasonal_factor, F.pow(decay, -1 - F.col("month")))
    )
    median = F.aggregate(
        "descending", with_weight(F.lit(0.0), F.lit(0.0)), accumulate_to_median
    )
    levels = (
        history.groupBy("product_id")
        .agg(
            F.sort_array(sales, asc=False).alias("descending"),
            half_weight.alias("half"),
        )
        .withColumn("level", F.when(median["weight"] >= F.col("half"), median["units"]))
    )
    return (
        products.join(levels, "product_id", "left")
        .withColumn("month", F.explode(F.lit(list(range(horizon_months)))))
        .select(
            "product_id",
            "month",
            (F.col("level") * seasonal_factor).alias("forecast_units"),
        )
        .fillna({"forecast_units": 0.0})
    )


def train_and_score(
    shop: Shop, cut_off: date, horizon_months: int, half_life: float = HALF_LIFE_MONTHS
) -> tuple[DataFrame, dict[str, float]]:
    """Forecast from the cutoff month onward and report MAE. The baseline repeats the prior month."""
    demand = materialize(compute_monthly_demand(shop, cut_off))
    actuals = demand.selectExpr("product_id", "month", "units AS actual_units")
    baseline = demand.filter("month = -1").selectExpr(
        "product_id", "units AS baseline_units"
    )
    evaluation_df = materialize(
        forecast(shop.products, demand.filter("month < 0"), horizon_months, half_life)
        .join(baseline, "product_id", "left")
        .join(actuals.filter("month >= 0"), ["product_id", "month"], "left")
        .fillna(0)
    )
    errors = evaluation_df.agg(
        F.mean(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias(
            "model_error"
        ),
        F.mean(F.abs(F.col("baseline_units") - F.col("actual_units"))).alias(
            "baseline_error"
        ),
    )
    month_start = F.add_months(F.lit(cut_off.replace(day=1)), "month").alias(
        "month_start"
    )
    forecasts = evaluation_df.select(
        "product_id", month_start, "forecast_units", "actual_units"
    )
    return forecasts, errors.first().asDict()
