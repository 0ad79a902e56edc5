"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.money import as_money
from retailflow.plans.sales.totals import order_totals
from retailflow.shop import Shop
from retailflow.sources.filesystem import Location
from retailflow.workspace import materialize

FEATURES = ("recency_days", "order_count", "spend")
# Grid cells per standard deviation. k-means runs on the cells, weighted by customer count, so the
# cost of an iteration is independent of the number of customers.
GRID_STEPS = 20
MAX_ITERATIONS = 100
TOLERANCE = 0.01
SEED = 7


def build_customer_features(shop: Shop) -> DataFrame:
    """Compute RFM features from dated orders, for every customer who has any."""
    as_of_date = shop.orders.agg(F.max("datePlaced")).scalar()
    return (
        order_totals(shop)
        .filter("datePlaced IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("datePlaced").alias("last_order"),
            F.count("*").alias("order_count"),
            as_money(F.greatest(F.sum("order_total"), as_money(F.lit(0)))).alias(
                "spend"
            ),
        )
        .join(shop.customers, "customer_id", "left_semi")
        .withColumn("recency_days", F.datediff(as_of_date, "last_order"))
        .select("customer_id", *FEATURES)
    )


@dataclass(frozen=True)
class Segmentation:
    """Standardization parameters for the log features, and cluster centres in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def train(cls, customers: DataFrame, num_segments: int) -> Segmentation:
        """Fit up to ``num_segments`` cluster centres, numbered in ascending order of spend."""
        log_features = [F.log1p(name) for name in FEATURES]
        stddev_exprs = (
            F.when(F.min(col) < F.max(col), F.stddev_pop(col)).otherwise(0)
            for col in log_features
        )
        means, stddevs = customers.agg(
            F.array(*map(F.mean, log_features)), F.array(*stddev_exprs)
        ).first()
        scaler = cls(means, stddevs, [[0.0] * len(FEATURES)])
        if not any(stddevs):
            return scaler

        scaled_features = scaler._point()
        cells = materialize(
            customers.groupBy(*(F.floor(col * GRID_STEPS) for col in scaled_features))
            .agg(
                F.array(*map(F.mean, scaled_features)).alias("point"),
                F.count("*").alias("customers"),
            )
            .select("point", "customers")
        )
        k_means = KMeans(
            weightCol="customers", maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=SEED
        )
        k_means.setK(min(num_segments, cells.count()))
        model = k_means.fit(cells.withColumn("features", array_to_vector("point")))
        centres = (centre.tolist() for centre in model.clusterCenters())
        return replace(scaler, centres=sorted(centres, key=lambda centre: centre[::-1]))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Segmentation:
        return cls(
            **json.loads(Location(spark, f"{model_dir}/segments.json").read_text())
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        Location(spark, f"{model_dir}/segments.json").create_text(
            json.dumps(asdict(self))
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of each customer's nearest cluster centre."""
        scaled_features = self._point()
        distances = (
            F.struct(
                sum(
                    (col - value) ** 2 for col, value in zip(scaled_features, centre)
                ).alias("distance"),
                F.lit(segment_id).alias("segment"),
            )
            for segment_id, centre in enumerate(self.centres)
        )
        return customers.withColumn(
            "segment", F.array_min(F.array(*distances))["segment"]
        )

    def _point(self) -> list[Column]:
        return [
            (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        ]
