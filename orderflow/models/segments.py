"""Customer segmentation by payment frequency, spend and cancellation rate."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.events import IS_CANCELLATION, IS_PAYMENT
from orderflow.functions.money import to_money
from orderflow.models.classifier import assemble_features
from orderflow.sources.folder import Folder

FEATURES = ("log1p(payments)", "log1p(greatest(spend, 0))", "cancel_share")

_MODEL_FILE = "segments.json"


def build_customer_profiles(events_df: DataFrame) -> DataFrame:
    """Return one row per customer with their payment count, total spend and cancellation rate."""
    return (
        events_df.filter("customer_id != ''")
        .withColumn("value", to_money(f"IF({IS_PAYMENT}, amount, 0)"))
        .groupBy("customer_id")
        .agg(
            F.expr(f"count_if({IS_PAYMENT}) AS payments"),
            F.expr("double(sum(value)) AS spend"),
            F.expr(f"count_if({IS_CANCELLATION}) / count(*) AS cancel_share"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """The feature scaling parameters and cluster centroids needed to assign a customer to a segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles_df: DataFrame, num_segments: int = 4, seed: int = 1
    ) -> Segmentation:
        """Fit k-means on :func:`build_customer_profiles` output. Materialize it first, as it is read repeatedly."""
        stddevs_sql = ", ".join(
            f"IF(min({feature}) = max({feature}), 0, stddev_pop({feature}))"
            for feature in FEATURES
        )
        count, means, stddevs = profiles_df.selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({feature})' for feature in FEATURES)})",
            f"array({stddevs_sql})",
        ).first()
        if not count:
            origin = [0.0] * len(FEATURES)
            return cls(origin, origin, [origin])
        scaler = cls(means, stddevs, [])
        # Use more initialization steps than the default so every cluster is populated even with few distinct points.
        kmeans = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments + 1, maxIter=100, tol=1e-3
        )
        model = kmeans.fit(assemble_features(profiles_df, scaler._point()))
        return cls(
            means,
            stddevs,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Segmentation:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(Folder(spark, model_dir).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the scaling parameters and centroids to ``model_dir`` as JSON."""
        Folder(spark, model_dir).write_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    def assign(self, profiles_df: DataFrame) -> DataFrame:
        """Assign each profile the ``segment`` with the nearest centroid. Segment 0 has the lowest payment frequency."""
        scaled_features = self._point()
        distances = (
            " + ".join(
                f"pow({feature} - ({coordinate!r}D), 2)"
                for feature, coordinate in zip(scaled_features, centroid)
            )
            for centroid in self.centres
        )
        candidates_sql = ", ".join(
            f"struct({distance} AS distance, {segment_id} AS segment)"
            for segment_id, distance in enumerate(distances)
        )
        return profiles_df.selectExpr(
            "*", f"array_min(array({candidates_sql})).segment AS segment"
        )

    def _point(self) -> list[str]:
        return [
            f"({feature} - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
            for feature, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]
