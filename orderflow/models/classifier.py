"""Train, save, apply and evaluate a logistic regression on named features."""

from __future__ import annotations

import json
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.ordered import running_sum, with_ordered_measures
from orderflow.session import materialize
from orderflow.sources.folder import Folder

log = logging.getLogger(__name__)

METRICS_FILE = "quality.json"


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from the given SQL expressions."""
    return df.withColumn(
        "features",
        array_to_vector(F.expr(f"CAST(array({', '.join(features)}) AS array<double>)")),
    )


def fit(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    model_dir: str,
    falling: Sequence[str] = (),
) -> None:
    """Fit a classifier for the boolean ``label`` and save it in ``model_dir``.

    Features listed in ``falling`` are constrained to non-positive coefficients.
    """
    labelled = assemble_features(examples, features).selectExpr(
        "features", f"double({label}) AS label", "1D AS weight"
    )
    # One low-weight example per class keeps the fit well defined when the data lacks a class or is empty.
    prior = assemble_features(
        examples.sparkSession.range(2, numPartitions=1), ["0"] * len(features)
    )
    training = labelled.union(prior.selectExpr("features", "double(id)", "0.01D"))
    regression = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=50, tol=1e-5
    )
    if falling:
        bounds = [
            0.0 if feature in falling else sys.float_info.max for feature in features
        ]
        regression.setUpperBoundsOnCoefficients(Matrices.dense(1, len(bounds), bounds))
    regression.fit(training).save(f"{model_dir}/model")


def predict(
    df: DataFrame, features: Sequence[str], model_dir: str, probability_col: str
) -> DataFrame:
    """Add ``probability_col``, predicted by the model that :func:`fit` saved in ``model_dir``."""
    scored = LogisticRegressionModel.load(f"{model_dir}/model").transform(
        assemble_features(df, features)
    )
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(probability_col)
    )


def evaluate_predictions(
    scored: DataFrame, probability_col: str, label: str
) -> dict[str, float | None]:
    """Compute the exact ROC AUC (ties count half), the mean squared error (Brier score) and calibration metrics."""
    label_counts = scored.groupBy(F.col(probability_col).alias("chance")).agg(
        F.expr(f"double(count_if({label})) AS hits"),
        F.expr(f"double(count_if(NOT {label})) AS misses"),
    )
    ranked = with_ordered_measures(
        materialize(label_counts), [], ["chance"], misses_so_far=running_sum("misses")
    )
    row_count_sql = "sum(hits + misses)"
    metrics = ranked.selectExpr(
        f"bigint(coalesce({row_count_sql}, 0)) AS rows",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), sum(hits) * sum(misses)) AS roc_area",
        f"sum(hits * pow(1 - chance, 2) + misses * pow(chance, 2)) / {row_count_sql} AS squared_error",
        f"sum(chance * (hits + misses)) / {row_count_sql} AS mean_chance",
        f"sum(hits) / {row_count_sql} AS true_share",
    )
    return metrics.first().asDict()


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and save them alongside the model."""
    log.info("quality of the model in %s: %s", model_dir, metrics)
    Folder(spark, model_dir).write_text(METRICS_FILE, json.dumps(metrics, indent=2))
