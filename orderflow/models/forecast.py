"""Forecast daily payment counts from weekly seasonality and a linear trend."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_PAYMENT
from orderflow.models.classifier import report_metrics, assemble_features
from orderflow.session import cached, materialize

# ``ahead`` is the offset in days from the first forecast day, negative for earlier days.
FEATURES = ("ahead", *(f"int(weekday(day) = {weekday})" for weekday in range(7)))

BASELINE_DAYS = 28

# Training weights decay exponentially with age, with this half-life.
HALF_LIFE_DAYS = 90

# The Cauchy loss is minimized by iterative reweighting: a residual of this many median absolute errors halves a
# day's weight. Outliers such as sales or outages therefore stay in the history without distorting the fit.
ROBUST_SCALE = 3.5
REWEIGHTING_ITERATIONS = 3


def count_daily_payments(raw: DataFrame) -> DataFrame:
    """Count the ``payments`` on each ``day`` that has an event of any type."""
    return raw.groupBy(F.expr("date(event_ts) AS day")).agg(
        F.expr(f"count_if({IS_PAYMENT}) AS payments")
    )


def _fill_calendar(
    daily: DataFrame, start: date, start_offset: int, end_offset: int
) -> DataFrame:
    offsets = daily.sparkSession.range(start_offset, end_offset, numPartitions=1)
    days = offsets.selectExpr("id AS ahead", f"DATE '{start}' + int(id) AS day")
    return days.join(daily, "day", "left").fillna({"payments": 0})


def train(daily: DataFrame, start: date, model_dir: str) -> None:
    """Fit a model on all :func:`count_daily_payments` rows before ``start`` and save it in ``model_dir``.

    Recent days without events are filled with 0. Older ones are omitted, as the table may not go back that far.
    """
    with_offsets = daily.selectExpr("*", f"date_diff(day, DATE '{start}') AS ahead")
    days = _fill_calendar(daily, start, -BASELINE_DAYS, 0).unionByName(
        with_offsets.filter(f"ahead < {-BASELINE_DAYS}")
    )
    recency = f"pow(2, ahead / {HALF_LIFE_DAYS}) AS recency"
    with cached(
        assemble_features(days, FEATURES).selectExpr(
            "features", "double(payments) AS label", recency
        )
    ) as history:
        fitted = history.withColumn(
            "prediction", F.lit(_weighted_median(history, "label"))
        )
        for _ in range(REWEIGHTING_ITERATIONS):
            scale = ROBUST_SCALE * max(
                _weighted_median(fitted, "abs(label - prediction)"), 1
            )
            weight = f"recency / (1 + pow((label - prediction) / {scale}, 2)) AS weight"
            regression = LinearRegression(
                weightCol="weight", regParam=0.01, solver="normal"
            )
            model = regression.fit(fitted.selectExpr("features", "label", weight))
            fitted = model.transform(history)
    model.save(f"{model_dir}/model")


def _weighted_median(history: DataFrame, value_sql: str) -> float:
    """Return the recency-weighted median of ``value_sql`` over all days."""
    return history.selectExpr(
        f"percentile({value_sql}, 0.5, ceil(recency * 1e6))"
    ).first()[0]


def predict(
    daily: DataFrame, start: date, model_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Return the saved model's ``forecast`` from ``start``, with the ``actual`` count and a constant ``baseline``."""
    baseline = (
        _fill_calendar(daily, start, -BASELINE_DAYS, 0)
        .agg(F.avg("payments"))
        .first()[0]
    )
    horizon_df = assemble_features(
        _fill_calendar(daily, start, 0, horizon_days), FEATURES
    )
    return (
        LinearRegressionModel.load(f"{model_dir}/model")
        .transform(horizon_df)
        .selectExpr(
            "day AS forecast_day",
            "greatest(prediction, 0) AS forecast",
            "payments AS actual",
        )
        .withColumn("baseline", F.lit(baseline))
    )


def backtest(
    raw: DataFrame, start: date, model_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Train on days before ``start``, forecast from it, and report the mean absolute errors of model and baseline."""
    daily = materialize(count_daily_payments(raw), "daily-payments")
    train(daily, start, model_dir)
    forecasts = predict(daily, start, model_dir, horizon_days)
    errors = forecasts.selectExpr(
        *(
            f"avg(abs({name} - actual)) AS {name}_error"
            for name in ("forecast", "baseline")
        )
    )
    report_metrics(raw.sparkSession, model_dir, errors.first().asDict())
    return forecasts
