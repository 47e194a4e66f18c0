"""Jobs that train and persist a model, then return predictions from the reloaded model."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.models import anomalies, cancellation, forecast, repeat_purchase
from orderflow.models.segments import Segmentation, build_customer_profiles
from orderflow.plans.dates import FORECAST_START, MODEL_CUTOFF
from orderflow.session import materialize, new_temp_path
from orderflow.sources.datasets import read_dataset


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new order's cancellation probability with a model trained on earlier orders."""
    raw_df = read_dataset(spark, data_dir, "orders_raw")
    return cancellation.backtest(
        raw_df, MODEL_CUTOFF, new_temp_path(spark, "cancellation-model")
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each paying customer's probability of a repeat purchase within 30 days."""
    raw_df = read_dataset(spark, data_dir, "orders_raw")
    return repeat_purchase.backtest(
        raw_df, MODEL_CUTOFF, new_temp_path(spark, "repeat-purchase-model")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four segments based on payments, spend and cancellations."""
    model_path = new_temp_path(spark, "segments")
    profiles_df = materialize(
        build_customer_profiles(read_dataset(spark, data_dir, "orders_raw")), "profiles"
    )
    Segmentation.fit(profiles_df).save(spark, model_path)
    return Segmentation.load(spark, model_path).assign(profiles_df)


def daily_payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily payments, with actuals and a constant baseline."""
    return forecast.backtest(
        read_dataset(spark, data_dir, "orders_raw"),
        FORECAST_START,
        new_temp_path(spark, "forecast"),
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each payment from its amount, velocity and trailing sum."""
    signals_df = materialize(
        anomalies.compute_signals(read_dataset(spark, data_dir, "orders_raw")),
        "signals",
    )
    histogram_table = anomalies.HISTOGRAMS.under(
        spark, new_temp_path(spark, "anomaly-model")
    )
    histogram_table.append(anomalies.build_histogram_rows(signals_df))
    return anomalies.score(signals_df, histogram_table.read())
