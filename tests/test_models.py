"""Compare the models with simple baselines on held-out data and check for leakage of future data."""

import json
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderflow.models import cancellation, forecast, repeat_purchase
from orderflow.models.segments import Segmentation
from orderflow.plans import models
from orderflow.plans.dates import FORECAST_START, MODEL_CUTOFF
from orderflow.plans.sql_terms import RAW_PAYMENTS_CTE, to_money
from orderflow.sources.datasets import read_dataset
from tests.support import assert_same_rows, data_dir, frame, collect_sorted, run_sql

PROFILE_SCHEMA = (
    "customer_id string, payments bigint, spend double, cancel_share double"
)

# Reference queries for the output columns that do not depend on the fitted model.
NEW_ORDERS_SQL = f"""
WITH lives AS (
    SELECT order_id, customer_id, min(event_ts) FILTER (event_type = 'OrderCreated') AS created_at,
           min(event_ts) FILTER (event_type = 'OrderCancelled') AS cancelled_at
    FROM orders_raw WHERE order_id != '' GROUP BY ALL HAVING created_at IS NOT NULL)
SELECT order_id, customer_id, created_at, cancelled_at IS NOT NULL AS cancelled,
       (count(*) FILTER (cancelled_at < '{MODEL_CUTOFF}') OVER own + 1)
           / (count(*) FILTER (created_at < '{MODEL_CUTOFF}') OVER own + 5) AS baseline
FROM lives WINDOW own AS (PARTITION BY customer_id) QUALIFY created_at >= '{MODEL_CUTOFF}'
"""
PAYERS_SQL = f"""
SELECT customer_id, max(event_ts) FILTER (event_ts < '{MODEL_CUTOFF}') AS last_paid_at,
       bool_or(event_ts >= '{MODEL_CUTOFF}' AND event_ts < '{MODEL_CUTOFF + timedelta(30)}') AS paid_again
FROM orders_raw WHERE event_type = 'OrderPaid' AND customer_id != '' GROUP BY 1 HAVING last_paid_at IS NOT NULL
"""
PROFILES_SQL = f"""
SELECT customer_id, count(*) FILTER (event_type = 'OrderPaid') AS payments,
       coalesce(sum({to_money("amount")}) FILTER (event_type = 'OrderPaid'), 0)::DOUBLE AS spend,
       avg((event_type = 'OrderCancelled')::INTEGER) AS cancel_share
FROM orders_raw WHERE customer_id != '' GROUP BY 1
"""
FORECAST_DAYS_SQL = f"""
WITH {RAW_PAYMENTS_CTE}
SELECT forecast_day, (SELECT count(*) FROM raw_payments WHERE event_ts::DATE = forecast_day) AS actual,
       (SELECT count(*) / 28 FROM raw_payments WHERE '{FORECAST_START}' - event_ts::DATE BETWEEN 1 AND 28) AS baseline
FROM (SELECT DATE '{FORECAST_START}' + range::INTEGER AS forecast_day FROM range(28))
"""
SIGNALS_SQL = f"""
WITH {RAW_PAYMENTS_CTE},
paid AS (
    SELECT *, row_number() OVER (ORDER BY event_ts, event_id, order_id, currency, cash) AS place
    FROM (SELECT DISTINCT event_id, order_id, customer_id, event_ts, currency, cash FROM raw_payments))
SELECT p.event_id, p.customer_id, p.cash::DOUBLE AS amount,
       epoch(p.event_ts - max(q.event_ts) FILTER (q.place < p.place)) AS pause_seconds,
       (sum(q.cash) FILTER (q.event_ts > p.event_ts - INTERVAL 1 MINUTE))::DOUBLE AS minute_amount
FROM paid p JOIN paid q ON q.customer_id = p.customer_id AND q.place <= p.place
GROUP BY p.place, p.event_id, p.customer_id, p.cash, p.event_ts
"""


@pytest.fixture
def raw(spark):
    return read_dataset(spark, data_dir("sf0.1"), "orders_raw")


def to_sorted_pandas(df_or_sql, *sort_cols: str) -> pd.DataFrame:
    arrow_table = (
        run_sql(data_dir("sf0.1"), df_or_sql)
        if isinstance(df_or_sql, str)
        else df_or_sql.toArrow()
    )
    return arrow_table.to_pandas().sort_values(list(sort_cols), ignore_index=True)


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def read_quality_report(output_dir) -> dict:
    return json.loads((output_dir / "quality.json").read_text())


@pytest.mark.parametrize(
    "job, statement, is_sound",
    [
        (
            models.cancellation_risk_model,
            f"SELECT * EXCLUDE (baseline) FROM ({NEW_ORDERS_SQL})",
            "risk BETWEEN 0 AND 1",
        ),
        (models.repeat_purchase_model, PAYERS_SQL, "chance BETWEEN 0 AND 1"),
        (models.customer_segments, PROFILES_SQL, "segment BETWEEN 0 AND 3"),
        (
            models.daily_payment_forecast,
            FORECAST_DAYS_SQL,
            "forecast BETWEEN 0 AND 1000",
        ),
        (models.payment_anomaly_scores, SIGNALS_SQL, "anomaly_score BETWEEN 0 AND 100"),
    ],
    ids=["cancellation", "repeat_purchase", "segments", "forecast", "anomalies"],
)
def test_models_preserve_all_rows_on_edge_case_data(
    spark, awkward_dir, job, statement, is_sound
):
    result_df = job(spark, awkward_dir)
    expected = run_sql(awkward_dir, statement)
    assert_same_rows(result_df.select(expected.schema.names), expected)
    assert result_df.where(is_sound).count() == expected.num_rows > 0


def test_cancellation_risk(raw, tmp_path):
    keys = "order_id", "customer_id"
    expected = to_sorted_pandas(NEW_ORDERS_SQL, *keys)
    scored = to_sorted_pandas(
        cancellation.backtest(raw, MODEL_CUTOFF, str(tmp_path)), *keys
    )

    passthrough_cols = [*keys, "created_at", "cancelled"]
    assert scored[passthrough_cols].equals(expected[passthrough_cols])
    assert (
        roc_area(scored.risk, scored.cancelled)
        >= roc_area(expected.baseline, expected.cancelled) - 0.03
    )
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.05)
    assert read_quality_report(tmp_path)["roc_area"] == pytest.approx(
        roc_area(scored.risk, scored.cancelled)
    )

    censored_df = raw.where(
        f"event_ts < '{MODEL_CUTOFF}' OR event_type = 'OrderCreated'"
    )
    censored_scored = to_sorted_pandas(
        cancellation.backtest(censored_df, MODEL_CUTOFF, str(tmp_path / "blind")), *keys
    )
    assert np.allclose(censored_scored.risk, scored.risk, rtol=1e-9, atol=0)


def test_repeat_purchase(raw, tmp_path):
    expected = to_sorted_pandas(PAYERS_SQL, "customer_id")
    scored = to_sorted_pandas(
        repeat_purchase.backtest(raw, MODEL_CUTOFF, str(tmp_path)), "customer_id"
    )

    assert scored[expected.columns].equals(expected)
    assert (
        roc_area(scored.chance, scored.paid_again)
        >= roc_area(expected.last_paid_at, expected.paid_again) - 0.02
    )
    brier_score = ((scored.chance - scored.paid_again) ** 2).mean()
    assert brier_score < scored.paid_again.var(ddof=0)
    assert read_quality_report(tmp_path)["squared_error"] == pytest.approx(brier_score)

    pre_cutoff_df = raw.where(f"event_ts < '{MODEL_CUTOFF}'")
    pre_cutoff_scored = to_sorted_pandas(
        repeat_purchase.backtest(pre_cutoff_df, MODEL_CUTOFF, str(tmp_path / "blind")),
        "customer_id",
    )
    assert np.allclose(pre_cutoff_scored.chance, scored.chance, rtol=1e-9, atol=0)


def with_order_spike(raw_df, day: str):
    """Simulate an order spike by moving a third of all orders to the given day."""
    shifted_ts_sql = (
        f"TIMESTAMP_NTZ '{day}' + (event_ts - CAST(date(event_ts) AS timestamp_ntz))"
    )
    return raw_df.withColumn(
        "event_ts",
        F.expr(f"IF(pmod(xxhash64(order_id), 3) = 0, {shifted_ts_sql}, event_ts)"),
    )


@pytest.mark.parametrize("day", ["2024-11-29", "2024-12-20", "2025-01-15"])
def test_repeat_purchase_is_robust_to_order_spike_in_any_training_period(
    raw, tmp_path, day
):
    scored = to_sorted_pandas(
        repeat_purchase.backtest(
            with_order_spike(raw, day), MODEL_CUTOFF, str(tmp_path)
        ),
        "customer_id",
    )
    assert (
        roc_area(scored.chance, scored.paid_again)
        >= roc_area(scored.last_paid_at, scored.paid_again) - 0.02
    )
    assert ((scored.chance - scored.paid_again) ** 2).mean() < scored.paid_again.var(
        ddof=0
    )


def test_forecast_is_robust_to_single_order_spike(raw, tmp_path):
    forecast.backtest(
        with_order_spike(raw, "2025-01-10"), FORECAST_START, str(tmp_path)
    )
    assert (
        read_quality_report(tmp_path)["forecast_error"]
        <= 0.9 * read_quality_report(tmp_path)["baseline_error"]
    )


def test_payment_forecast(raw, tmp_path):
    payments = to_sorted_pandas(
        "SELECT event_ts::DATE AS day FROM orders_raw WHERE event_type = 'OrderPaid'",
        "day",
    )
    dates = [FORECAST_START + timedelta(offset) for offset in range(-28, 28)]
    daily_counts = payments.day.value_counts().reindex(dates, fill_value=0)
    predictions = to_sorted_pandas(
        forecast.backtest(raw, FORECAST_START, str(tmp_path)), "forecast_day"
    )

    assert list(zip(predictions.forecast_day, predictions.actual)) == list(
        daily_counts[28:].items()
    )
    assert np.allclose(predictions.baseline, daily_counts[:28].mean())
    errors = {
        f"{name}_error": (predictions[name] - predictions.actual).abs().mean()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast_error"] <= 0.9 * errors["baseline_error"]
    assert read_quality_report(tmp_path) == pytest.approx(errors)

    pre_cutoff_df = raw.where(f"event_ts < '{FORECAST_START}'")
    pre_cutoff_predictions = to_sorted_pandas(
        forecast.backtest(pre_cutoff_df, FORECAST_START, str(tmp_path / "blind")),
        "forecast_day",
    )
    assert np.allclose(
        pre_cutoff_predictions.forecast, predictions.forecast, rtol=1e-9, atol=0
    )


def test_segment_inertia_is_no_worse_than_spend_quartiles(spark):
    customers = to_sorted_pandas(
        models.customer_segments(spark, data_dir("sf0.1")), "spend", "customer_id"
    )
    features = np.log1p(customers[["payments", "spend"]].clip(0)).assign(
        cancel_share=customers.cancel_share
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(segments) -> float:
        return (
            ((features - features.groupby(segments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == customers.segment).mean() >= 0.98
    assert compute_inertia(customers.segment) <= compute_inertia(
        np.arange(len(features)) * 4 // len(features)
    )


def test_four_distinct_profiles_yield_four_segments_despite_duplicates(spark):
    rows = [(f"alike-{n}", 1, 100.0, 0.0) for n in range(500)]
    rows += [("a", 1, 101.0, 0.0), ("b", 1, -5.0, 0.0), ("c", 900, 1e9, 0.0)]
    segmentation = Segmentation.fit(frame(spark, PROFILE_SCHEMA, rows))
    assert (
        len(
            set(
                collect_sorted(
                    segmentation.assign(frame(spark, PROFILE_SCHEMA, rows)), "segment"
                )
            )
        )
        == 4
    )
    assert (
        segmentation.assign(frame(spark, PROFILE_SCHEMA, [("new", 800, 1e8, 0.5)]))
        .first()
        .segment
        == 3
    )


def test_injected_anomalies_rank_in_top_percentile(spark, raw, tmp_path):
    # Synthetic anomalies: two extremely large payments and a burst of payments from a new customer.
    start = datetime(2025, 1, 15, 12)
    anomalies = [("huge", "customer-1", start, 9e7)]
    anomalies += [
        (f"burst-{n}", "newcomer", start + timedelta(milliseconds=200 * n), 4000.0)
        for n in range(9)
    ]
    common_fields = {
        "event_type": "OrderPaid",
        "order_id": "planted",
        "currency": "RUB",
    }
    rows = [
        common_fields
        | dict(zip(["event_id", "customer_id", "event_ts", "amount"], row))
        for row in anomalies
    ]
    rows.append(
        rows[0]
        | {
            "event_id": "rare",
            "customer_id": "customer-900",
            "currency": "XAU",
            "amount": 9e8,
        }
    )
    raw.union(frame(spark, "orders_raw", rows)).write.parquet(
        str(tmp_path / "orders_raw.parquet")
    )

    scored = to_sorted_pandas(
        models.payment_anomaly_scores(spark, str(tmp_path)), "anomaly_score"
    )

    assert scored.anomaly_score.between(0, 100).all()
    top_signals = scored.tail(len(scored) // 100).set_index("event_id").main_signal
    assert top_signals["huge"] in ("amount", "burst")
    assert top_signals["rare"] in ("amount", "burst")
    assert top_signals["burst-8"] in ("pace", "burst")
