"""Cancellation risk model for new orders.

An order's features are the historical cancellation odds of its customer and its source. Training mirrors
inference: orders from the last weeks before the cutoff get point-in-time features as of the start of
that period, so an order's own outcome never leaks into its features.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_CANCELLATION, IS_CREATION
from orderflow.functions.times import to_timestamp_sql
from orderflow.models import classifier
from orderflow.operators.skew import salted_join
from orderflow.orders.lifecycle import ORDER_KEY
from orderflow.session import materialize

FEATURES = ("customer_id_odds", "event_source_odds")

# Smoothing prior: a customer or source with no history is assumed to cancel one order in five.
PRIOR_CANCELLED = 1
PRIOR_NOT_CANCELLED = 4


def get_order_outcomes(raw: DataFrame) -> DataFrame:
    """Return one row per order with its creation time, creation source and first cancellation time."""
    return (
        raw.filter(f"order_id != '' AND ({IS_CREATION} OR {IS_CANCELLATION})")
        .groupBy(*ORDER_KEY)
        .agg(
            F.expr(
                f"min(IF({IS_CREATION}, struct(event_ts AS created_at, event_source), NULL)) AS creation"
            ),
            F.expr(f"min(IF({IS_CANCELLATION}, event_ts, NULL)) AS cancelled_at"),
        )
        .filter("creation IS NOT NULL")
        .selectExpr(*ORDER_KEY, "creation.*", "cancelled_at")
    )


def _build_features(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the orders created at or after ``as_of``, with cancellation log odds from the history before it."""
    as_of_sql = to_timestamp_sql(as_of)
    history = orders.filter(f"created_at < {as_of_sql}")
    new_orders = orders.filter(f"created_at >= {as_of_sql}")
    cancelled = f"count_if(cancelled_at < {as_of_sql})"
    not_cancelled = f"(count(*) - {cancelled})"
    for key in ("customer_id", "event_source"):
        log_odds = f"ln(({cancelled} / {PRIOR_CANCELLED} + 1) / ({not_cancelled} / {PRIOR_NOT_CANCELLED} + 1)) AS {key}_odds"
        new_orders = salted_join(
            new_orders, history.groupBy(key).agg(F.expr(log_odds)), [key], "left"
        ).fillna({f"{key}_odds": 0.0})
    return new_orders


def train(
    orders: DataFrame,
    cutoff: datetime,
    model_dir: str,
    period: timedelta = timedelta(days=60),
) -> None:
    """Train on :func:`get_order_outcomes` rows from the ``period`` before ``cutoff``, labelled as of ``cutoff``."""
    cutoff_sql = to_timestamp_sql(cutoff)
    examples = _build_features(
        orders.filter(f"created_at < {cutoff_sql}"), cutoff - period
    )
    classifier.fit(
        examples, FEATURES, f"coalesce(cancelled_at < {cutoff_sql}, false)", model_dir
    )


def score(orders: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Return the predicted ``risk`` and actual ``cancelled`` flag of each order created at or after ``cutoff``."""
    scored = classifier.predict(
        _build_features(orders, cutoff), FEATURES, model_dir, "risk"
    )
    return scored.selectExpr(
        *ORDER_KEY, "created_at", "risk", "cancelled_at IS NOT NULL AS cancelled"
    )


def backtest(raw: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on orders before ``cutoff``, score later orders with the saved model, and report evaluation metrics."""
    orders = materialize(get_order_outcomes(raw), "orders")
    train(orders, cutoff, model_dir)
    scored = materialize(score(orders, cutoff, model_dir), "scores")
    classifier.report_metrics(
        raw.sparkSession,
        model_dir,
        classifier.evaluate_predictions(scored, "risk", "cancelled"),
    )
    return scored
