"""Predict the probability that a paying customer makes a repeat purchase within a given horizon.

On sale days nearly all customers pay, regardless of their usual behaviour. The features and training label are
therefore based on non-sale days, which keeps the base rate comparable across periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_PAYMENT
from orderflow.functions.times import to_timestamp_sql
from orderflow.models import classifier
from orderflow.operators.merges import union_tables
from orderflow.session import materialize

HORIZON = timedelta(days=30)

# A sale day has more than this multiple of the median daily payer count over the surrounding four weeks.
SALE_FACTOR = 3

# Monotonic constraint: the predicted probability must not increase with inactivity.
RECENCY_FEATURES = ("log1p(idle_days)", "idle_days / 30")
FEATURES = (
    *RECENCY_FEATURES,
    "log1p(known_days)",
    "ln(paying_days)",
    "log1p(recent_days)",
)

_IS_CUSTOMER_PAYMENT = f"{IS_PAYMENT} AND customer_id != ''"


def detect_sale_days(events_df: DataFrame, cutoff: datetime) -> list[date]:
    """Return the days before ``cutoff`` whose payer count exceeds ``SALE_FACTOR`` times the rolling median."""
    payments_df = events_df.filter(
        f"{_IS_CUSTOMER_PAYMENT} AND event_ts < {to_timestamp_sql(cutoff)}"
    )
    daily_df = payments_df.groupBy(F.expr("date(event_ts) AS day")).agg(
        F.expr("count(DISTINCT customer_id) AS payers")
    )
    window_counts_sql = "sort_array(collect_list(payers) OVER (ORDER BY day ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING))"
    sale_days_df = daily_df.selectExpr("*", f"{window_counts_sql} AS around").filter(
        f"payers > {SALE_FACTOR} * around[size(around) DIV 2]"
    )
    return [row.day for row in sale_days_df.select("day").collect()]


def build_payment_histories(
    events_df: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
    sale_days: Sequence[date] = (),
) -> DataFrame:
    """Build payment features and the ``paid_again`` label for each customer who paid before ``cutoff``.

    Counts distinct payment days rather than payments, so duplicate rows have no effect. The features and the
    ``came_back`` label exclude ``sale_days``. A customer who only paid on sale days is treated as having made a
    single payment, one horizon before their last sale-day payment.
    """
    cutoff_sql = to_timestamp_sql(cutoff)
    age_sql = f"date_diff(date({cutoff_sql}), day)"
    imputed_age_sql = f"min({age_sql}) FILTER (WHERE past) + {horizon.days}"
    return (
        events_df.filter(
            f"{_IS_CUSTOMER_PAYMENT} AND event_ts < {to_timestamp_sql(cutoff + horizon)}"
        )
        .groupBy(
            "customer_id",
            F.expr("date(event_ts) AS day"),
            F.expr(f"event_ts < {cutoff_sql} AS past"),
        )
        .agg(F.expr("max(event_ts) AS event_ts"))
        .withColumn("ordinary", ~F.col("day").isin(list(sale_days)))
        .groupBy("customer_id")
        .agg(
            F.expr("max(event_ts) FILTER (WHERE past) AS last_paid_at"),
            F.expr(
                f"coalesce(min({age_sql}) FILTER (WHERE past AND ordinary), {imputed_age_sql}) AS idle_days"
            ),
            F.expr(
                f"coalesce(max({age_sql}) FILTER (WHERE past AND ordinary), {imputed_age_sql}) AS known_days"
            ),
            F.expr("greatest(count_if(past AND ordinary), 1) AS paying_days"),
            F.expr(
                f"count_if(past AND ordinary AND {age_sql} <= {horizon.days}) AS recent_days"
            ),
            F.expr("bool_or(NOT past) AS paid_again"),
            F.expr("bool_or(NOT past AND ordinary) AS came_back"),
        )
        .filter("last_paid_at IS NOT NULL")
    )


def train(
    events_df: DataFrame,
    cutoff: datetime,
    model_dir: str,
    horizon: timedelta = HORIZON,
    periods: int = 3,
) -> None:
    """Train and save the model using examples from each of the last ``periods`` horizons before ``cutoff``."""
    sale_days = detect_sale_days(events_df, cutoff)
    training_df = union_tables(
        build_payment_histories(events_df, cutoff - lag * horizon, horizon, sale_days)
        for lag in range(1, periods + 1)
    )
    classifier.fit(
        training_df, FEATURES, "came_back", model_dir, falling=RECENCY_FEATURES
    )


def score(
    events_df: DataFrame, cutoff: datetime, model_dir: str, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each paying customer's ``chance`` of paying within ``horizon`` after ``cutoff``, and the actual outcome."""
    scored_df = classifier.predict(
        build_payment_histories(
            events_df, cutoff, horizon, detect_sale_days(events_df, cutoff)
        ),
        FEATURES,
        model_dir,
        "chance",
    )
    return scored_df.selectExpr("customer_id", "last_paid_at", "chance", "paid_again")


def backtest(events_df: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on data before ``cutoff``, score with the saved model, and report metrics for the following horizon."""
    train(events_df, cutoff, model_dir)
    scored_df = materialize(score(events_df, cutoff, model_dir), "scores")
    classifier.report_metrics(
        events_df.sparkSession,
        model_dir,
        classifier.evaluate_predictions(scored_df, "chance", "paid_again"),
    )
    return scored_df
