"""Customer spend over time: running totals, trailing-window sums and burst detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_CREATION
from orderflow.functions.money import to_money
from orderflow.functions.times import to_interval_sql, format_window_label
from orderflow.model import CURRENCY, TRAILING_WIDTH
from orderflow.operators.joins import as_of_join
from orderflow.operators.merges import aggregate_per_key
from orderflow.operators.ordered import (
    HotKeySegmenter,
    latest,
    previous_non_null,
    running_sum,
    with_ordered_measures,
)
from orderflow.operators.windows import with_trailing_counts, with_trailing_sum
from orderflow.orders.archive import get_payments, with_event_timestamp
from orderflow.warehouse.tables import CUSTOMER_TOTALS

_CUSTOMER_KEY = ["customer_id"]
_PAYMENT_ORDER = ["event_ts", "seq"]
_PAYMENT_COLUMNS = ("seq", "customer_id", "event_ts")


def _get_timestamped_payments(events: DataFrame, *extra_exprs: str) -> DataFrame:
    return (
        with_event_timestamp(get_payments(events))
        .filter("event_ts IS NOT NULL")
        .selectExpr(*_PAYMENT_COLUMNS, *extra_exprs)
    )


def compute_running_totals(events: DataFrame) -> DataFrame:
    """Compute each customer's running total, across currencies, at every payment with a valid timestamp."""
    running_totals = with_ordered_measures(
        _get_timestamped_payments(events, "value"),
        _CUSTOMER_KEY,
        _PAYMENT_ORDER,
        so_far=running_sum("value"),
    )
    return running_totals.selectExpr(
        *_PAYMENT_COLUMNS, "double(so_far) AS total_amount", f"'{CURRENCY}' AS currency"
    )


def compute_trailing_sums(
    events: DataFrame, window_duration: timedelta = TRAILING_WIDTH
) -> DataFrame:
    """Compute the customer's spend over the trailing window ending at each payment.

    ``window_count`` is that sum truncated to whole currency units, not a row count.
    """
    return with_trailing_sum(
        _get_timestamped_payments(events, "value"),
        _CUSTOMER_KEY,
        _PAYMENT_ORDER,
        window_duration,
        "value",
    ).selectExpr(
        *_PAYMENT_COLUMNS,
        f"'{format_window_label(window_duration)}' AS window_name",
        "double(window_sum) AS window_amount",
        "bigint(window_sum) AS window_count",
    )


def compute_trailing_order_counts(
    events: DataFrame, window_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count the customer's payments and distinct paid orders in the trailing window ending at each payment."""
    payments = _get_timestamped_payments(events, "nullif(order_id, '') AS order_id")
    trailing_counts = with_trailing_counts(
        payments, _CUSTOMER_KEY, _PAYMENT_ORDER, window_duration, "order_id"
    )
    return trailing_counts.selectExpr(
        *_PAYMENT_COLUMNS, "window_rows AS payments", "window_items AS distinct_orders"
    )


def get_latest_totals(reported_totals: DataFrame) -> DataFrame:
    """Return each customer's latest reported total and the number of distinct report timestamps."""
    latest_expr = f"max(struct(event_ts, {', '.join(CUSTOMER_TOTALS.version)}, total_amount, currency)) AS newest"
    return (
        reported_totals.groupBy("customer_id")
        .agg(F.expr(latest_expr), F.expr("count(DISTINCT event_ts) AS history_points"))
        .selectExpr(
            "customer_id",
            "newest.total_amount",
            "newest.currency",
            "newest.event_ts",
            "history_points",
        )
    )


def repair_resets(reported_totals: DataFrame) -> DataFrame:
    """Flag decreases in a reported total as resets (e.g. after state loss) and add back the pre-reset totals."""
    history = CUSTOMER_TOTALS.merged(reported_totals).select(
        "customer_id", "event_ts", to_money("total_amount").alias("value")
    )
    segmenter = HotKeySegmenter(reported_totals, _CUSTOMER_KEY, ["event_ts"])
    with_previous = segmenter.scan_derived(history, prior=previous_non_null("value"))
    repaired = segmenter.scan_derived(
        with_previous, lost=running_sum("IF(value < prior, prior, 0)")
    )
    return repaired.selectExpr(
        "customer_id",
        "event_ts",
        "double(value) AS reported_total",
        "coalesce(value < prior, false) AS is_reset",
        "double(value + lost) AS repaired_total",
    )


def get_totals_at_creation(
    raw_events: DataFrame, reported_totals: DataFrame
) -> DataFrame:
    """Join each order creation event to the customer's latest reported total as of the event time."""
    creation_events = raw_events.filter(IS_CREATION).selectExpr(
        "event_id", "order_id", "customer_id", "event_ts"
    )
    joined = as_of_join(
        creation_events,
        reported_totals.drop("currency"),
        _CUSTOMER_KEY,
        "event_ts",
        CUSTOMER_TOTALS.version,
        "report",
    )
    return joined.selectExpr(
        *creation_events.columns, "report.total_amount", "report.event_ts AS total_ts"
    )


def find_burst_episodes(
    trailing_sums: DataFrame,
    threshold: int = 5000,
    window_duration: timedelta = TRAILING_WIDTH,
) -> DataFrame:
    """Sessionize each customer's consecutive trailing sums above ``threshold`` into burst episodes.

    A gap of ``window_duration`` or more between readings starts a new episode.
    """
    window_sums = trailing_sums.filter(
        F.col("window_name") == format_window_label(window_duration)
    )
    readings = aggregate_per_key(
        window_sums, ["customer_id", "event_ts"], window_count="max"
    )
    segmenter = HotKeySegmenter(window_sums, _CUSTOMER_KEY, ["event_ts"])
    continues_episode = f"prior.window_count > {threshold} AND event_ts < prior.event_ts + {to_interval_sql(window_duration)}"
    above_threshold = (
        segmenter.scan_derived(
            readings, prior=previous_non_null("struct(event_ts, window_count)")
        )
        .filter(f"window_count > {threshold}")
        .selectExpr(
            "customer_id",
            "event_ts",
            "window_count",
            f"IF({continues_episode}, NULL, event_ts) AS start",
        )
    )
    return (
        segmenter.scan_derived(above_threshold, started_at=latest("start"))
        .groupBy("customer_id", "started_at")
        .agg(
            F.expr("max(event_ts) AS ended_at"),
            F.expr("count(*) AS readings"),
            F.expr("max(window_count) AS peak_count"),
        )
    )
