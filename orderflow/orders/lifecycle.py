"""Order lifecycle metrics derived from the warehouse's raw events.

Order ids can be reused, so an order is an (order id, customer id) pair with a creation event. It opens
at its earliest creation and closes at the first payment or cancellation at or after that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import (
    IS_CANCELLATION,
    IS_CLOSING,
    IS_CREATION,
    IS_KNOWN_TYPE,
    IS_PAYMENT,
)
from orderflow.functions.money import to_money
from orderflow.functions.times import epoch_micros
from orderflow.model import CREATED
from orderflow.operators.calendar import fill_missing_days
from orderflow.operators.ordered import (
    HotKeySegmenter,
    previous_non_null,
    running_sum,
    with_ordered_measures,
    total,
)
from orderflow.operators.skew import salted_join
from orderflow.session import materialize

ORDER_KEY = ["order_id", "customer_id"]

_MICROS_PER_MINUTE = 60_000_000


def _build_order_outcomes(raw_events: DataFrame) -> DataFrame:
    events = raw_events.filter("order_id != ''")
    creations = (
        events.filter(IS_CREATION)
        .groupBy(*ORDER_KEY)
        .agg(F.expr("min(event_ts) AS created_at"))
    )
    closing_events = events.filter(IS_CLOSING).select(
        *ORDER_KEY,
        "event_ts",
        F.expr(f"{IS_CANCELLATION} AS cancels"),
        to_money("amount").alias("value"),
    )
    # Break timestamp ties by preferring payments over cancellations, then larger amounts.
    first_closing_events = (
        salted_join(closing_events, creations, ORDER_KEY)
        .filter("event_ts >= created_at")
        .groupBy(*ORDER_KEY)
        .agg(F.expr("min(struct(event_ts, cancels, -value AS negated)) AS closing"))
    )
    return (
        creations.join(first_closing_events, ORDER_KEY, "left")
        .selectExpr(
            *ORDER_KEY,
            "created_at",
            "closing.event_ts AS closed_at",
            "CASE closing.cancels WHEN true THEN 'cancelled' WHEN false THEN 'paid' ELSE 'open' END AS outcome",
            "CAST(IF(NOT closing.cancels, -closing.negated, 0) AS double) AS paid_amount",
        )
        .withColumn(
            "close_micros", epoch_micros("closed_at") - epoch_micros("created_at")
        )
    )


def build_order_lifecycles(raw_events: DataFrame) -> DataFrame:
    """Return one row per order with its creation and close times, outcome, paid amount and milliseconds to close."""
    return (
        _build_order_outcomes(raw_events)
        .withColumn("close_ms", F.expr("close_micros DIV 1000"))
        .drop("close_micros")
    )


def compute_daily_funnel(raw_events: DataFrame) -> DataFrame:
    """Count paid, cancelled and open orders by creation day, with time-to-payment counts and the paid rate."""
    is_paid = "outcome = 'paid'"
    return (
        _build_order_outcomes(raw_events)
        .groupBy(F.expr("date(created_at) AS created_day"))
        .agg(
            F.expr("count(*) AS created"),
            F.expr(f"count_if({is_paid}) AS paid"),
            F.expr("count_if(outcome = 'cancelled') AS cancelled"),
            F.expr("count_if(outcome = 'open') AS still_open"),
            F.expr(
                f"count_if({is_paid} AND close_micros <= {_MICROS_PER_MINUTE}) AS paid_within_minute"
            ),
            F.expr(
                f"count_if({is_paid} AND close_micros <= {60 * _MICROS_PER_MINUTE}) AS paid_within_hour"
            ),
        )
        .withColumn("paid_rate", F.expr("paid / created"))
    )


def compute_daily_backlog(raw_events: DataFrame, stale_days: int = 7) -> DataFrame:
    """Count the orders opened, closed, still open, and open for at least ``stale_days`` on each calendar day.

    Each order contributes deltas on at most three days, regardless of how long it stays open.
    """
    orders = _build_order_outcomes(raw_events).selectExpr(
        "date(created_at) AS opens",
        "date(closed_at) AS closes",
        f"IF(date_diff(date(closed_at), date(created_at)) <= {stale_days}, 0, 1) AS goes_stale",
    )
    deltas = orders.selectExpr(
        f"""stack(3, opens, 1, 0, 0, closes, 0, 1, -goes_stale, opens + {stale_days}, 0, 0, goes_stale)
            AS (calendar_day, opened, closed, stale)"""
    )
    sums = [F.expr(f"sum({name}) AS {name}") for name in ("opened", "closed", "stale")]
    daily_deltas = fill_missing_days(
        deltas.filter("calendar_day IS NOT NULL").groupBy("calendar_day").agg(*sums),
        [],
        "calendar_day",
    )
    running_totals = with_ordered_measures(
        materialize(daily_deltas),
        [],
        ["calendar_day"],
        backlog=running_sum("opened - closed"),
        stale_backlog=running_sum("stale"),
        moves_so_far=running_sum("opened + closed"),
        moves=total("opened + closed"),
    )
    # End the report on the last day an order opened or closed, even though orders can become stale later.
    return running_totals.filter("moves_so_far - opened - closed < moves").selectExpr(
        "calendar_day", "opened", "closed", "backlog", "stale_backlog"
    )


def compute_survival_curve(raw_events: DataFrame) -> DataFrame:
    """Estimate the shares of open and paid orders at each minute since creation in which an order closes.

    Open orders are right-censored at the timestamp of the table's last event.
    Uses the Kaplan-Meier and Aalen-Johansen estimators, with cancellation as the competing risk.
    """
    observed_until = raw_events.agg(F.max(epoch_micros("event_ts"))).first()[0]
    duration_micros = F.coalesce(
        "close_micros", F.lit(observed_until) - epoch_micros("created_at")
    )
    durations = materialize(
        _build_order_outcomes(raw_events)
        .withColumn("micros", duration_micros)
        .groupBy(
            F.expr(
                f"(micros + {_MICROS_PER_MINUTE - 1}) DIV {_MICROS_PER_MINUTE} AS duration_minutes"
            )
        )
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(outcome = 'paid') AS paid"),
            F.expr("count_if(outcome = 'cancelled') AS cancelled"),
        )
    )
    segmenter = HotKeySegmenter(durations, [], ["duration_minutes"])
    risk_table = (
        segmenter.scan(durations, so_far=running_sum("orders"), overall=total("orders"))
        .filter("paid + cancelled > 0")
        .selectExpr(
            "duration_minutes",
            "overall - so_far + orders AS at_risk",
            "paid",
            "cancelled",
        )
        .withColumn("log_stay", F.expr("log1p(-(paid + cancelled) / at_risk)"))
    )
    # log_stay is null when every at-risk order closes, which can only happen in the last row.
    survival = segmenter.scan_derived(
        risk_table, log_open=running_sum("coalesce(log_stay, 0)")
    ).selectExpr(
        "*",
        "IF(log_stay IS NULL, 0, exp(log_open)) AS open_share",
        "exp(log_open - coalesce(log_stay, 0)) * paid / at_risk AS paid_step",
    )
    return segmenter.scan_derived(
        survival, paid_share=running_sum("paid_step")
    ).selectExpr(
        "duration_minutes", "at_risk", "paid", "cancelled", "open_share", "paid_share"
    )


def find_invalid_transitions(raw_events: DataFrame) -> DataFrame:
    """Return events that are invalid state transitions for their order id, with the reason in ``finding``."""
    event_cols = ["order_id", "event_id", "event_type", "event_ts", "customer_id"]
    events = (
        raw_events.filter(f"{IS_KNOWN_TYPE} AND order_id != '' AND event_id != ''")
        .selectExpr(*event_cols)
        .withColumn(
            "step",
            F.expr(
                f"CASE WHEN {IS_CREATION} THEN 0 WHEN {IS_PAYMENT} THEN 1 ELSE 2 END"
            ),
        )
    )
    finding_sql = f"""CASE WHEN prior IS NULL THEN IF({IS_CREATION}, NULL, 'no_creation')
                       WHEN {IS_CREATION} THEN 'id_reused'
                       WHEN customer_id != prior.customer_id THEN 'other_customer'
                       WHEN event_type = prior.event_type THEN 'repeated'
                       WHEN prior.event_type != '{CREATED}' THEN 'already_closed' END"""
    return (
        HotKeySegmenter(
            events, ["order_id"], ["event_ts", "step", "event_id", "customer_id"]
        )
        .scan_derived(
            events.distinct(),
            prior=previous_non_null("struct(event_type, customer_id)"),
        )
        .selectExpr(
            *event_cols,
            "prior.event_type AS previous_type",
            f"{finding_sql} AS finding",
        )
        .filter("finding IS NOT NULL")
    )
