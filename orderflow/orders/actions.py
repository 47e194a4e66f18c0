"""Convert order actions to events in the common envelope format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import (
    IS_PAYMENT,
    deterministic_uuid,
    event_type_to_status,
)
from orderflow.functions.money import is_finite, to_money
from orderflow.functions.times import format_iso_timestamp
from orderflow.model import CURRENCY, EVENT_SOURCE, EVENT_VERSION

REQUIRED_COLUMNS = ("event_type", "order_no", "customer_no", "occurred_at")


def validate_actions(actions: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid actions."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'missing:{name}'" for name in REQUIRED_COLUMNS
    )
    amount_check = F.when(F.expr(IS_PAYMENT) & ~is_finite("amount"), "invalid:amount")
    return actions.withColumn(
        "reason", F.coalesce(F.expr(f"CASE {null_checks} END"), amount_check)
    )


def get_rejected_actions(actions: DataFrame) -> DataFrame:
    """Return the actions that fail validation, with their rejection ``reason``."""
    return validate_actions(actions).filter("reason IS NOT NULL")


def to_events(actions: DataFrame) -> DataFrame:
    """Convert each valid action to a flat OrderEvent, keeping its ``action_id`` and ``occurred_at``.

    Only payments carry an amount. The event id is derived from the action id, so it is stable across reruns.
    """
    order_id = F.expr("concat('order-', order_no)")
    return (
        validate_actions(actions)
        .filter("reason IS NULL")
        .select(
            "action_id",
            "occurred_at",
            deterministic_uuid(f"concat('{EVENT_SOURCE}/', action_id)").alias(
                "event_id"
            ),
            "event_type",
            order_id.alias("entity_id"),
            format_iso_timestamp("occurred_at").alias("event_time"),
            F.lit(EVENT_SOURCE).alias("event_source"),
            F.lit(EVENT_VERSION).alias("event_version"),
            order_id.alias("order_id"),
            F.expr("concat('customer-', customer_no) AS customer_id"),
            F.when(F.expr(IS_PAYMENT), to_money("amount").cast("double"))
            .otherwise(0.0)
            .alias("amount"),
            F.lit(CURRENCY).alias("currency"),
            event_type_to_status("event_type").alias("status"),
        )
    )
