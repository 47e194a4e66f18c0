"""Row-level transformations of archived order events. All support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_PAYMENT
from orderflow.functions.expressions import evaluate_once
from orderflow.functions.money import to_money
from orderflow.functions.times import (
    format_iso_timestamp,
    truncate_to_millis,
    to_year_month,
    parse_timestamp,
    current_utc_timestamp,
)
from orderflow.model import UNKNOWN

# Columns that sort archived events in arrival order.
ARRIVAL_ORDER = ("received_at", "seq")

# Aggregations group events with a null customer id under a placeholder customer.
CUSTOMER_OR_UNKNOWN = f"coalesce(customer_id, '{UNKNOWN}')"


def flatten(events: DataFrame) -> DataFrame:
    """Flatten the payload struct into top-level columns, which are all null if the payload is null."""
    return events.selectExpr(
        *(name if name != "payload" else "payload.*" for name in events.columns)
    )


def with_event_timestamp(events: DataFrame) -> DataFrame:
    """Flatten events and parse ``event_time`` into ``event_ts``, which is null if parsing fails."""
    return flatten(events).withColumn(
        "event_ts", evaluate_once(parse_timestamp("event_time"))
    )


def get_payments(events: DataFrame) -> DataFrame:
    """Return flattened payment events with a monetary ``value`` and a placeholder for null customer ids."""
    return flatten(events.filter(IS_PAYMENT)).withColumns(
        {"customer_id": F.expr(CUSTOMER_OR_UNKNOWN), "value": to_money("amount")}
    )


def with_processed_time(
    events: DataFrame, processed_at: Column | None = None
) -> DataFrame:
    """Add ``processed_time`` to flattened events: ``processed_at`` (default: current UTC time) as an ISO string."""
    columns = events.columns
    insert_index = columns.index("event_time") + 1
    return events.withColumn(
        "_clock", current_utc_timestamp() if processed_at is None else processed_at
    ).select(
        *columns[:insert_index],
        format_iso_timestamp("_clock").alias("processed_time"),
        *columns[insert_index:],
    )


def normalize_times(events: DataFrame) -> DataFrame:
    """Return each event's warehouse timestamp, day, month and parse status (``ok``, ``missing`` or ``invalid``)."""
    parse_status = "CASE WHEN event_ts IS NOT NULL THEN 'ok' WHEN event_time != '' THEN 'invalid' ELSE 'missing' END"
    return with_event_timestamp(events).select(
        "seq",
        F.expr(f"{parse_status} AS verdict"),
        truncate_to_millis("event_ts").alias("event_ts"),
        F.expr("date(event_ts) AS event_day"),
        to_year_month("event_ts").alias("event_month"),
    )
