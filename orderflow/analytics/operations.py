"""Operational metrics for the pipeline: throughput, latency and input data quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_KNOWN_TYPE, IS_PAYMENT, event_type_to_status
from orderflow.functions.money import to_money
from orderflow.functions.times import epoch_millis, to_interval_sql
from orderflow.operators.ordered import running_sum, with_ordered_measures, total
from orderflow.operators.validation import missing_fields
from orderflow.operators.windows import with_trailing_sum
from orderflow.orders.archive import with_event_timestamp
from orderflow.session import materialize
from orderflow.sources.registry import ORDER_EVENT

# Inclusive range of valid payment amounts.
MIN_PAYMENT = 100
MAX_PAYMENT = 5000

LATENCY_PERCENTILES = (50, 95, 99)


def compute_peak_rates(
    events: DataFrame, window_duration: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return each day's peak arrival count over a trailing window and the time it was first reached."""
    # Replicate each row into the later days its window overlaps, so each day can be processed independently.
    day_offsets = f"sequence(0, date_diff(date(received_at + {to_interval_sql(window_duration)}), date(received_at)))"
    arrivals = events.selectExpr(
        "received_at", "seq", f"explode({day_offsets}) AS days_on"
    )
    arrivals = arrivals.withColumn("arrival_day", F.expr("date(received_at) + days_on"))
    # Rows with the same timestamp get increasing partial counts, but the last one has the full count.
    return (
        with_trailing_sum(
            arrivals, ["arrival_day"], ["received_at", "seq"], window_duration, "1"
        )
        .filter("days_on = 0")
        .groupBy("arrival_day")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("min(struct(-window_sum AS negated, received_at)) AS peak"),
        )
        .selectExpr(
            "arrival_day",
            "event_count",
            "-peak.negated AS peak_load",
            "peak.received_at AS peak_at",
        )
    )


def compute_latency_percentiles(
    raw_events: DataFrame, slow_threshold_ms: int = 60_000
) -> DataFrame:
    """Compute exact daily percentiles of event-to-processing, processing-to-load and end-to-end latency.

    Latencies are aggregated into a daily histogram and ranked in parallel, so no task holds a whole day.
    """
    millis_cols = {
        name: epoch_millis(name) for name in ("event_ts", "processed_at", "ingested_at")
    }
    stack_args = "'process', processed_at - event_ts, 'load', ingested_at - processed_at, 'total', ingested_at - event_ts"
    keys = ["event_day", "stage"]
    histogram = (
        raw_events.withColumns({"event_day": F.expr("date(event_ts)"), **millis_cols})
        .selectExpr("event_day", f"stack(3, {stack_args}) AS (stage, delay)")
        .groupBy(*keys, "delay")
        .count()
    )
    measures = {"so_far": running_sum("count"), "overall": total("count")}
    ranked = with_ordered_measures(materialize(histogram), keys, ["delay"], **measures)
    return ranked.groupBy(*keys).agg(
        F.expr("sum(count) AS row_count"),
        *(
            F.expr(f"min(IF(so_far * 100 >= overall * {p}, delay, NULL)) AS p{p}_ms")
            for p in LATENCY_PERCENTILES
        ),
        F.expr("max(delay) AS max_ms"),
        F.expr("sum(IF(delay < 0, count, 0)) AS negative_rows"),
        F.expr(f"sum(IF(delay > {slow_threshold_ms}, count, 0)) AS slow_rows"),
    )


def audit_consistency(events: DataFrame) -> DataFrame:
    """Count, per arrival day, the events that fail each envelope validation rule and those that pass all rules."""
    is_valid_amount = (
        f"IF({IS_PAYMENT}, value BETWEEN {MIN_PAYMENT} AND {MAX_PAYMENT}, value = 0)"
    )
    rules = {
        "incomplete": "missing != ''",
        "bad_time": "event_time IS NOT NULL AND event_ts IS NULL",
        "unknown_type": f"NOT {IS_KNOWN_TYPE}",
        "status_mismatch": f"{IS_KNOWN_TYPE} AND status != due_status",
        "entity_mismatch": "entity_id != order_id",
        "bad_amount": f"{IS_KNOWN_TYPE} AND amount IS NOT NULL AND NOT {is_valid_amount}",
    }
    return (
        with_event_timestamp(events.withColumn("missing", missing_fields(ORDER_EVENT)))
        .withColumns(
            {
                "value": to_money("amount"),
                "due_status": event_type_to_status("event_type"),
            }
        )
        .withColumns(
            {name: F.expr(f"({rule}) IS TRUE") for name, rule in rules.items()}
        )
        .groupBy(F.expr("date(received_at) AS arrival_day"))
        .agg(
            F.expr("count(*) AS event_count"),
            *(F.expr(f"count_if({name}) AS {name}") for name in rules),
            F.expr(f"count_if(NOT ({' OR '.join(rules)})) AS clean"),
        )
    )
