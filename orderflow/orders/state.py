"""Each order's customer and status: current state, history and change data capture (CDC).

Updates are last-write-wins. No transition is rejected, and a reused order id takes the newer customer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import to_timestamp_sql
from orderflow.model import CHANGES_TOPIC
from orderflow.operators.merges import latest_per_key
from orderflow.operators.ordered import (
    HotKeySegmenter,
    next_non_null,
    previous_non_null,
    running_sum,
    with_ordered_measures,
)
from orderflow.operators.skew import salted_join
from orderflow.orders.actions import to_events
from orderflow.orders.archive import with_event_timestamp
from orderflow.session import materialize
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.message_log import TopicSink
from orderflow.sources.table import BatchId, Table, TableSpec

# Rows are versioned by action id, so batches can be replayed or arrive out of order.
ORDERS = TableSpec(
    "orders",
    f"{SCHEMAS['order_state']}, action_id bigint",
    sort_by=("order_id",),
    merge=lambda rows: latest_per_key(rows, ["order_id"], ["action_id"]),
)

STATUS_HISTORY = TableSpec(
    "order_status_history",
    """order_id string, version_no bigint, customer_id string, status string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, is_current boolean""",
)

CHANGE_RECORD_SCHEMA = """action_id bigint, order_id string, change_kind string, old_customer_id string, old_status string,
    new_customer_id string, new_status string"""


def import_orders(table: Table, orders: DataFrame) -> None:
    """Seed an :data:`ORDERS` table with existing orders. Any action takes precedence over an imported row."""
    table.append(orders.withColumn("action_id", F.lit(None)))


def upsert_orders(
    table: Table, actions: DataFrame, batch: BatchId | None = None
) -> None:
    """Upsert one row into an :data:`ORDERS` table for each valid action."""
    table.append(to_events(actions), batch)


def with_upsert_effect(orders: DataFrame, previous_orders: DataFrame) -> DataFrame:
    """Label each order as ``inserted``, ``updated`` or ``unchanged`` relative to ``previous_orders``."""
    old_state = previous_orders.selectExpr(
        "order_id", "struct(customer_id, status) AS old"
    )
    return orders.join(old_state, "order_id", "left").selectExpr(
        "order_id",
        "customer_id",
        "status",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN old = struct(customer_id, status) THEN 'unchanged'
                ELSE 'updated' END AS effect""",
    )


def build_change_feed(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Return a change record with old and new values for each action that modifies ``orders``."""
    upserts = to_events(actions).selectExpr(
        "action_id", "occurred_at", "order_id", "customer_id", "status"
    )
    # The existing row has a null action id, so it sorts before all actions for that order.
    timeline = upserts.unionByName(
        orders.selectExpr("order_id", "customer_id", "status"), allowMissingColumns=True
    )
    return (
        with_ordered_measures(
            timeline,
            ["order_id"],
            ["action_id"],
            old=previous_non_null("struct(customer_id, status)"),
        )
        .filter(
            "action_id IS NOT NULL AND old IS DISTINCT FROM struct(customer_id, status)"
        )
        .selectExpr(
            "action_id",
            "order_id",
            "IF(old IS NULL, 'insert', 'update') AS change_kind",
            "old.customer_id AS old_customer_id",
            "old.status AS old_status",
            "customer_id AS new_customer_id",
            "status AS new_status",
            "occurred_at",
        )
    )


def publish_changes(
    change_feed: DataFrame, sink: TopicSink, batch: BatchId | None = None
) -> None:
    """Publish :func:`build_change_feed` records as JSON messages keyed by order id, in action order per key."""
    payload_cols = ", ".join(
        name for name in change_feed.columns if name != "occurred_at"
    )
    messages = change_feed.selectExpr(
        f"'{CHANGES_TOPIC}' AS topic",
        "CAST(order_id AS binary) AS msg_key",
        f"CAST(to_json(struct({payload_cols})) AS binary) AS msg_value",
        "occurred_at AS msg_ts",
        "action_id AS source_offset",
    )
    sink.publish(materialize(messages), batch, order=["source_offset"])


def read_changes(messages: DataFrame) -> DataFrame:
    """Deserialize the change records published by :func:`publish_changes`."""
    return messages.select(
        F.from_json(F.expr("CAST(msg_value AS string)"), CHANGE_RECORD_SCHEMA).alias(
            "c"
        )
    ).select("c.*")


def look_up_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per order that matches at least one request on customer and status."""
    join_keys = ["customer_id", "status"]
    request_stats = requests.groupBy(*join_keys).agg(
        F.expr("count(*) AS requests"), F.expr("min(lookup_id) AS first_lookup_id")
    )
    return salted_join(orders, request_stats, join_keys).selectExpr(
        "order_id", *join_keys, "requests", "first_lookup_id"
    )


def get_state_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's state at ``as_of`` by event time, along with the last status received by then."""
    as_of_sql = to_timestamp_sql(as_of)
    return (
        with_event_timestamp(events)
        .filter(f"order_id != '' AND event_ts <= {as_of_sql}")
        .groupBy("order_id")
        .agg(
            F.expr("max(struct(event_ts, seq, customer_id, status)) AS actual"),
            F.expr(
                f"max(IF(received_at <= {as_of_sql}, struct(received_at, seq, status), NULL)) AS known"
            ),
        )
        .selectExpr(
            "order_id",
            "actual.customer_id",
            "actual.status",
            "actual.event_ts AS changed_at",
            "known IS NOT NULL AS was_known",
            "known.status AS known_status",
        )
    )


def build_status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's customer and status, with no gaps or overlaps between versions."""
    valid_events = (
        with_event_timestamp(events)
        .filter("order_id != '' AND event_ts IS NOT NULL")
        .selectExpr(
            "order_id",
            "seq",
            "event_ts AS valid_from",
            "struct(coalesce(customer_id, '') AS customer_id, coalesce(status, '') AS status) AS state",
        )
    )
    segmenter = HotKeySegmenter(valid_events, ["order_id"], ["valid_from", "seq"])
    state_changes = (
        segmenter.scan(valid_events, old=previous_non_null("state"))
        .filter("old IS DISTINCT FROM state")
        .drop("old")
    )
    versions = segmenter.scan_derived(
        state_changes, version_no=running_sum("1"), valid_to=next_non_null("valid_from")
    )
    return versions.selectExpr(
        "order_id",
        "version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
