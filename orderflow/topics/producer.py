"""Producer that encodes order actions as events and publishes them to the event topic."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.model import EVENTS_TOPIC, TOPIC_KEYS
from orderflow.operators.codec import encode, encode_frame
from orderflow.operators.merges import earliest_per_key, union_tables
from orderflow.operators.validation import missing_fields
from orderflow.orders.actions import get_rejected_actions, to_events
from orderflow.orders.archive import flatten
from orderflow.orders.state import ORDERS, upsert_orders
from orderflow.session import cached, run_concurrently
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.message_log import MessageLog, TopicSink
from orderflow.sources.registry import SchemaRegistry
from orderflow.sources.table import Table, TableSpec

REJECTED_ACTIONS = TableSpec(
    "rejected_actions", f"{SCHEMAS['order_actions']}, reason string"
)
DELIVERY_RECEIPTS = TableSpec(
    "receipts", "action_id bigint, msg_key binary, value_bytes bigint, error string"
)


class PublishReport(NamedTuple):
    """Counts of the actions that one run delivered, quarantined, or failed to deliver to the sink."""

    delivered: int
    rejected: int
    failed: int


def publish_actions(
    actions: DataFrame, registry: SchemaRegistry, sink: TopicSink, state_root: str
) -> PublishReport:
    """Publish valid actions keyed by order, upsert each order's state, and quarantine invalid actions.

    The ``orders`` and ``rejected_actions`` tables are stored under ``state_root``. Each output tracks its
    action ids, so reruns are idempotent and complete a partially failed run without creating duplicates.

    A broker cannot report what it holds, so any sink other than a message log also gets a ``receipts`` table. A
    rerun sends the actions that failed or have no receipt; an event that is sent twice keeps the same id.
    """
    spark = actions.sparkSession
    deliver = (
        _append_to_log
        if isinstance(sink, MessageLog)
        else partial(_send_to_broker, DELIVERY_RECEIPTS.under(spark, state_root))
    )
    (delivered, failed), quarantined, _ = run_concurrently(
        spark,
        [
            partial(deliver, actions, registry, sink),
            partial(_quarantine, actions, REJECTED_ACTIONS.under(spark, state_root)),
            partial(upsert_orders, ORDERS.under(spark, state_root), actions),
        ],
    )
    return PublishReport(delivered, quarantined, failed)


def build_delivery_report(spark: SparkSession, state_root: str) -> DataFrame:
    """Return each broker-bound action's outcome (``delivered``, ``failed`` or ``rejected``) and ``reason``."""
    receipts = earliest_per_key(
        DELIVERY_RECEIPTS.under(spark, state_root).read(), ["action_id"], ["error"]
    )
    outcome = "IF(error IS NULL, 'delivered', 'failed') AS outcome"
    sent = receipts.selectExpr(
        "action_id",
        outcome,
        "error AS reason",
        "string(msg_key) AS msg_key",
        "value_bytes",
    )
    rejected = REJECTED_ACTIONS.under(spark, state_root).read()
    return union_tables(
        [sent, rejected.selectExpr("action_id", "'rejected' AS outcome", "reason")]
    )


def _encode_actions(actions: DataFrame, registry: SchemaRegistry) -> DataFrame:
    events = to_events(actions).withColumnsRenamed(
        {"occurred_at": "msg_ts", "action_id": "source_offset"}
    )
    return encode(events, registry, EVENTS_TOPIC, keep=["msg_ts", "source_offset"])


def _append_to_log(
    actions: DataFrame, registry: SchemaRegistry, log: MessageLog
) -> tuple[int, int]:
    count_before = log.counters()[EVENTS_TOPIC]
    if count_before:
        actions = _exclude_processed(
            actions, log.read(EVENTS_TOPIC).selectExpr("source_offset AS action_id")
        )
    log.publish(_encode_actions(actions, registry), order=["source_offset"])
    return log.counters()[EVENTS_TOPIC] - count_before, 0


def _send_to_broker(
    receipts: Table, actions: DataFrame, registry: SchemaRegistry, sink: TopicSink
) -> tuple[int, int]:
    if receipts.partitions():
        actions = _exclude_processed(actions, receipts.read().filter("error IS NULL"))
    with cached(_encode_actions(actions, registry)) as messages:
        failures = sink.publish(messages, order=["source_offset"])
        sent = messages.selectExpr(
            "source_offset AS action_id", "msg_key", "length(msg_value) AS value_bytes"
        )
        if failures is None:
            receipts.append(sent.withColumn("error", F.lit(None)))
        else:
            receipts.append(
                sent.join(
                    failures.selectExpr("source_offset AS action_id", "error"),
                    "action_id",
                    "left",
                )
            )
    return (
        receipts.read_last_write()
        .selectExpr("count_if(error IS NULL)", "count(error)")
        .first()
    )


def _quarantine(actions: DataFrame, table: Table) -> int:
    rejected = get_rejected_actions(actions)
    table.append(
        _exclude_processed(rejected, table.read()) if table.partitions() else rejected
    )
    return table.read_last_write().count()


def _exclude_processed(actions: DataFrame, processed: DataFrame) -> DataFrame:
    """Drop already processed actions. Ids are increasing, so the lower bound lets the scan skip most of the history."""
    min_action_id = actions.agg(F.min("action_id")).first()[0]
    return actions.join(
        processed.select("action_id").filter(
            F.col("action_id") >= F.lit(min_action_id)
        ),
        "action_id",
        "left_anti",
    )


def encode_archive(events: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Return each archived event's ``missing`` fields and, if there are none, its message key and encoded value."""
    validated = flatten(
        events.withColumn("missing", missing_fields(registry.base_schema(EVENTS_TOPIC)))
    )
    return validated.select(
        "seq",
        "missing",
        F.expr(
            f"IF(missing = '', CAST({TOPIC_KEYS[EVENTS_TOPIC]} AS binary), NULL) AS msg_key"
        ),
        encode_frame(registry, EVENTS_TOPIC).alias("msg_value"),
    )
