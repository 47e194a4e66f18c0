"""Message log consumers: event classification, retries with dead-lettering, and consumer group offset tracking."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.events import event_type_to_outcome
from orderflow.model import EVENTS_TOPIC
from orderflow.operators.codec import decode
from orderflow.operators.merges import latest_per_key
from orderflow.operators.ordered import running_sum, with_ordered_measures
from orderflow.operators.retry import (
    DEFAULT_ATTEMPTS,
    DEFAULT_PAUSE_SECONDS,
    Handler,
    apply_with_retries,
)
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.message_log import TopicSink
from orderflow.sources.registry import SchemaRegistry
from orderflow.sources.table import BatchId, Partitioning, TableSpec
from orderflow.streaming.job import StreamJob
from orderflow.topics.dead_letters import to_dead_letters
from orderflow.topics.groups import GROUP_PARTITION_KEYS, Subscriptions

CLASSIFIED = TableSpec(
    "classified",
    """group_id string, partition_id bigint, msg_offset bigint, event_type string, entity_id string, amount double,
    outcome string""",
)
OUTCOMES = TableSpec(
    "outcomes",
    """partition_id bigint, msg_offset bigint, msg_ts timestamp_ntz, outcome string, attempts int, msg_key binary,
    msg_value binary, error string, event_type string, batch_no bigint, calls array<bigint>""",
)
_OFFSET_SCHEMA = (
    "group_id string, topic string, partition_id bigint, next_offset bigint"
)
COMMITTED_OFFSETS = TableSpec(
    "positions",
    f"{_OFFSET_SCHEMA}, commit_no bigint",
    merge=lambda rows: latest_per_key(
        rows, GROUP_PARTITION_KEYS, ["commit_no", "next_offset"]
    ),
)
# Group IDs are arbitrary strings, so partition by their hash to get safe directory names.
DELIVERED = TableSpec(
    "delivered",
    f"group_id string, {SCHEMAS['topic_messages']}",
    Partitioning("group_digest", "string", lambda: F.sha1("group_id")),
)

_ORDERING_KEY = ["partition_id", "msg_key"]


class ClassifyingConsumer(StreamJob):
    """Classifies order events as created, paid or cancelled. Each consumer group has its own checkpoint and output.

    Messages that cannot be decoded are counted as ``skipped``. They are also sent to ``dead_letters``,
    if provided.
    """

    tallies = {"skipped": "count(fault)"}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: SchemaRegistry,
        group: str,
        dead_letters: TopicSink | None = None,
    ):
        super().__init__(spark, f"{root}/group-{quote(group, safe='')}")
        self.registry = registry
        self.group = group
        self.dead_letters = dead_letters
        self.output = self.table(CLASSIFIED)

    def plan(self, source: DataFrame) -> DataFrame:
        decoded = decode(
            source, self.registry, [EVENTS_TOPIC], ["event_type", "entity_id", "amount"]
        )
        return decoded.drop("headers").withColumns(
            {
                "group_id": F.lit(self.group),
                "outcome": event_type_to_outcome("event_type"),
                "msg_value": F.expr("IF(fault IS NULL, NULL, msg_value)"),
            }
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        self.output.append(
            rows.filter("fault IS NULL"), batch, {"skipped": metrics.skipped}
        )
        if self.dead_letters and metrics.skipped:
            failed = rows.filter("fault IS NOT NULL").withColumnRenamed(
                "fault", "error"
            )
            self.dead_letters.publish(to_dead_letters(failed), batch)


class RetryingConsumer(StreamJob):
    """Runs a handler on every order event and dead-letters the events that exhaust their retries.

    The handler receives the flattened event as a dict, and the attempt number. Messages with the same
    partition and key are processed in offset order, each only after the previous one has a final outcome.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: SchemaRegistry,
        handler: Handler,
        dead_letters: TopicSink,
        attempts: int = DEFAULT_ATTEMPTS,
        pause_seconds: float = DEFAULT_PAUSE_SECONDS,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.handler = handler
        self.dead_letters = dead_letters
        self.attempts = attempts
        self.pause_seconds = pause_seconds
        self.outcomes = self.table(OUTCOMES)

    def plan(self, source: DataFrame) -> DataFrame:
        return decode(source.drop("headers"), self.registry, [EVENTS_TOPIC])

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        event_fields = ", ".join(self.registry.base_schema(EVENTS_TOPIC).columns)
        event_expr = f"IF(fault IS NULL, struct({event_fields}), NULL) AS event"
        messages = rows.selectExpr(
            *_ORDERING_KEY,
            "msg_offset",
            "msg_ts",
            "msg_value",
            "event_type",
            event_expr,
        )
        order = ["msg_offset"]
        results = apply_with_retries(
            messages,
            self.handler,
            "event",
            _ORDERING_KEY,
            order,
            self.attempts,
            self.pause_seconds,
        )
        outcome_expr = "CASE WHEN size(calls) = 0 THEN 'skipped' WHEN error IS NULL THEN 'handled' ELSE 'dead_letter' END"
        outcomes = results.withColumns(
            {
                "outcome": F.expr(outcome_expr),
                "attempts": F.size("calls"),
                "batch_no": F.lit(batch.number),
                "msg_value": F.expr("IF(error IS NULL, NULL, msg_value)"),
            }
        )
        # The handler may be non-deterministic, so derive the dead letters from the persisted outcomes.
        self.outcomes.append(outcomes, batch)
        self.dead_letters.publish(
            to_dead_letters(
                self.outcomes.read_last_write().filter("error IS NOT NULL")
            ),
            batch,
        )

    def journal(self) -> DataFrame:
        """Return one row per handler call. ``call_no`` gives the call order within each partition and key."""
        calls = self.outcomes.read().selectExpr(
            "*", "posexplode(calls) AS (earlier, call)"
        )
        numbered = with_ordered_measures(
            calls, _ORDERING_KEY, ["batch_no", "call"], call_no=running_sum("1")
        )
        outcome_expr = "IF(earlier + 1 < attempts, 'retry', outcome) AS outcome"
        return numbered.selectExpr(
            "partition_id",
            "msg_offset",
            "earlier + 1 AS attempt",
            "msg_key",
            "event_type",
            "call_no",
            outcome_expr,
        )


class OffsetStore:
    """Stores committed offsets per consumer group and partition. The latest commit wins, even if it rewinds."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = COMMITTED_OFFSETS.under(spark, root)

    def commit(self, offsets: DataFrame) -> None:
        """Commit offsets given as rows of ``group_id``, ``topic``, ``partition_id`` and ``next_offset``."""
        self.table.append(
            offsets.withColumn("commit_no", F.lit(self.table.current().version + 1))
        )

    def read(self) -> DataFrame:
        """Return the current committed offsets."""
        return self.table.read().drop("commit_no")


class ConsumerGroupReader(StreamJob):
    """Delivers unread messages to every consumer group in a single pass over the log.

    ``offset_store`` provides the starting offsets and is updated after each batch is delivered, so a
    reader in a new folder resumes where this one stopped, or from any offsets committed since.
    """

    def __init__(self, spark: SparkSession, folder: str, offset_store: OffsetStore):
        super().__init__(spark, folder)
        self.positions, self.delivered = offset_store, self.table(DELIVERED)
        # Snapshot the starting offsets so that a batch with lower offsets than an earlier one is not skipped.
        start_offsets = self.table(TableSpec("starting_positions", _OFFSET_SCHEMA))
        start_offsets.append(
            offset_store.read(),
            BatchId("start", 0),
            {"commit_no": offset_store.table.current().version},
        )
        self._subscriptions = Subscriptions(start_offsets.read())
        self._commit_no = start_offsets.counters()["commit_no"]

    def plan(self, source: DataFrame) -> DataFrame:
        return source

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        self.delivered.append(self._subscriptions.offered(rows).filter("unread"), batch)
        # Record progress under the reader's starting commit number, so it never overrides a later rewind.
        offset_exprs = (
            "msg_offset + 1 AS next_offset",
            f"{self._commit_no} AS commit_no",
        )
        self.positions.table.append(
            self.delivered.read_last_write().selectExpr("*", *offset_exprs), batch
        )
