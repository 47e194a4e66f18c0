"""Topic rewrites: rekeying, schema migration and republishing from the warehouse."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import fits_int32
from orderflow.functions.times import format_iso_timestamp
from orderflow.model import BY_CUSTOMER_TOPIC, EVENTS_TOPIC, RECORD_TOPICS
from orderflow.operators.codec import decode, encode, encode_frame
from orderflow.operators.merges import union_tables
from orderflow.session import cached, materialize, run_concurrently
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.message_log import (
    POSITION_TO_SOURCE_EXPRS,
    MESSAGE_LOG,
    MessageLog,
    TopicSink,
)
from orderflow.sources.registry import SchemaRegistry
from orderflow.sources.table import BatchId, Table, TableSpec, partition_by_column
from orderflow.warehouse.rows import TIME_COLUMNS

MIGRATED_LOG = replace(
    MESSAGE_LOG, columns=f"{MESSAGE_LOG.columns}, old_schema_id bigint, changed boolean"
)
UNDECODABLE_MESSAGES = TableSpec(
    "undecodable",
    f"{SCHEMAS['topic_messages']}, fault string",
    partition_by_column("topic", "string"),
)
UNENCODABLE_ROWS = TableSpec(
    "unencodable", "topic string, row_json string, reason string"
)


def rekey_by_customer(
    messages: DataFrame,
    registry: SchemaRegistry,
    sink: TopicSink,
    batch: BatchId | None = None,
    topic: str = BY_CUSTOMER_TOPIC,
) -> None:
    """Copy the decodable order events to ``topic``, keyed by customer and in arrival order.

    Undecodable messages are counted as ``skipped``. Processing the input in consecutive batches produces
    the same topic as processing it in a single call.
    """
    with cached(decode(messages, registry, [EVENTS_TOPIC], ["customer_id"])) as decoded:
        skipped_count = decoded.filter("fault IS NOT NULL").count()
        rekeyed = decoded.filter("fault IS NULL").selectExpr(
            "CAST(customer_id AS binary) AS msg_key",
            "msg_value",
            "msg_ts",
            "headers",
            *POSITION_TO_SOURCE_EXPRS,
        )
        sink.publish(
            rekeyed.withColumn("topic", F.lit(topic)), batch, {"skipped": skipped_count}
        )


def migrate_schemas(
    messages: DataFrame,
    registry: SchemaRegistry,
    root: str,
    topics: Sequence[str] = RECORD_TOPICS,
    batch: BatchId | None = None,
) -> tuple[MessageLog, Table]:
    """Copy messages to a log under ``root``, re-encoding each record with its topic's base schema.

    Partitions, offsets, timestamps, keys and headers are preserved, and no shuffle is needed. The log also records
    each message's ``old_schema_id`` and whether its bytes ``changed``. Returns the log and the table of
    undecodable messages.
    """
    spark = messages.sparkSession
    log = MessageLog(spark, f"{root}/topics", spec=MIGRATED_LOG)
    quarantine = UNDECODABLE_MESSAGES.under(spark, root)
    migrated = union_tables(
        decode(messages, registry, [topic])
        .filter("fault IS NULL")
        .withColumn("frame", encode_frame(registry, topic))
        .selectExpr(
            "topic",
            "partition_id",
            "msg_offset",
            "msg_ts",
            "msg_key",
            "frame AS msg_value",
            "headers",
            "schema_id AS old_schema_id",
            "frame != msg_value AS changed",
        )
        for topic in topics
    )
    undecodable = decode(messages, registry, topics, columns=()).filter(
        "fault IS NOT NULL"
    )
    run_concurrently(
        spark,
        [
            partial(log.restore, migrated, batch),
            partial(quarantine.append, undecodable, batch),
        ],
    )
    return log, quarantine


def republish(
    tables_by_topic: Mapping[str, DataFrame],
    registry: SchemaRegistry,
    log: MessageLog,
    quarantine: Table,
    batch: BatchId | None = None,
) -> Counter[str]:
    """Republish warehouse tables to their source topics and return the message count per topic.

    Rows with a value that overflows an int32 field are quarantined in an :data:`UNENCODABLE_ROWS` table instead.
    """
    messages, rejected = [], []
    for topic, rows in tables_by_topic.items():
        column_types = registry.base_schema(topic).columns
        is_encodable = reduce(
            and_,
            (fits_int32(name) for name in column_types if column_types[name] == "int"),
            F.lit(True),
        )
        iso_timestamps = {
            field: format_iso_timestamp(column)
            for field, column in TIME_COLUMNS.items()
            if field in column_types
        }
        records = rows.filter(is_encodable).withColumns(
            {**iso_timestamps, "msg_ts": F.col("event_ts")}
        )
        messages.append(encode(records, registry, topic, keep=["msg_ts"]))
        unencodable = rows.filter(~is_encodable).selectExpr(
            "to_json(struct(*)) AS row_json", "'int_overflow' AS reason"
        )
        rejected.append(unencodable.withColumn("topic", F.lit(topic)))
    # Warehouse rows have no id and may contain duplicates, so add a unique row number as a tiebreaker.
    numbered = union_tables(messages).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    counts_before = log.counters()
    run_concurrently(
        numbered.sparkSession,
        [
            lambda: log.publish(
                materialize(numbered), batch, order=["msg_ts", "row_no"]
            ),
            partial(quarantine.append, union_tables(rejected), batch),
        ],
    )
    return log.counters() - counts_before
