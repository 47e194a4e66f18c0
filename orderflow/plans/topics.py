"""Batch jobs that publish, decode, rewrite and monitor topics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.model import EVENTS_TOPIC
from orderflow.operators.codec import decode
from orderflow.operators.merges import union_tables
from orderflow.operators.retry import HANDLER_BATCH_ROWS
from orderflow.operators.slicing import BatchConfig, iter_slices
from orderflow.orders.state import ORDERS, import_orders
from orderflow.session import new_temp_path
from orderflow.sources.broker_client import BrokerClient
from orderflow.sources.datasets import read_dataset, read_registry
from orderflow.sources.kafka import KafkaTopics
from orderflow.sources.message_log import (
    MESSAGE_ARRIVAL_ORDER,
    SOURCE_POSITION_COLUMNS,
    MessageLog,
)
from orderflow.sources.registry import ORDER_EVENT, SchemaRegistry
from orderflow.sources.table import BatchId
from orderflow.topics import dead_letters, evolution, groups, health, producer, rewrite
from orderflow.warehouse.tables import TABLES_BY_TOPIC

logger = logging.getLogger(__name__)

BROKERS_SETTING = "spark.orderflow.kafka.bootstrapServers"

# Default broker limit on message size.
MAX_MESSAGE_BYTES = 2**20

_POSITION_COLUMNS = ("partition_id", "msg_offset")


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending order actions and return the resulting messages, decoded."""
    work_dir = new_temp_path(spark, "producer")
    registry = read_registry(spark, data_dir)
    log = MessageLog(spark, f"{work_dir}/topics")
    import_orders(
        ORDERS.under(spark, work_dir), read_dataset(spark, data_dir, "order_state")
    )
    logger.info(
        "%s",
        producer.publish_actions(
            read_dataset(spark, data_dir, "order_actions"), registry, log, work_dir
        ),
    )
    return decode(log.read(EVENTS_TOPIC), registry, [EVENTS_TOPIC]).selectExpr(
        "source_offset AS action_id",
        *_POSITION_COLUMNS,
        "string(msg_key) AS msg_key",
        *ORDER_EVENT.columns,
    )


def publish_to_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending order actions directly to the configured brokers and return a delivery report.

    If no brokers are configured, this is a dry run whose sink rejects only oversized messages.
    """

    def check_size(message: dict, attempt: int) -> None:
        if len(message["msg_key"]) + len(message["msg_value"]) > MAX_MESSAGE_BYTES:
            raise ValueError("message too large")

    work_dir = new_temp_path(spark, "producer")
    registry = read_registry(spark, data_dir)
    brokers = spark.conf.get(BROKERS_SETTING, None)
    sink = (
        KafkaTopics(spark, brokers) if brokers else BrokerClient(check_size, attempts=1)
    )
    batch_config = BatchConfig.of(spark, HANDLER_BATCH_ROWS)
    for actions in iter_slices(
        read_dataset(spark, data_dir, "order_actions"), ["action_id"], batch_config
    ):
        logger.info("%s", producer.publish_actions(actions, registry, sink, work_dir))
    return producer.build_delivery_report(spark, work_dir).withColumn(
        "dry_run", F.lit(not brokers)
    )


def decode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the event topic into typed rows, reporting any decode error in ``fault``."""
    messages = read_dataset(spark, data_dir, "topic_messages")
    registry = read_registry(spark, data_dir)
    return decode(messages, registry, [EVENTS_TOPIC]).selectExpr(
        *_POSITION_COLUMNS, "schema_id", "fault", *ORDER_EVENT.columns
    )


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate archived events against the record schema and encode those with all required fields."""
    return producer.encode_archive(
        read_dataset(spark, data_dir, "order_events"), read_registry(spark, data_dir)
    )


def republish_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the three warehouse tables as keyed, encoded messages."""
    work_dir = new_temp_path(spark, "republish")
    log = MessageLog(spark, f"{work_dir}/topics")
    quarantine = rewrite.UNENCODABLE_ROWS.under(spark, work_dir)
    tables = {
        topic: read_dataset(spark, data_dir, table.name)
        for topic, table in TABLES_BY_TOPIC.items()
    }
    logger.info(
        "delivered: %s",
        rewrite.republish(tables, read_registry(spark, data_dir), log, quarantine),
    )
    return log.read().selectExpr("topic", "msg_key", "msg_value")


def rekey_topic_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the event topic in batches to a topic keyed by customer."""
    log = MessageLog(spark, new_temp_path(spark, "rekey"))
    registry = read_registry(spark, data_dir)
    events = read_dataset(spark, data_dir, "topic_messages").filter(
        f"topic = '{EVENTS_TOPIC}'"
    )
    for batch_number, messages in enumerate(iter_slices(events, MESSAGE_ARRIVAL_ORDER)):
        rewrite.rekey_by_customer(
            messages, registry, log, BatchId("rekey", batch_number)
        )
    logger.info("rekeyed: %s", log.counters())
    return log.read().selectExpr(
        *SOURCE_POSITION_COLUMNS, *_POSITION_COLUMNS, "msg_ts", "msg_key", "msg_value"
    )


def migrate_topic_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the record topics so that every message uses its topic's base schema."""
    messages = read_dataset(spark, data_dir, "topic_messages")
    registry = read_registry(spark, data_dir)
    log, _ = rewrite.migrate_schemas(
        messages, registry, new_temp_path(spark, "migrate")
    )
    return log.read().drop("headers", *SOURCE_POSITION_COLUMNS)


def evolve_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an event schema with optional fields, then decode old and new messages with both reader schemas."""
    work_dir = new_temp_path(spark, "evolution")
    versions = evolution.SCHEMA_VERSIONS.under(spark, work_dir)
    evolved_log = MessageLog(spark, f"{work_dir}/topics")
    versions.append(read_dataset(spark, data_dir, "schema_versions"))
    base_schema = read_registry(spark, data_dir).base_schema(EVENTS_TOPIC)
    new_id = evolution.register_schema(
        versions, EVENTS_TOPIC, evolution.build_lenient_event_schema(base_schema)
    )
    registry = SchemaRegistry.from_table(versions.read())
    evolved_log.restore(
        evolution.archive_to_messages(
            read_dataset(spark, data_dir, "order_events"), registry, new_id
        )
    )

    sources = {
        "archive": evolved_log.read(),
        "log": read_dataset(spark, data_dir, "topic_messages"),
    }
    messages = union_tables(
        df.withColumn("origin", F.lit(origin)) for origin, df in sources.items()
    )
    decoded = union_tables(
        evolution.read_with_schema(messages, registry, schema).withColumn(
            "reader", F.lit(reader)
        )
        for reader, schema in {
            "base": base_schema,
            "new": registry.schemas[new_id],
        }.items()
    )
    record_columns = (
        "event_id",
        "event_type",
        "order_id",
        "customer_id",
        "amount",
        "currency",
        "status",
        "received_micros",
    )
    return decoded.select(
        "reader", "origin", *_POSITION_COLUMNS, "msg_value", "fault", *record_columns
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the dead-letter topic by error class and record type."""
    return dead_letters.triage(
        read_dataset(spark, data_dir, "topic_messages"), read_registry(spark, data_dir)
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each valid dead letter to its source topic once and quarantine the rest."""
    work_dir = new_temp_path(spark, "dead-letter-replay")
    messages = read_dataset(spark, data_dir, "topic_messages")
    log = MessageLog(spark, f"{work_dir}/topics")
    quarantine = dead_letters.PARKED.under(spark, work_dir)
    return dead_letters.replay(
        messages, read_registry(spark, data_dir), log, quarantine
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    return groups.compute_consumer_lag(
        read_dataset(spark, data_dir, "topic_messages"),
        read_dataset(spark, data_dir, "offset_commits"),
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and key skew of each partition."""
    return health.compute_partition_health(
        read_dataset(spark, data_dir, "topic_messages")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the stored log."""
    return health.find_offset_gaps(read_dataset(spark, data_dir, "topic_messages"))


def bad_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema version usage and decode failures per topic and day."""
    return health.build_decode_report(
        read_dataset(spark, data_dir, "topic_messages"), read_registry(spark, data_dir)
    )
