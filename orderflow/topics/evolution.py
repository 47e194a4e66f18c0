"""Schema evolution: rolling out a new version of a topic's schema while old and new messages coexist."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import epoch_micros
from orderflow.model import EVENTS_TOPIC
from orderflow.operators.codec import decode, encode
from orderflow.orders.archive import flatten
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.registry import RecordSchema, SchemaRegistry
from orderflow.sources.table import Table, TableSpec

SCHEMA_VERSIONS = TableSpec("schema_versions", SCHEMAS["schema_versions"])


def build_lenient_event_schema(base_schema: RecordSchema) -> RecordSchema:
    """Return the event schema with all payload fields made optional and an optional arrival time appended."""
    optional_fields = [
        *(field for field in base_schema.fields if field.startswith("payload.")),
        "receivedMicros",
    ]
    return RecordSchema(
        base_schema.name,
        {**base_schema.fields, "receivedMicros": "long"},
        dict.fromkeys(optional_fields, 0),
    )


def register_schema(versions_table: Table, topic: str, schema: RecordSchema) -> int:
    """Register a topic's next schema version in a :data:`SCHEMA_VERSIONS` table and return its id.

    A new schema gets the smallest unused id. A schema already registered for the topic keeps its id.
    """
    snapshot = versions_table.current()
    subject = f"{topic}-value"
    registry = SchemaRegistry.from_table(versions_table.read())
    subject_versions = {
        schema_id: version
        for schema_id, (name, version) in registry.subjects.items()
        if name == subject
    }
    for schema_id in subject_versions:
        if registry.schemas[schema_id].to_avro() == schema.to_avro():
            return schema_id
    schema_id = next(
        candidate_id
        for candidate_id in count(1)
        if candidate_id not in registry.schemas
    )
    values = (
        schema_id,
        subject,
        max(subject_versions.values(), default=0) + 1,
        schema.to_avro(),
    )
    new_version = (
        versions_table.spark.range(1, numPartitions=1)
        .select(*map(F.lit, values))
        .toDF(*versions_table.columns)
    )
    versions_table.commit(
        versions_table.stage(new_version), after_version=snapshot.version
    )
    return schema_id


def archive_to_messages(
    events: DataFrame, registry: SchemaRegistry, schema_id: int
) -> DataFrame:
    """Encode archived events as messages with ``seq`` as the offset, skipping any missing a payload or required field."""
    records = flatten(events.filter("payload IS NOT NULL")).withColumn(
        "received_micros", epoch_micros("received_at")
    )
    messages = encode(
        records,
        registry,
        EVENTS_TOPIC,
        keep=["seq", "received_at"],
        schema_id=schema_id,
    )
    position_exprs = "0L AS partition_id", "seq AS msg_offset", "received_at AS msg_ts"
    return messages.selectExpr(
        "topic",
        *position_exprs,
        "msg_key",
        "explode(array_compact(array(msg_value))) AS msg_value",
    )


def read_with_schema(
    messages: DataFrame, registry: SchemaRegistry, reader_schema: RecordSchema
) -> DataFrame:
    """Decode the event topic's messages with ``reader_schema``, regardless of each message's writer schema."""
    return decode(messages, registry, [EVENTS_TOPIC], reader=reader_schema)
