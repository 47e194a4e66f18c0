"""Decode framed messages into typed rows and encode them back, in batch or streaming, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import map_lookup
from orderflow.functions.frames import (
    HEADER_BYTES,
    build_frame_header,
    extract_schema_id,
)
from orderflow.model import EVENTS_TOPIC, RECORD_TOPICS, TOPIC_KEYS
from orderflow.operators import avro_arrays
from orderflow.operators.avro_arrays import Field, read_records, write_records
from orderflow.sources.registry import RecordSchema, SchemaRegistry, field_to_column

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_arrays)


def decode(
    messages_df: DataFrame,
    registry: SchemaRegistry,
    topics: Sequence[str],
    columns: Sequence[str] | None = None,
    reader: RecordSchema | None = None,
) -> DataFrame:
    """Decode messages from ``topics``, resolving each writer schema to ``reader`` (default: the topic's base schema).

    Adds ``schema_id``, ``fault`` and the flattened record columns (only ``columns``, if given). Columns
    missing from a topic's record are null. An undecodable message never fails the job: it gets null
    columns and the first applicable fault out of ``no_value``, ``bad_frame``, ``unknown_schema``,
    ``wrong_schema`` and ``bad_body``. A null in a field the reader requires is also ``wrong_schema``. Only the
    message bodies and their layout ids leave the JVM.
    """
    column_types = reader.columns if reader else get_record_columns(registry, topics)
    selected_cols = list(column_types if columns is None else columns)
    layouts, layout_id_exprs, null_checks = [], [], []
    for topic in topics:
        reader_schema, cases = reader or registry.base_schema(topic), [
            "WHEN NULL THEN int(NULL)"
        ]
        for schema_id in registry.readable_ids(topic, reader_schema):
            writer_schema = registry.schemas[schema_id]
            cases.append(f"WHEN {schema_id} THEN {len(layouts)}")
            required_fields = (
                field
                for field in reader_schema.fields
                if field not in reader_schema.optional
            )
            null_checks += [
                (len(layouts), field_to_column(field))
                for field in required_fields
                if field in writer_schema.optional
            ]
            layouts.append(_resolve_layout(writer_schema, reader_schema))
        layout_id_exprs.append(
            F.when(
                F.col("topic") == topic, F.expr(f"CASE schema_id {' '.join(cases)} END")
            )
        )

    decoded_types = {
        name: column_types[name]
        for name in [*selected_cols, *(name for _, name in null_checks)]
    } or {"placeholder": "int"}
    missing_required = " OR ".join(
        f"_layout = {layout_id} AND _record.{name} IS NULL"
        for layout_id, name in null_checks
    )

    def decode_bodies(layout_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return read_records(layout_ids, bodies, layouts, decoded_types)

    record_type = ", ".join(
        f"{name} {data_type}" for name, data_type in decoded_types.items()
    )
    # Mark the UDF non-deterministic so a downstream filter on the result does not decode a second time.
    decode_udf = F.arrow_udf(decode_bodies, record_type).asNondeterministic()
    body = F.expr(f"substring(msg_value, {HEADER_BYTES + 1})")
    fault = f"""CASE WHEN msg_value IS NULL THEN 'no_value'
                     WHEN schema_id IS NULL THEN 'bad_frame'
                     WHEN schema_id NOT IN ({", ".join(map(str, registry.schemas))}) THEN 'unknown_schema'
                     WHEN _layout IS NULL THEN 'wrong_schema'
                     WHEN _record IS NULL THEN 'bad_body'
                     WHEN {missing_required or "false"} THEN 'wrong_schema' END AS fault"""
    value_exprs = (
        f"IF({missing_required or 'false'}, NULL, _record.{name}) AS {name}"
        for name in selected_cols
    )
    return (
        messages_df.filter(F.col("topic").isin(*topics))
        .withColumn("schema_id", extract_schema_id())
        .withColumn("_layout", F.coalesce(*layout_id_exprs))
        .withColumn("_record", decode_udf("_layout", body))
        .selectExpr(*messages_df.columns, "schema_id", fault, *value_exprs)
    )


def decode_any_record(
    messages_df: DataFrame, registry: SchemaRegistry, columns: Sequence[str]
) -> DataFrame:
    """:func:`decode` messages from any topic by schema id, adding the matching record type's topic as ``home_topic``."""
    topic_by_schema_id = {
        schema_id: topic
        for topic in reversed(RECORD_TOPICS)
        for schema_id in registry.readable_ids(topic)
    }
    # A message whose schema matches no topic falls back to the events topic, so its fault is still reported.
    routed_df = messages_df.withColumns(
        {"_topic": F.col("topic"), "topic": extract_schema_id()}
    )
    routed_df = routed_df.withColumn(
        "topic", map_lookup(topic_by_schema_id, "topic", "string", EVENTS_TOPIC)
    )
    topic_exprs = {
        "home_topic": F.expr("IF(fault IS NULL, topic, NULL)"),
        "topic": F.col("_topic"),
    }
    return (
        decode(routed_df, registry, RECORD_TOPICS, columns)
        .withColumns(topic_exprs)
        .drop("_topic")
    )


def _resolve_layout(writer: RecordSchema, reader: RecordSchema) -> list[Field]:
    return [
        Field(
            data_type,
            writer.optional.get(field),
            field_to_column(field) if field in reader.fields else None,
        )
        for field, data_type in writer.fields.items()
    ]


def get_record_columns(
    registry: SchemaRegistry, topics: Sequence[str]
) -> dict[str, str]:
    """Merge the topics' base schemas into one mapping of flattened column names to types."""
    columns: dict[str, str] = {}
    for topic in topics:
        for name, data_type in registry.base_schema(topic).columns.items():
            if columns.setdefault(name, data_type) != data_type:
                raise ValueError(
                    f"the topics disagree on the type of {name}; decode them separately"
                )
    return columns


def encode_frame(
    registry: SchemaRegistry, topic: str, schema_id: int | None = None
) -> Column:
    """Encode a row's record columns as a frame, or null if a required column is null. Defaults to the base schema."""
    schema = registry.schemas[schema_id] if schema_id else registry.base_schema(topic)
    header = build_frame_header(schema_id or registry.base_id(topic))
    layout = _resolve_layout(schema, schema)

    def encode_records(records: pa.Array) -> pa.Array:
        return write_records(header, records.flatten(), layout)

    field_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in schema.columns.items()
    )
    return F.arrow_udf(encode_records, "binary")(
        F.expr(f"struct({', '.join(field_exprs)})")
    )


def encode(
    df: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    keep: Sequence[str] = (),
    schema_id: int | None = None,
) -> DataFrame:
    """Encode rows as ``topic``, ``msg_key`` and ``msg_value``, followed by the passthrough columns in ``keep``."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.expr(f"CAST({TOPIC_KEYS[topic]} AS binary) AS msg_key"),
        encode_frame(registry, topic, schema_id).alias("msg_value"),
        *keep,
    )
