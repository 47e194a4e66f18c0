"""Schemas and readers for the input datasets, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.registry import SchemaRegistry

SCHEMAS = {
    # Raw, unvalidated events, including late arrivals and redeliveries.
    "order_events": """seq bigint, received_at timestamp_ntz, event_id string, event_type string, entity_id string,
        event_time string, event_source string, event_version string,
        payload struct<order_id: string, customer_id: string, amount: double, currency: string, status: string>""",
    # Business events pending publication.
    "order_actions": """action_id bigint, event_type string, order_no bigint, customer_no bigint, amount double,
        occurred_at timestamp_ntz""",
    # Keyed order state, and lookup requests by customer and status.
    "order_state": "order_id string, customer_id string, status string",
    "order_lookups": "lookup_id bigint, customer_id string, status string",
    # JSON event documents submitted for validation.
    "event_documents": "doc_id bigint, doc_text string",
    # The message log, its message schemas, and the consumer groups' committed offsets.
    "topic_messages": """topic string, partition_id bigint, msg_offset bigint, msg_ts timestamp_ntz, msg_key binary,
        msg_value binary, headers array<struct<header_key: string, header_value: binary>>""",
    "schema_versions": "schema_id bigint, subject string, version_no int, schema_text string",
    "offset_commits": """commit_id bigint, group_id string, topic string, partition_id bigint, next_offset bigint,
        committed_at timestamp_ntz""",
    # The three warehouse tables.
    "orders_raw": """event_id string, event_type string, entity_id string, event_ts timestamp_ntz,
        processed_at timestamp_ntz, event_source string, event_version string, order_id string, customer_id string,
        amount double, currency string, status string, ingested_at timestamp_ntz""",
    "customer_totals": """insert_no bigint, customer_id string, total_amount double, currency string,
        event_ts timestamp_ntz, updated_at timestamp_ntz""",
    "order_windows": """customer_id string, window_name string, window_count bigint, event_ts timestamp_ntz,
        processed_at timestamp_ntz""",
    # Master data, limited to the columns this project uses.
    "customer": "c_custkey bigint, c_nationkey bigint, c_mktsegment string",
    "nation": "n_nationkey bigint, n_name string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    """Load the schema registry from the ``schema_versions`` dataset."""
    return SchemaRegistry.from_table(read_dataset(spark, data_dir, "schema_versions"))
