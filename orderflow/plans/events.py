"""Jobs that build, enrich, validate and audit individual events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.analytics import operations
from orderflow.functions.events import (
    IS_PAYMENT,
    event_type_to_outcome,
    event_type_to_status,
)
from orderflow.operators.validation import validate_documents
from orderflow.orders import actions, archive
from orderflow.sources.datasets import read_dataset
from orderflow.sources.registry import ORDER_EVENT


def build_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each valid order action in the event envelope, without publishing it."""
    return actions.to_events(read_dataset(spark, data_dir, "order_actions")).drop(
        "occurred_at"
    )


def enrich_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived events and set ``processed_time`` to their arrival time."""
    events = archive.flatten(read_dataset(spark, data_dir, "order_events"))
    return archive.with_processed_time(events, F.col("received_at")).drop("received_at")


def filter_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived payment events, matched on exact event type rather than status."""
    return archive.flatten(
        read_dataset(spark, data_dir, "order_events").filter(IS_PAYMENT)
    )


def status_from_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived event's type to an order status and the outcome a consumer reports."""
    return read_dataset(spark, data_dir, "order_events").select(
        "seq",
        "event_type",
        event_type_to_status("event_type").alias("status"),
        event_type_to_outcome("event_type").alias("outcome"),
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse producer timestamp strings into warehouse timestamps, flagging missing and invalid values."""
    return archive.normalize_times(read_dataset(spark, data_dir, "order_events"))


def validate_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON document against the OrderEvent schema and list all violations."""
    validated = validate_documents(
        read_dataset(spark, data_dir, "event_documents"), "doc_text", ORDER_EVENT
    )
    return validated.selectExpr("doc_id", "violations = '' AS is_valid", "violations")


def event_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of archived events that fail the envelope consistency checks."""
    return operations.audit_consistency(read_dataset(spark, data_dir, "order_events"))


def peak_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's overall peak event count in a one-minute sliding window."""
    return operations.compute_peak_rates(read_dataset(spark, data_dir, "order_events"))
