"""Ingestion of JSON event files from a landing folder into a typed table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import truncate_to_millis, parse_timestamp
from orderflow.operators.validation import validate_documents
from orderflow.session import run_concurrently
from orderflow.sources.registry import ORDER_EVENT
from orderflow.sources.table import BatchId, TableSpec, partition_by_month
from orderflow.streaming.job import StreamJob

INGESTED = TableSpec(
    "events",
    """event_id string, event_type string, entity_id string, event_ts timestamp_ntz, event_source string,
    event_version string, order_id string, customer_id string, amount double, currency string, status string""",
    partition_by_month("event_ts"),
    sort_by=("customer_id", "event_ts", "order_id"),
)
QUARANTINED_LINES = TableSpec(
    "quarantined_lines", "file string, line string, reason string"
)


def read_landing_lines(
    spark: SparkSession, folder: str, max_batch_files: int = 10_000
) -> DataFrame:
    """Stream the lines of UTF-8 files arriving in ``folder`` as ``file`` and ``line`` columns."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_batch_files).text(
        folder, recursiveFileLookup=True
    )
    return lines.selectExpr("_metadata.file_path AS file", "value AS line")


class EventFileIngest(StreamJob):
    """Appends valid order events to ``events`` and invalid lines to ``quarantine``."""

    tallies = {"refused": "count(reason)"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events, self.quarantine = self.table(INGESTED), self.table(
            QUARANTINED_LINES
        )

    def plan(self, source: DataFrame) -> DataFrame:
        reason_expr = "CASE WHEN violations != '' THEN violations WHEN event_ts IS NULL THEN 'invalid:timestamp' END"
        return (
            validate_documents(source, "line", ORDER_EVENT)
            .withColumn("event_ts", parse_timestamp("event_time"))
            .withColumns(
                {
                    "event_ts": truncate_to_millis("event_ts"),
                    "reason": F.expr(reason_expr),
                }
            )
            .withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        valid_rows = rows.filter("reason IS NULL")
        invalid_rows = rows.filter("reason IS NOT NULL")
        run_concurrently(
            self.spark,
            [
                partial(
                    self.events.append,
                    valid_rows,
                    batch,
                    {"lines": metrics.rows - metrics.refused},
                ),
                partial(
                    self.quarantine.append,
                    invalid_rows,
                    batch,
                    {"lines": metrics.refused},
                ),
            ],
        )
