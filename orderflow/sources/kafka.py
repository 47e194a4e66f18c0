"""Kafka source and sink, used in place of the Parquet-backed message log.

Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath. Spark's Kafka writer provides
at-least-once delivery, so retrying a failed batch may produce duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import to_utc_ntz
from orderflow.sources.message_log import SOURCE_ARRIVAL_ORDER
from orderflow.sources.table import BatchId


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message log schema."""
    return df.withColumn("msg_ts", to_utc_ntz("timestamp")).selectExpr(
        "topic",
        "CAST(partition AS bigint) AS partition_id",
        "offset AS msg_offset",
        "msg_ts",
        "key AS msg_key",
        "value AS msg_value",
        "CAST(headers AS array<struct<header_key: string, header_value: binary>>) AS headers",
    )


def to_kafka_rows(
    messages: DataFrame, order: Sequence[str] = SOURCE_ARRIVAL_ORDER
) -> DataFrame:
    """Convert messages to the Kafka connector schema, sorting each key's messages by ``order``.

    Kafka preserves per-key ordering only if a single producer sends all messages for that key, so this
    is intended for bounded batches. All streams and slices in this package produce bounded batches.
    """
    headers_expr = "headers" if "headers" in messages.columns else "NULL"
    return (
        messages.repartition("topic", F.coalesce("msg_key", "msg_value"))
        .sortWithinPartitions(*order)
        .selectExpr(
            "topic",
            "msg_key AS key",
            "msg_value AS value",
            f"CAST({headers_expr} AS array<struct<key: string, value: binary>>) AS headers",
        )
    )


class KafkaTopics:
    """Reads and writes a Kafka cluster's topics. ``options`` (e.g. security settings) pass through to the connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self, *topics: str) -> DataFrame:
        """Read all retained messages from the given topics."""
        return from_kafka_rows(
            self.spark.read.format("kafka").options(**self._subscription(topics)).load()
        )

    def read_stream(
        self, *topics: str, max_batch_messages: int = 10_000_000
    ) -> DataFrame:
        """Read the given topics as a single stream, starting from the earliest offsets."""
        reader = self.spark.readStream.format("kafka").options(
            **self._subscription(topics)
        )
        return from_kafka_rows(
            reader.option("maxOffsetsPerTrigger", max_batch_messages).load()
        )

    def publish(
        self,
        messages: DataFrame,
        batch: BatchId | None = None,
        counts: Mapping[str, int] | None = None,
        order: Sequence[str] = SOURCE_ARRIVAL_ORDER,
    ) -> None:
        """Publish messages. ``batch`` and ``counts`` are ignored because the broker cannot store them."""
        to_kafka_rows(messages, order).write.format("kafka").options(
            **self.options
        ).save()

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
