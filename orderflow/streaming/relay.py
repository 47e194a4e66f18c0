"""Topic replication from a source to a sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from orderflow.sources.message_log import (
    POSITION_TO_SOURCE_EXPRS,
    SOURCE_POSITION_COLUMNS,
    TopicSink,
)
from orderflow.sources.table import BatchId
from orderflow.streaming.job import StreamJob


class Relay(StreamJob):
    """Forwards messages without decoding them, preserving order within each source partition.

    Use it to publish the producer's message log to a broker, or to archive a broker's topics.
    """

    def __init__(self, spark: SparkSession, folder: str, sink: TopicSink):
        super().__init__(spark, folder)
        self.sink = sink

    def plan(self, source: DataFrame) -> DataFrame:
        return source.selectExpr(
            "topic",
            "msg_key",
            "msg_value",
            "msg_ts",
            "headers",
            *POSITION_TO_SOURCE_EXPRS,
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        self.sink.publish(rows, batch, order=SOURCE_POSITION_COLUMNS)
