"""Streaming deduplication of redelivered events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import (
    to_zoned_timestamp,
    format_duration,
    to_interval_sql,
    duration_to_micros,
    to_timestamp_sql,
)
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.table import BatchId, TableSpec
from orderflow.streaming.job import ALLOWED_LATENESS, WatermarkedJob

CLEAN_EVENTS = TableSpec("clean_events", SCHEMAS["order_events"])


class Deduplicator(WatermarkedJob):
    """Drops an event as a duplicate if its ID was last received at most ``horizon`` earlier.

    Unlike in Spark's built-in deduplication, dropped duplicates also reset the horizon. Arrival time is
    therefore bucketed into periods of one horizon: only an ID's first row in a period can be emitted, and it
    is unless the ID's last row in the previous period is within the horizon. A sliding window over two periods
    tracks both rows, is pre-aggregated before the shuffle even for hot keys, and is evicted by the watermark.

    An out-of-order row is deduplicated as long as its period is still in state, that is, until the watermark passes
    the end of the period. After that it goes to ``late``. Emitted rows are never retracted, even if an out-of-order
    row turns out to have been received earlier.
    """

    output_mode = "update"
    own_tallies = {"received": "count(seq)"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        horizon: timedelta = timedelta(hours=24),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, lateness, CLEAN_EVENTS.columns)
        self.horizon = horizon
        self.output = self.table(CLEAN_EVENTS)

    def plan(self, source: DataFrame) -> DataFrame:
        horizon_sql = to_interval_sql(self.horizon)
        in_later_period = f"unix_micros(arrived) >= unix_micros(window.start) + {duration_to_micros(self.horizon)}"
        first_occurrences = (
            source.select(
                "event_id",
                "received_at",
                "seq",
                to_zoned_timestamp("received_at").alias("arrived"),
            )
            .withWatermark("arrived", format_duration(self.lateness))
            .filter("event_id != ''")
            .withColumn(
                "window",
                F.window(
                    "arrived",
                    format_duration(2 * self.horizon),
                    format_duration(self.horizon),
                ),
            )
            .selectExpr(
                "event_id",
                "window",
                "received_at",
                "seq",
                f"{in_later_period} AS later",
            )
            .groupBy("event_id", "window")
            .agg(
                F.expr("max(IF(later, NULL, received_at)) AS last_before"),
                F.expr("min(IF(later, struct(received_at, seq), NULL)) AS opener"),
            )
            .filter(
                f"opener IS NOT NULL AND (last_before IS NULL OR opener.received_at > last_before + {horizon_sql})"
            )
            .selectExpr("opener.seq AS passing_seq")
        )
        return source.unionByName(first_occurrences, allowMissingColumns=True)

    def is_late(self) -> str:
        period_offset = (self.watermark() - datetime(1970, 1, 1)) % self.horizon
        return f"event_id != '' AND received_at + {to_interval_sql(period_offset)} < {to_timestamp_sql(self.watermark())}"

    def advance(
        self, rows: DataFrame, batch: BatchId, metrics: Row, watermark: datetime
    ) -> None:
        if self.output.has(batch):
            return
        first_occurrences = rows.filter("passing_seq IS NOT NULL").selectExpr(
            "passing_seq AS seq", "true AS passes"
        )
        flagged = rows.filter("seq IS NOT NULL AND NOT late").join(
            first_occurrences, "seq", "left"
        )
        staged = self.output.stage(
            flagged.filter("passes OR coalesce(event_id, '') = ''")
        )
        duplicate_count = (
            metrics.received - metrics.late - self.output.read_staged(staged).count()
        )
        self.output.commit(staged, batch=batch, counts={"dropped": duplicate_count})
