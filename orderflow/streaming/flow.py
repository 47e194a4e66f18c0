"""Entry point for the end-to-end pipeline: actions, topics, streaming state, warehouse and daily views."""

from __future__ import annotations

import sys
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.slicing import BatchConfig, iter_slices
from orderflow.sources.message_log import MessageLog
from orderflow.sources.registry import SchemaRegistry
from orderflow.streaming.job import ALLOWED_LATENESS
from orderflow.streaming.loader import WarehouseLoader
from orderflow.streaming.processor import OrderStreamProcessor
from orderflow.topics.producer import PublishReport, publish_actions
from orderflow.warehouse.tables import CUSTOMER_TOTALS, ORDER_WINDOWS
from orderflow.warehouse.views import CUSTOMER_DAILY


class OrderFlow:
    """Runs the producer, stream processor and loader under one root folder, connected only by encoded topics."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: SchemaRegistry,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        self.spark = spark
        self.root = root
        self.registry = registry
        self.warehouse = f"{root}/warehouse"
        self.events = MessageLog(spark, f"{root}/event-topic")
        self.processed = MessageLog(spark, f"{root}/processed-topics")
        self.dead_letters = MessageLog(spark, f"{root}/dead-letters")
        # The producer sets each message's timestamp and source offset to the action's timestamp and ID.
        self.processor = OrderStreamProcessor(
            spark,
            f"{root}/processor",
            registry,
            self.processed,
            arrival=("msg_ts", "source_offset"),
            lateness=lateness,
        )
        self.loader = WarehouseLoader(
            spark, f"{root}/loader", registry, self.warehouse, self.dead_letters
        )

    def run(
        self, actions: DataFrame, batch_config: BatchConfig | None = None
    ) -> PublishReport:
        """Run actions through all stages. Call again with newer actions, or with the same ones after a failure.

        Actions are processed in consecutive time slices, sized by ``batch_config`` or by the session settings.
        """
        reports = []
        for time_slice in iter_slices(
            actions, ["occurred_at", "action_id"], batch_config
        ):
            reports.append(
                publish_actions(
                    time_slice, self.registry, self.events, f"{self.root}/producer"
                )
            )
            # A slice is published in write order but processed in time order, so it must stay in a single batch.
            self.processor.run(self.events.read_stream(batch_bytes=sys.maxsize))
            self.loader.run(self.processed.read_stream())
        return PublishReport(*map(sum, zip(*reports)))

    def customer_days(self) -> DataFrame:
        """Return the daily customer view with each day's running-total row count, peak total and peak window sum."""
        group_columns = [F.expr("date(event_ts) AS event_day"), "customer_id"]
        totals = (
            self.loader.tables[CUSTOMER_TOTALS.name]
            .read()
            .groupBy(*group_columns)
            .agg(
                F.expr("count(*) AS total_rows"),
                F.expr("max(total_amount) AS peak_total"),
            )
        )
        windows = (
            self.loader.tables[ORDER_WINDOWS.name]
            .read()
            .groupBy(*group_columns)
            .agg(F.expr("max(window_count) AS peak_window"))
        )
        join_keys = ["event_day", "customer_id"]
        view = CUSTOMER_DAILY.read(self.spark, self.warehouse)
        return (
            view.join(totals, join_keys, "left")
            .join(windows, join_keys, "left")
            .fillna({"total_rows": 0})
        )
