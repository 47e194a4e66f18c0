"""Stream processor that consumes the order events topic and publishes to three output topics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.events import IS_PAYMENT
from orderflow.functions.money import MONEY_SUM_TYPE, fits_int32, to_money
from orderflow.functions.times import (
    format_iso_timestamp,
    to_interval_sql,
    to_timestamp_sql,
    format_window_label,
)
from orderflow.model import (
    CURRENCY,
    EVENTS_TOPIC,
    TOTALS_TOPIC,
    TRAILING_WIDTH,
    TRANSFORMED_TOPIC,
    WINDOWS_TOPIC,
)
from orderflow.operators.codec import decode, encode
from orderflow.operators.merges import union_tables
from orderflow.operators.windows import with_trailing_sum
from orderflow.orders.archive import with_processed_time
from orderflow.sources.message_log import (
    MESSAGE_ARRIVAL_ORDER,
    POSITION_TO_SOURCE_EXPRS,
    SOURCE_POSITION_COLUMNS,
    TopicSink,
)
from orderflow.sources.registry import SchemaRegistry
from orderflow.sources.table import BatchId, TableSpec
from orderflow.streaming.job import ALLOWED_LATENESS, WatermarkedJob
from orderflow.streaming.totals import (
    RUNNING_TOTAL_EXPR,
    RUNNING_TOTAL_COMPONENTS,
    with_closing_totals,
)

# The last batch's payments with their results, plus earlier payments that can still fall within a window.
RECENT_PAYMENTS = TableSpec(
    "recent_payments",
    f"""customer_id string, msg_ts timestamp_ntz, in_window {MONEY_SUM_TYPE}, total_amount double, window_count bigint,
    arrival struct<time: timestamp_ntz, numbers: array<bigint>>, source_partition bigint, source_offset bigint""",
)

_SORT_COLUMNS = ("msg_ts", "arrival")
_SORT_AND_SOURCE_COLUMNS = (*_SORT_COLUMNS, *SOURCE_POSITION_COLUMNS)
_LATE_PAYMENT_SCHEMA = "source_partition bigint, source_offset bigint, msg_ts timestamp_ntz, customer_id string, amount double"

# When a whole batch shares one timestamp, a window must span at least this many batches to be meaningful.
_BATCHES_PER_WINDOW = 10


class OrderStreamProcessor(WatermarkedJob):
    """Timestamps every event, and emits the customer's running total and trailing-window sum for each payment.

    ``clock`` is the timestamp used for outputs and windowing. It defaults to the message append time, which
    makes replays deterministic; pass :func:`~orderflow.functions.times.current_utc_timestamp` to use
    processing time. ``arrival`` names the timestamp column and numeric tiebreakers that order the input.
    A batch's three outputs are published together.

    A ``late`` payment is timestamped and added to the running total as usual, but is excluded from windows,
    since part of its window state may already have been evicted.
    """

    output_mode = "update"
    clock_column = "msg_ts"
    own_tallies = {"skipped": "count(fault)"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: SchemaRegistry,
        sink: TopicSink,
        width: timedelta = TRAILING_WIDTH,
        clock: Column | None = None,
        arrival: Sequence[str] = MESSAGE_ARRIVAL_ORDER,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, lateness, _LATE_PAYMENT_SCHEMA)
        self.registry = registry
        self.sink = sink
        self.width = width
        self.arrival = arrival
        self.clock = clock
        self.recent = self.table(RECENT_PAYMENTS)

    def counters(self) -> Counter[str]:
        """Return counts of undecodable messages (``skipped``) and window sums that overflow int32 (``omitted``)."""
        return self.recent.counters()

    def open_windows(self) -> DataFrame:
        """Return the payments that can still fall within a future payment's window."""
        return (
            self.recent.read()
            .filter(self._reaches(self.watermark()))
            .select("customer_id", "msg_ts", "in_window")
        )

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        if self.clock is not None and interval:
            interval_duration = self.spark.sql(f"SELECT INTERVAL {interval}").first()[0]
            if interval_duration * _BATCHES_PER_WINDOW > self.width:
                raise ValueError(
                    f"by the wall clock, run a batch at least every {self.width / _BATCHES_PER_WINDOW}"
                )
        return super().start(source, interval)

    def plan(self, source: DataFrame) -> DataFrame:
        time_column, *tiebreakers = self.arrival
        arrival_expr = f"struct({time_column} AS time, array({', '.join(tiebreakers)}) AS numbers) AS arrival"
        messages = source.selectExpr(
            "topic",
            "msg_value",
            "msg_ts AS appended_at",
            arrival_expr,
            *POSITION_TO_SOURCE_EXPRS,
        )
        decoded = decode(messages, self.registry, [EVENTS_TOPIC]).drop(
            "topic", "msg_value", "schema_id"
        )
        # The events and totals branches share this shuffle, so the source is read and decoded once. Spark reuses the
        # exchange only if both plans are identical below it, so every column is a partitioning key, none comes
        # directly from the source, and no filter follows.
        clock = F.col("appended_at") if self.clock is None else self.clock
        events = (
            decoded.repartition(*decoded.columns)
            .withColumn("msg_ts", clock)
            .drop("appended_at")
        )
        payer_id = F.expr(f"IF({IS_PAYMENT}, customer_id, NULL) AS customer_id")
        payment_amount = F.when(F.expr(IS_PAYMENT), to_money("amount")).alias("value")
        return with_closing_totals(events, events.select(payer_id, payment_amount))

    def is_late(self) -> str:
        return f"{IS_PAYMENT} AND {super().is_late()}"

    def advance(
        self, rows: DataFrame, batch: BatchId, metrics: Row, watermark: datetime
    ) -> None:
        if self.recent.has(batch):
            return
        observation = Observation()
        payments = self._summed(self._ledger(rows)).filter(
            f"arrival IS NOT NULL OR {self._reaches(watermark)}"
        )
        omitted_count = F.expr("count_if(NOT late AND window_count IS NULL) AS omitted")
        staged = self.recent.stage(payments.observe(observation, omitted_count))
        payment_results = self._reports(self.recent.read_staged(staged))
        outputs = {
            TRANSFORMED_TOPIC: with_processed_time(
                rows.filter("event_id IS NOT NULL"), F.col("msg_ts")
            ),
            TOTALS_TOPIC: payment_results,
            WINDOWS_TOPIC: payment_results.filter("window_count IS NOT NULL"),
        }
        messages = (
            encode(df, self.registry, topic, keep=_SORT_AND_SOURCE_COLUMNS)
            for topic, df in outputs.items()
        )
        self.sink.publish(union_tables(messages), batch, order=_SORT_COLUMNS)
        # Commit after publishing, so any batch recorded in this table has been fully published.
        counts = {"skipped": metrics.skipped, **observation.get}
        self.recent.commit(staged, self.recent.live_folders(), batch, counts)
        self.recent.release()

    def _ledger(self, rows: DataFrame) -> DataFrame:
        """Union the batch's payments and closing totals with the window state from earlier batches.

        Only the batch's payments have an ``arrival``. Their amounts populate both ``value`` and ``in_window``.
        """
        return (
            rows.filter(f"{IS_PAYMENT} OR closing_total IS NOT NULL")
            .select(
                "customer_id",
                *_SORT_AND_SOURCE_COLUMNS,
                "late",
                "closing_total",
                to_money("amount").alias("value"),
            )
            .selectExpr("*", "IF(late, 0, value) AS in_window")
            .unionByName(self.open_windows(), allowMissingColumns=True)
        )

    def _reaches(self, watermark: datetime) -> str:
        return f"msg_ts + {to_interval_sql(self.width)} > {to_timestamp_sql(watermark)}"

    def _summed(self, payments: DataFrame) -> DataFrame:
        """Add each payment's running total and ``window_count``, which is null if it should not be published."""
        window_count = F.when(
            fits_int32("window_sum") & ~F.col("late"), F.expr("bigint(window_sum)")
        )
        summed = with_trailing_sum(
            payments,
            ["customer_id"],
            _SORT_COLUMNS,
            self.width,
            "in_window",
            **RUNNING_TOTAL_COMPONENTS,
        )
        return summed.withColumns(
            {"total_amount": F.expr(RUNNING_TOTAL_EXPR), "window_count": window_count}
        )

    def _reports(self, payments: DataFrame) -> DataFrame:
        """Return the batch's payments with the fields required by the totals and windows topics."""
        labels = {
            "currency": F.lit(CURRENCY),
            "window_name": F.lit(format_window_label(self.width)),
        }
        return payments.filter("arrival IS NOT NULL").withColumns(
            {"event_time": format_iso_timestamp("msg_ts"), **labels}
        )
