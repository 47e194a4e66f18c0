"""Interval joins between events of the same order: payment matching and unpaid order timeouts.

A stream-stream join would pair every creation event of an order ID with every closing event in a single
task, and cannot expose pending events. These jobs buffer pending events in a table instead and match
them with :func:`~orderflow.operators.joins.match_within`, which does not materialize the pairs.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession

from orderflow.functions.events import IS_CLOSING, IS_CREATION, IS_PAYMENT
from orderflow.functions.times import epoch_micros, to_interval_sql, to_timestamp_sql
from orderflow.operators.joins import match_within
from orderflow.orders.archive import ARRIVAL_ORDER, flatten
from orderflow.sources.table import BatchId, TableSpec
from orderflow.streaming.job import ALLOWED_LATENESS, WatermarkedJob

PENDING_EVENTS = TableSpec(
    "waiting",
    "seq bigint, received_at timestamp_ntz, event_type string, order_id string, customer_id string",
)
MATCHES = TableSpec(
    "matches",
    "paid_seq bigint, order_id string, matches bigint, created_seq bigint, wait_micros bigint",
)
ALERTS = TableSpec(
    "alerts", "seq bigint, order_id string, customer_id string, deadline timestamp_ntz"
)


class _IntervalJoinJob(WatermarkedJob):
    """Finalizes each left-side (``is_subject``) event once the watermark passes the end of its join interval."""

    reads = (*ARRIVAL_ORDER, "event_type", "payload")

    is_subject: str
    is_partner: str
    keys: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: TableSpec,
        before: timedelta,
        after: timedelta,
        lateness: timedelta,
    ):
        super().__init__(spark, folder, lateness, PENDING_EVENTS.columns)
        self.before, self.after = before, after
        self.output, self.waiting = self.table(output), self.table(PENDING_EVENTS)

    @abstractmethod
    def verdicts(self, matched: DataFrame) -> DataFrame:
        """Build the output rows from left-side events annotated with ``matches`` and ``first_match``."""

    def plan(self, source: DataFrame) -> DataFrame:
        return flatten(source).selectExpr(*self.waiting.columns)

    def advance(
        self, rows: DataFrame, batch: BatchId, metrics: Row, watermark: datetime
    ) -> None:
        events = rows.filter("NOT late").drop("late").union(self.waiting.read())
        is_pending = f"received_at + {to_interval_sql(self.after)} >= {to_timestamp_sql(watermark)}"
        can_match = f"received_at + {to_interval_sql(self.after + self.before)} >= {to_timestamp_sql(watermark)}"
        self.output.append(self._settle(events, f"NOT {is_pending}"), batch)
        self.waiting.replace(
            events.filter(
                f"({self.is_subject}) AND {is_pending} OR ({self.is_partner}) AND {can_match}"
            ),
            batch=batch,
        )
        self.waiting.release()

    def _settle(self, events: DataFrame, due_predicate: str) -> DataFrame:
        left = events.filter(self.is_subject).filter(due_predicate)
        right = events.filter(self.is_partner)
        matched = match_within(
            left, right, self.keys, ARRIVAL_ORDER, self.before, self.after
        )
        return self.verdicts(matched)


class PaymentMatcher(_IntervalJoinJob):
    """Matches each payment to creation events received up to ``before`` earlier or ``after`` later."""

    is_subject = IS_PAYMENT
    is_partner = f"{IS_CREATION} AND order_id != '' AND customer_id != ''"
    keys = ("order_id", "customer_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        before: timedelta = timedelta(hours=1),
        after: timedelta = timedelta(minutes=10),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, MATCHES, before, after, lateness)

    def verdicts(self, matched: DataFrame) -> DataFrame:
        wait_micros = epoch_micros("received_at") - epoch_micros(
            "first_match.received_at"
        )
        return matched.withColumn("wait_micros", wait_micros).selectExpr(
            "seq AS paid_seq",
            "order_id",
            "matches",
            "first_match.seq AS created_seq",
            "wait_micros",
        )

    def all_payments(self) -> DataFrame:
        """Return finalized payments, plus provisional results for pending ones assuming no further input."""
        return self.output.read().union(self._settle(self.waiting.read(), "true"))


class UnpaidTimeouts(_IntervalJoinJob):
    """Alerts on each order creation with no closing event up to ``lookback`` earlier or ``timeout`` later."""

    is_subject = f"{IS_CREATION} AND order_id != ''"
    is_partner = f"{IS_CLOSING} AND order_id != ''"
    keys = ("order_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(hours=1),
        lookback: timedelta = timedelta(hours=1),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder, ALERTS, lookback, timeout, lateness)

    def verdicts(self, matched: DataFrame) -> DataFrame:
        return matched.filter("matches = 0").selectExpr(
            "*", f"received_at + {to_interval_sql(self.after)} AS deadline"
        )
