"""Sessionization of each customer's events by inactivity gap."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.events import IS_CREATION, IS_PAYMENT
from orderflow.functions.money import MONEY_SUM_TYPE, to_money
from orderflow.functions.times import (
    to_interval_sql,
    truncate_to_period,
    to_timestamp_sql,
)
from orderflow.operators.merges import aggregate_per_key
from orderflow.orders.archive import flatten
from orderflow.session import cached
from orderflow.sources.table import BatchId, TableSpec, partition_by_month
from orderflow.streaming.job import ALLOWED_LATENESS, WatermarkedJob

_SESSION_SCHEMA = """customer_id string, started_at timestamp_ntz, ended_at timestamp_ntz, event_count bigint,
    created bigint, paid bigint"""
CLOSED_SESSIONS = TableSpec(
    "sessions",
    f"{_SESSION_SCHEMA}, paid_amount double",
    partition_by_month("started_at", "started_month"),
)
OPEN_SESSIONS = TableSpec(
    "open_sessions", f"{_SESSION_SCHEMA}, paid_amount {MONEY_SUM_TYPE}"
)

_EVENT_SCHEMA = "seq bigint, received_at timestamp_ntz, customer_id string, event_type string, amount double"
_SESSION_MERGE_AGGS = {"started_at": "min", "ended_at": "max"} | dict.fromkeys(
    ["event_count", "created", "paid", "paid_amount"], "sum"
)


class CustomerSessions(WatermarkedJob):
    """Writes a session and evicts it from state once its customer has been inactive for more than ``gap``.

    Open sessions are stored in a table because Spark's session windows silently drop late rows and offer no way
    to query sessions that are still open.
    """

    reads = ("seq", "received_at", "event_type", "payload")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        gap: timedelta = timedelta(minutes=30),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, job_dir, lateness, _EVENT_SCHEMA)
        self.gap = gap
        self.closed, self._open = self.table(CLOSED_SESSIONS), self.table(OPEN_SESSIONS)

    def plan(self, source: DataFrame) -> DataFrame:
        return (
            flatten(source).selectExpr(*self.late.columns).filter("customer_id != ''")
        )

    def advance(
        self, rows: DataFrame, batch: BatchId, metrics: Row, watermark: datetime
    ) -> None:
        is_closed = (
            f"ended_at + {to_interval_sql(self.gap)} < {to_timestamp_sql(watermark)}"
        )
        with cached(
            self._joined(
                self._stretches(rows.filter("NOT late")).unionByName(self._open.read())
            )
        ) as sessions:
            self.closed.append(sessions.filter(is_closed), batch)
            self._open.replace(sessions.filter(f"NOT {is_closed}"), batch=batch)
        self._open.release()

    def open_sessions(self) -> DataFrame:
        """Return the sessions that were still open after the last batch."""
        return self._open.read().withColumn(
            "paid_amount", F.expr("double(paid_amount)")
        )

    def all_sessions(self) -> DataFrame:
        """Return both closed and open sessions. Call this only while the job is not running."""
        return (
            self.closed.read()
            .selectExpr(*self.closed.columns)
            .union(self.open_sessions())
        )

    def _stretches(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into one partial session per customer and ``gap``-long period.

        Events in the same period always share a session, so a hot customer reduces to one row per period.
        """
        period = truncate_to_period("received_at", max(self.gap, timedelta.resolution))
        event_sessions = events.withColumns(
            {"period": period, "paid_amount": to_money(f"IF({IS_PAYMENT}, amount, 0)")}
        )
        event_sessions = event_sessions.selectExpr(
            "*",
            "received_at AS started_at",
            "received_at AS ended_at",
            "1 AS event_count",
            f"IF({IS_CREATION}, 1, 0) AS created",
            f"IF({IS_PAYMENT}, 1, 0) AS paid",
        )
        return aggregate_per_key(
            event_sessions, ["customer_id", "period"], **_SESSION_MERGE_AGGS
        ).drop("period")

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY customer_id ORDER BY started_at"
        previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        flagged = partial_sessions.selectExpr(
            "*", f"started_at > {previous_end} + {to_interval_sql(self.gap)} AS opens"
        )
        numbered = flagged.selectExpr(
            "*", f"count_if(opens) OVER ({window_spec}) AS session"
        )
        return aggregate_per_key(
            numbered, ["customer_id", "session"], **_SESSION_MERGE_AGGS
        ).drop("session")
