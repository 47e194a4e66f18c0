"""Streaming running totals and trailing sums, with one output row per payment.

Spark's streaming aggregation keeps a total per customer in its state store and handles hot keys, but
it only emits the total at the end of a batch. A per-customer stateful function sees every payment,
but processes them in a single task. The end-of-batch totals are therefore unioned with the batch's
payments, and each payment's running total is derived from them with a parallel running sum.
"""

from __future__ import annotations

import sys
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import MONEY_SUM_TYPE, to_money
from orderflow.functions.times import to_interval_sql, to_timestamp_sql
from orderflow.model import CURRENCY, TRAILING_WIDTH
from orderflow.operators.merges import latest_per_key
from orderflow.operators.ordered import running_sum, with_ordered_measures, total
from orderflow.operators.windows import trailing_sums_on_arrival
from orderflow.orders.archive import ARRIVAL_ORDER, get_payments, with_event_timestamp
from orderflow.sources.table import BatchId, TableSpec
from orderflow.streaming.job import ALLOWED_LATENESS, WatermarkedJob, StreamJob

OPENING_TOTALS = TableSpec("opening_totals", "customer_id string, value decimal(15,2)")
RUNNING_TOTALS = TableSpec(
    "running_totals",
    "seq bigint, customer_id string, total_amount double, currency string",
)
TRAILING_SUMS = TableSpec(
    "trailing_sums",
    """seq bigint, customer_id string, event_ts timestamp_ntz, too_late boolean, window_amount double,
    window_count bigint""",
)
BUFFERED_PAYMENTS = TableSpec(
    "payments_in_reach",
    f"customer_id string, event_ts timestamp_ntz, received_at timestamp_ntz, seq bigint, value {MONEY_SUM_TYPE}",
)

# Computed per customer within a batch: the total before the batch, and the running sum of the batch's payments.
RUNNING_TOTAL_COMPONENTS = {
    "opening": total("coalesce(closing_total, 0) - coalesce(value, 0)"),
    "so_far": running_sum("value"),
}
RUNNING_TOTAL_EXPR = "double(opening + so_far)"


def with_closing_totals(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """Union each batch of ``rows`` with one row per customer present in the same batch of ``amounts``.

    The added row holds ``closing_total``, the sum of the customer's ``value`` since the stream started.
    The query must run in update mode.
    """
    totals = amounts.groupBy("customer_id").agg(F.expr("sum(value) AS closing_total"))
    return rows.unionByName(totals, allowMissingColumns=True)


class RunningTotals(StreamJob):
    """Appends the customer's running total for each archived payment as it arrives."""

    output_mode = "update"
    reads = (*ARRIVAL_ORDER, "event_type", "payload")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.output, self._openings = self.table(RUNNING_TOTALS), self.table(
            OPENING_TOTALS
        )

    def warm_start(self, reported_totals: DataFrame) -> None:
        """Seed the job with each customer's latest reported total. Only the first call has an effect.

        The opening totals are read as a second streaming source, so the checkpoint ensures they are applied once.
        """
        latest_totals = latest_per_key(
            reported_totals, ["customer_id"], ["event_ts", "updated_at", "insert_no"]
        )
        self._openings.append(
            latest_totals.withColumn("value", to_money("total_amount")),
            BatchId("warm-start", 0),
        )

    def plan(self, source: DataFrame) -> DataFrame:
        payments = get_payments(source).selectExpr(
            "seq", "received_at", "customer_id", "value"
        )
        # All opening totals must be in the first batch, however many there are.
        opening_totals = self._openings.read_stream(batch_bytes=sys.maxsize)
        return with_closing_totals(
            payments, payments.select("customer_id", "value").union(opening_totals)
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        totals = with_ordered_measures(
            rows, ["customer_id"], ARRIVAL_ORDER, **RUNNING_TOTAL_COMPONENTS
        ).filter("seq IS NOT NULL")
        self.output.append(
            totals.selectExpr(
                "seq",
                "customer_id",
                f"{RUNNING_TOTAL_EXPR} AS total_amount",
                f"'{CURRENCY}' AS currency",
            ),
            batch,
        )


class EventTimeTrailingSums(WatermarkedJob):
    """Appends each payment's event-time trailing sum over the payments that have arrived so far.

    A payment that arrives more than ``grace`` after its event time is counted as ``too_late`` and
    excluded from all windows. This is evaluated per row, because an event-time watermark would let one
    producer whose clock runs ahead make all other events late. Emitted results are never updated.
    """

    reads = (*ARRIVAL_ORDER, "event_type", "event_time", "payload")
    own_tallies = {"too_late": "count_if(too_late)"}

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        width: timedelta = TRAILING_WIDTH,
        grace: timedelta = timedelta(hours=1),
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, job_dir, lateness, BUFFERED_PAYMENTS.columns)
        self.width, self.grace = width, grace
        self.output, self.in_reach = self.table(TRAILING_SUMS), self.table(
            BUFFERED_PAYMENTS
        )

    def plan(self, source: DataFrame) -> DataFrame:
        too_late = f"received_at > event_ts + {to_interval_sql(self.grace)} AS too_late"
        return (
            with_event_timestamp(get_payments(source))
            .filter("event_ts IS NOT NULL")
            .selectExpr(*self.in_reach.columns, too_late)
        )

    def is_late(self) -> str:
        return f"NOT too_late AND {super().is_late()}"

    def advance(
        self, rows: DataFrame, batch: BatchId, metrics: Row, watermark: datetime
    ) -> None:
        rows = rows.filter("NOT late").drop("late")
        eligible_payments = (
            rows.filter("NOT too_late")
            .drop("too_late")
            .unionByName(self.in_reach.read())
        )
        sums = trailing_sums_on_arrival(
            eligible_payments,
            ["customer_id"],
            "event_ts",
            ARRIVAL_ORDER,
            self.width,
            "value",
        )
        results = rows.join(sums.select("seq", "window_sum"), "seq", "left").selectExpr(
            "*",
            "double(window_sum) AS window_amount",
            "bigint(window_sum) AS window_count",
        )
        self.output.append(results, batch, {"too_late": metrics.too_late})
        within_retention = f"event_ts + {to_interval_sql(self.grace + self.width)} > {to_timestamp_sql(watermark)}"
        self.in_reach.replace(eligible_payments.filter(within_retention), batch=batch)
        self.in_reach.release()
