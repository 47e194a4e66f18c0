"""Summary tables maintained from the stream of archived events: order state, windows, revenue and leaderboards.

Each batch's partial aggregates are appended to a table that merges rows by key, and no watermark controls
output or eviction. A row is therefore counted no matter how far out of order it arrives.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.events import (
    IS_CANCELLATION,
    IS_CLOSING,
    IS_CREATION,
    IS_PAYMENT,
)
from orderflow.functions.money import MONEY_SUM_TYPE, to_money
from orderflow.functions.times import (
    to_zoned_timestamp,
    to_utc_ntz,
    format_duration,
    to_interval_sql,
    to_year_month,
    parse_timestamp,
    truncate_to_period,
)
from orderflow.model import UNKNOWN
from orderflow.operators.merges import aggregate_per_key, latest_per_key, top_n_per_key
from orderflow.operators.skew import can_broadcast, lookup_join, salted_join
from orderflow.orders.archive import CUSTOMER_OR_UNKNOWN, flatten, get_payments
from orderflow.session import cached, materialize, run_concurrently
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.table import (
    BatchId,
    TableSpec,
    partition_by_column,
    partition_by_month,
)
from orderflow.streaming.job import StreamJob

QUARANTINED_EVENTS = TableSpec("set_aside", f"{SCHEMAS['order_events']}, reason string")

CURRENT_ORDERS = TableSpec(
    "current_orders",
    """order_id string, latest struct<changed_at: timestamp_ntz, last_seq: bigint, customer_id: string, status: string>,
    events_seen bigint""",
    merge=lambda rows: aggregate_per_key(
        rows, ["order_id"], latest="max", events_seen="sum"
    ),
)
_WINDOW_AGGREGATIONS = dict.fromkeys(
    ["event_count", "created", "paid", "cancelled", "paid_amount"], "sum"
)
ORDER_WINDOW_SUMS = TableSpec(
    "windows",
    f"""window_start timestamp_ntz, currency string, event_count bigint, created bigint, paid bigint,
    cancelled bigint, paid_amount {MONEY_SUM_TYPE}""",
    partition_by_month("window_start", "window_month"),
    merge=lambda rows: aggregate_per_key(
        rows, ["window_start", "currency"], **_WINDOW_AGGREGATIONS
    ),
)
CLOSED_ORDER_COUNTS = TableSpec(
    "closing_counts",
    "window_start timestamp_ntz, event_source string, closings bigint, cancelled bigint",
    partition_by_month("window_start", "window_month"),
    merge=lambda rows: aggregate_per_key(
        rows, ["window_start", "event_source"], closings="sum", cancelled="sum"
    ),
)
_SEGMENT_REVENUE_KEYS = ["arrival_day", "segment", "nation_name", "currency"]
SEGMENT_REVENUE = TableSpec(
    "segment_revenue",
    f"arrival_day date, segment string, nation_name string, currency string, payments bigint, revenue {MONEY_SUM_TYPE}",
    partition_by_month("arrival_day", "arrival_month"),
    merge=lambda rows: aggregate_per_key(
        rows, _SEGMENT_REVENUE_KEYS, payments="sum", revenue="sum"
    ),
)
_MONTHLY_SPEND_KEYS = ["arrival_month", "customer_id"]
MONTHLY_SPEND = TableSpec(
    "monthly_spend",
    f"arrival_month int, customer_id string, total_amount {MONEY_SUM_TYPE}, payments bigint",
    partition_by_column("arrival_month", "int"),
    merge=lambda rows: latest_per_key(rows, _MONTHLY_SPEND_KEYS, ["payments"]),
)
LEADERBOARD = TableSpec(
    "leaderboard",
    f"arrival_month int, spend_rank int, customer_id string, total_amount {MONEY_SUM_TYPE}, payments bigint",
    partition_by_column("arrival_month", "int"),
)
FREQUENT_CUSTOMERS = TableSpec(
    "frequent_customers", "customer_id string, events bigint"
)


class _ValidatedSummary(StreamJob):
    """Aggregates valid events into ``summary`` and quarantines the rest, with a ``reason``, in ``set_aside``."""

    tallies = {"unusable": "count(reason)"}

    def __init__(self, spark: SparkSession, job_dir: str, summary_spec: TableSpec):
        super().__init__(spark, job_dir)
        self.summary, self.set_aside = self.table(summary_spec), self.table(
            QUARANTINED_EVENTS
        )

    @abstractmethod
    def contributions(self, events: DataFrame) -> DataFrame:
        """Map each valid, flattened event to a row to be merged into the summary."""

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        writes = [
            partial(
                self.summary.append,
                self.contributions(flatten(rows.filter("reason IS NULL"))),
                batch,
            )
        ]
        if metrics.unusable:
            invalid_events = rows.filter("reason IS NOT NULL")
            writes.append(
                partial(
                    self.set_aside.append,
                    invalid_events,
                    batch,
                    {"rows": metrics.unusable},
                )
            )
        run_concurrently(self.spark, writes)


class OrderStateTracker(_ValidatedSummary):
    """Tracks each order's state by event time, so that a late event never overwrites a newer one."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir, CURRENT_ORDERS)

    def plan(self, source: DataFrame) -> DataFrame:
        return source.withColumn("event_ts", parse_timestamp("event_time")).selectExpr(
            "*",
            """CASE WHEN event_ts IS NULL THEN 'invalid_time'
                    WHEN coalesce(payload.order_id, '') = '' THEN 'no_order'
                    WHEN payload.customer_id IS NULL THEN 'no_customer'
                    WHEN payload.status IS NULL THEN 'no_status' END AS reason""",
        )

    def contributions(self, events: DataFrame) -> DataFrame:
        return events.selectExpr(
            "order_id",
            "struct(event_ts, seq, customer_id, status) AS latest",
            "1 AS events_seen",
        )

    def orders(self) -> DataFrame:
        """Return the current state of each order."""
        return self.summary.read().selectExpr(
            "order_id",
            "latest.customer_id",
            "latest.status",
            "latest.changed_at",
            "latest.last_seq",
            "events_seen",
        )


class TumblingWindows(_ValidatedSummary):
    """Counts events and sums payments per currency in tumbling event-time windows.

    A row is too late if it arrives more than ``grace`` after its window ends. Lateness depends only on
    the row's own arrival time, so a producer whose clock runs ahead cannot close a window early.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        width: timedelta = timedelta(minutes=5),
        grace: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, job_dir, ORDER_WINDOW_SUMS)
        self.width, self.grace = width, grace

    def plan(self, source: DataFrame) -> DataFrame:
        cutoff = f"window_start + {to_interval_sql(self.width + self.grace)}"
        reason = f"CASE WHEN event_ts IS NULL THEN 'invalid_time' WHEN received_at > {cutoff} THEN 'too_late' END"
        return (
            source.withColumn("event_ts", parse_timestamp("event_time"))
            .withColumn("window_start", truncate_to_period("event_ts", self.width))
            .withColumn("reason", F.expr(reason))
        )

    def contributions(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            "paid_amount", to_money(f"IF({IS_PAYMENT}, amount, 0)")
        ).selectExpr(
            "window_start",
            "coalesce(currency, '') AS currency",
            "1 AS event_count",
            f"IF({IS_CREATION}, 1, 0) AS created",
            f"IF({IS_PAYMENT}, 1, 0) AS paid",
            f"IF({IS_CANCELLATION}, 1, 0) AS cancelled",
            "paid_amount",
        )

    def windows(self) -> DataFrame:
        """Return all windows, including those that are still open."""
        return self.summary.read().withColumn(
            "paid_amount", F.expr("double(paid_amount)")
        )


class CancellationRate(StreamJob):
    """Counts payments and cancellations per source in sliding arrival-time windows.

    Each batch writes partial counts for the windows it affects, so no window is held in the state store.
    """

    reads = ("received_at", "event_type", "event_source")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        width: timedelta = timedelta(hours=1),
        step: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, job_dir)
        self.width, self.step = width, step
        self.counts = self.table(CLOSED_ORDER_COUNTS)

    def plan(self, source: DataFrame) -> DataFrame:
        window = F.window(
            to_zoned_timestamp("received_at"),
            format_duration(self.width),
            format_duration(self.step),
        )
        return (
            source.filter(IS_CLOSING)
            .withColumn("window", window)
            .withColumn("window_start", to_utc_ntz("window.start"))
            .selectExpr(
                "window_start",
                "coalesce(event_source, '') AS event_source",
                "1 AS closings",
                f"int({IS_CANCELLATION}) AS cancelled",
            )
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        self.counts.append(rows, batch)

    def rates(self, min_closings: int = 5, alert_threshold: float = 0.5) -> DataFrame:
        """Return the cancellation rate per window and source.

        ``alert`` is true where at least ``min_closings`` orders closed and the rate exceeds ``alert_threshold``.
        """
        return (
            self.counts.read()
            .withColumn("cancel_rate", F.expr("cancelled / closings"))
            .withColumn(
                "alert",
                F.expr(
                    f"closings >= {min_closings} AND cancel_rate > {alert_threshold}D"
                ),
            )
        )


class SegmentRevenue(StreamJob):
    """Maintains daily revenue by customer market segment and nation.

    Each batch is pre-aggregated before the join with the customer dimension, so a hot customer is looked up once
    per day instead of once per payment. Payments from unknown customers are kept and counted as ``unmatched``.
    """

    reads = ("received_at", "event_type", "payload")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        customers: DataFrame,
        nations: DataFrame,
    ):
        super().__init__(spark, job_dir)
        nation_names = nations.groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(
            F.expr("min(n_name) AS nation_name")
        )
        customer_dim = salted_join(
            customers, nation_names, ["c_nationkey"], "left"
        ).selectExpr(
            "concat('customer-', c_custkey) AS customer_id",
            "c_mktsegment AS segment",
            "nation_name",
            "true AS matched",
        )
        self._directory = materialize(customer_dim, "customer-directory")
        self._directory_is_small = can_broadcast(self._directory)
        self.summary = self.table(SEGMENT_REVENUE)

    def plan(self, source: DataFrame) -> DataFrame:
        return get_payments(source).selectExpr(
            "date(received_at) AS arrival_day",
            "customer_id",
            "coalesce(currency, '') AS currency",
            "1 AS payments",
            "value AS revenue",
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        daily_revenue = aggregate_per_key(
            rows,
            ["arrival_day", "customer_id", "currency"],
            payments="sum",
            revenue="sum",
        )
        enriched = lookup_join(
            daily_revenue,
            self._directory,
            ["customer_id"],
            "left",
            self._directory_is_small,
        )
        enriched = enriched.fillna(UNKNOWN, ["segment", "nation_name"])
        with cached(
            aggregate_per_key(
                enriched,
                [*_SEGMENT_REVENUE_KEYS, "matched"],
                payments="sum",
                revenue="sum",
            )
        ) as totals:
            unmatched_count = totals.selectExpr(
                "sum(IF(matched, 0, payments))"
            ).first()[0]
            self.summary.append(totals, batch, {"unmatched": unmatched_count})

    def revenue(self) -> DataFrame:
        """Return the current revenue summary."""
        return self.summary.read().withColumn("revenue", F.expr("double(revenue)"))


class TopSpenders(StreamJob):
    """Maintains a leaderboard of the highest-spending customers per arrival month.

    The streaming aggregation emits updated totals for the customers in a batch, and only they can enter the
    existing leaderboard. A month is fully re-ranked only when a refund lowers a ranked customer's total.
    """

    output_mode = "update"
    reads = ("received_at", "event_type", "payload")
    tallies = {"months": "collect_set(arrival_month)"}

    def __init__(self, spark: SparkSession, job_dir: str, places: int = 20):
        super().__init__(spark, job_dir)
        self.places = places
        self.spend, self.board = self.table(MONTHLY_SPEND), self.table(LEADERBOARD)

    def plan(self, source: DataFrame) -> DataFrame:
        monthly_payments = get_payments(source).groupBy(
            to_year_month("received_at").alias("arrival_month"), "customer_id"
        )
        return monthly_payments.agg(
            F.expr("sum(value) AS total_amount"), F.expr("count(*) AS payments")
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        self.spend.append(rows, batch)
        if self.board.has(batch):
            return
        # Safe to broadcast: the leaderboard has at most `places` rows per month.
        previous_leaders = F.broadcast(
            self.board.read(metrics.months).drop("spend_rank")
        )
        decreased = rows.join(
            previous_leaders.selectExpr(*_MONTHLY_SPEND_KEYS, "total_amount AS before"),
            _MONTHLY_SPEND_KEYS,
        ).filter("total_amount < before")
        months_to_rerank = {
            month for (month,) in decreased.select("arrival_month").collect()
        }
        candidates = latest_per_key(
            rows.unionByName(previous_leaders), _MONTHLY_SPEND_KEYS, ["payments"]
        )
        if months_to_rerank:
            candidates = candidates.filter(
                ~F.col("arrival_month").isin(months_to_rerank)
            ).unionByName(self.spend.read(months_to_rerank))
        sort_order = [F.desc("total_amount"), F.asc("customer_id")]
        leaders = top_n_per_key(
            candidates, ["arrival_month"], sort_order, self.places, "spend_rank"
        )
        self.board.replace(leaders, metrics.months, batch)

    def leaders(self) -> DataFrame:
        """Return the leaderboards for all months."""
        return self.board.read().withColumn(
            "total_amount", F.expr("double(total_amount)")
        )


class CustomerHeavyHitters(StreamJob):
    """Finds the customers with the most events, using a Misra-Gries summary of ``capacity`` counters.

    Counts are underestimated by at most ``total_events / capacity``, regardless of arrival order or
    batch boundaries (Agarwal et al., "Mergeable Summaries", 2012).
    """

    reads = ("received_at", "payload")

    def __init__(self, spark: SparkSession, job_dir: str, capacity: int = 1000):
        super().__init__(spark, job_dir)
        self.capacity = capacity
        self.summary = self.table(FREQUENT_CUSTOMERS)

    def plan(self, source: DataFrame) -> DataFrame:
        return flatten(source).selectExpr(
            f"{CUSTOMER_OR_UNKNOWN} AS customer_id", "1L AS events"
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        counts = aggregate_per_key(
            rows.union(self.summary.read()), ["customer_id"], events="sum"
        )
        with cached(
            counts.orderBy(F.desc("events"), "customer_id").limit(self.capacity + 1)
        ) as top_counts:
            decrement = top_counts.selectExpr(
                f"IF(count(*) > {self.capacity}, min(events), 0)"
            ).first()[0]
            decremented = top_counts.selectExpr(
                "customer_id", f"events - {decrement} AS events"
            ).filter("events > 0")
            self.summary.replace(
                decremented,
                batch=batch,
                counts={"events": metrics.rows, "undercount": decrement},
            )
        self.summary.release()

    def customers(self, share: float = 0.01) -> DataFrame:
        """Return every customer with at least ``share`` of all events. May include some just below the threshold."""
        counters = self.summary.counters()
        return (
            self.summary.read()
            .filter(
                f"events + {counters['undercount']} >= {share} * {counters['events']}"
            )
            .selectExpr(
                "customer_id",
                "events AS estimated_events",
                f"{counters['events']}L AS total_events",
            )
        )
