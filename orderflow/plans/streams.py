"""Streaming jobs that replay the event archive in arrival order."""

import logging
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from orderflow.orders.archive import ARRIVAL_ORDER
from orderflow.session import new_temp_path
from orderflow.sources.datasets import read_dataset
from orderflow.streaming import summaries
from orderflow.streaming.dedupe import Deduplicator
from orderflow.streaming.job import StreamJob
from orderflow.streaming.matching import PaymentMatcher, UnpaidTimeouts
from orderflow.streaming.refunds import NetTotals
from orderflow.streaming.replay import Replay
from orderflow.streaming.sessions import CustomerSessions
from orderflow.streaming.totals import EventTimeTrailingSums, RunningTotals

logger = logging.getLogger(__name__)

Job = TypeVar("Job", bound=StreamJob)


def _run_on_archive(job: Job, data_dir: str) -> Job:
    events_df = read_dataset(job.spark, data_dir, "order_events")
    Replay(
        events_df.select(
            *dict.fromkeys([*(job.reads or events_df.columns), *ARRIVAL_ORDER])
        ),
        ARRIVAL_ORDER,
    ).through(job)
    return job


def stream_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming payment, emit the customer's running total since the start of the stream."""
    return _run_on_archive(
        RunningTotals(spark, new_temp_path(spark, "running-totals")), data_dir
    ).output.read()


def stream_totals_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue each customer's running total from the totals already stored."""
    job = RunningTotals(spark, new_temp_path(spark, "warm-totals"))
    job.warm_start(read_dataset(spark, data_dir, "customer_totals"))
    return _run_on_archive(job, data_dir).output.read()


def stream_refund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's net running total, where a cancellation refunds the order's earlier payments."""
    return _run_on_archive(
        NetTotals(spark, new_temp_path(spark, "net-totals")), data_dir
    ).totals()


def stream_trailing_sum_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments over a trailing 60-second event-time window; those over an hour late are flagged, not summed."""
    job = _run_on_archive(
        EventTimeTrailingSums(spark, new_temp_path(spark, "trailing-sums")), data_dir
    )
    logger.info("payments that came too late: %d", job.output.counters()["too_late"])
    return job.output.read()


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's current state; late events never overwrite newer state."""
    return _run_on_archive(
        summaries.OrderStateTracker(spark, new_temp_path(spark, "order-tracker")),
        data_dir,
    ).orders()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by dropping redeliveries within 24 hours."""
    job = _run_on_archive(Deduplicator(spark, new_temp_path(spark, "dedupe")), data_dir)
    logger.info("redeliveries dropped: %d", job.output.counters()["dropped"])
    return job.output.read().selectExpr(
        "seq",
        "received_at",
        "event_id",
        "event_type",
        "payload.customer_id",
        "payload.amount",
    )


def stream_five_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events and payments per currency in five-minute tumbling windows, allowing one hour of lateness."""
    return _run_on_archive(
        summaries.TumblingWindows(spark, new_temp_path(spark, "fixed-windows")),
        data_dir,
    ).windows()


def stream_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's cancellation rate over one-hour windows sliding every 15 minutes, and flag spikes."""
    return _run_on_archive(
        summaries.CancellationRate(spark, new_temp_path(spark, "cancellation-rate")),
        data_dir,
    ).rates()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events, splitting on inactivity gaps longer than 30 minutes."""
    return _run_on_archive(
        CustomerSessions(spark, new_temp_path(spark, "sessions")), data_dir
    ).all_sessions()


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment to its order's creation event, even if that event arrives shortly after the payment."""
    return _run_on_archive(
        PaymentMatcher(spark, new_temp_path(spark, "payment-matching")), data_dir
    ).all_payments()


def stream_unpaid_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each new order that is neither paid nor cancelled within an hour."""
    # Replayed events arrive in order, so alerts don't need to wait for late data.
    job = UnpaidTimeouts(
        spark, new_temp_path(spark, "unpaid-timeouts"), lateness=timedelta(0)
    )
    return _run_on_archive(job, data_dir).output.read()


def stream_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by customer market segment and nation."""
    customers_df = read_dataset(spark, data_dir, "customer")
    nations_df = read_dataset(spark, data_dir, "nation")
    job = summaries.SegmentRevenue(
        spark, new_temp_path(spark, "segment-revenue"), customers_df, nations_df
    )
    logger.info(
        "payments without a customer: %d",
        _run_on_archive(job, data_dir).summary.counters()["unmatched"],
    )
    return job.revenue()


def stream_top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by spend for each month."""
    return _run_on_archive(
        summaries.TopSpenders(spark, new_temp_path(spark, "top-spenders")), data_dir
    ).leaders()


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (customers with at least 1% of all events) using fixed memory."""
    return _run_on_archive(
        summaries.CustomerHeavyHitters(spark, new_temp_path(spark, "heavy-customers")),
        data_dir,
    ).customers()
