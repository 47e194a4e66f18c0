"""Batch jobs that load, partition, summarize, expire, compact and repair the warehouse tables."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.analytics import operations
from orderflow.functions.money import to_money
from orderflow.model import TOTALS_TOPIC, TRANSFORMED_TOPIC, WINDOWS_TOPIC
from orderflow.operators.codec import decode
from orderflow.operators.merges import union_tables
from orderflow.orders.state import import_orders
from orderflow.plans.dates import RELOADED_MONTH, REPORTING_TIME, WAREHOUSE_START
from orderflow.session import new_temp_path, run_concurrently
from orderflow.sources.datasets import read_dataset, read_registry
from orderflow.warehouse import erasure, repair, upkeep
from orderflow.warehouse.rows import check_loadable, rows_for_table
from orderflow.warehouse.tables import (
    CUSTOMER_TOTALS,
    FACT_TABLES,
    ORDER_WINDOWS,
    ORDERS_RAW,
    TABLES_BY_TOPIC,
    FactTable,
)
from orderflow.warehouse.views import CUSTOMER_DAILY, DAILY_VIEWS, STATUS_DAILY

logger = logging.getLogger(__name__)


def _dry_run_load(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    messages = read_dataset(spark, data_dir, "topic_messages")
    registry = read_registry(spark, data_dir)
    spec = TABLES_BY_TOPIC[topic]
    validated = check_loadable(decode(messages, registry, [topic]))
    return rows_for_table(validated, topic, spec).drop(spec.load_time_column)


def flatten_orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loader on the transformed events topic and return the rows for ``orders_raw``."""
    return _dry_run_load(spark, data_dir, TRANSFORMED_TOPIC)


def project_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loader on the running totals topic and return the rows for ``customer_totals``."""
    return _dry_run_load(spark, data_dir, TOTALS_TOPIC)


def project_order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loader on the windowed sums topic and return the rows for ``order_windows``."""
    return _dry_run_load(spark, data_dir, WINDOWS_TOPIC)


def write_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, partitioned by month and sorted, then summarize it per month and customer."""
    table = ORDERS_RAW.store(
        read_dataset(spark, data_dir, "orders_raw"),
        new_temp_path(spark, "monthly-table"),
    )
    return (
        table.read()
        .groupBy("event_month", "customer_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(event_ts) AS first_ts"),
            F.expr("max(event_ts) AS last_ts"),
            F.sum(to_money("amount")).cast("double").alias("total_amount"),
        )
    )


def daily_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary by status and currency from the raw table in one batch."""
    return STATUS_DAILY.compute(read_dataset(spark, data_dir, "orders_raw"))


def daily_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily event count, spend and last activity from the raw table in one batch."""
    return CUSTOMER_DAILY.compute(read_dataset(spark, data_dir, "orders_raw"))


def load_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of processing, load and end-to-end latency."""
    return operations.compute_latency_percentiles(
        read_dataset(spark, data_dir, "orders_raw")
    )


def retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned retention action for each table and monthly partition, without deleting anything."""
    return union_tables(
        upkeep.plan_retention(
            read_dataset(spark, data_dir, spec.name), spec, REPORTING_TIME
        )
        for spec in FACT_TABLES
    )


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention and compaction to stored copies of the three tables and return the remaining rows."""
    root = new_temp_path(spark, "upkeep")

    def maintain_and_read(spec: FactTable, *columns: str) -> DataFrame:
        table = spec.store(read_dataset(spark, data_dir, spec.name), root)
        logger.info(
            "%s: %s", spec.name, upkeep.maintain_table(table, spec, REPORTING_TIME)
        )
        return table.read().selectExpr(
            f"'{spec.name}' AS table_name", "event_ts", "customer_id", *columns
        )

    jobs = [
        partial(maintain_and_read, ORDERS_RAW, "event_id", "amount"),
        partial(maintain_and_read, CUSTOMER_TOTALS, "total_amount AS amount"),
        partial(maintain_and_read, ORDER_WINDOWS, "window_name", "window_count"),
    ]
    return union_tables(run_concurrently(spark, jobs))


def _compact_table(spark: SparkSession, data_dir: str, spec: FactTable) -> DataFrame:
    merged = spec.merged(read_dataset(spark, data_dir, spec.name))
    return (
        spec.store(merged, new_temp_path(spark, "compaction"))
        .read()
        .drop("event_month")
    )


def compact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the customer totals, keeping the latest version per customer and event time."""
    return _compact_table(spark, data_dir, CUSTOMER_TOTALS)


def compact_windows_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the window table by summing per merge key, adding ``customer_id`` to keep customers separate."""
    keys = ("customer_id", *ORDER_WINDOWS.merge_keys)
    compacted = _compact_table(
        spark, data_dir, replace(ORDER_WINDOWS, merge_keys=keys, sort_by=keys)
    )
    return compacted.selectExpr(*keys, "window_count", "processed_at")


def reconcile_events_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing, duplicated or altered in the warehouse, or missing from the archive."""
    events = read_dataset(spark, data_dir, "order_events")
    raw_orders = read_dataset(spark, data_dir, "orders_raw")
    return repair.reconcile(events, raw_orders, WAREHOUSE_START)


def backfill_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing, unexpired events into a stored copy of the raw table and return all its rows."""
    table = ORDERS_RAW.store(
        read_dataset(spark, data_dir, "orders_raw"), new_temp_path(spark, "backfill")
    )
    existing = table.read()
    events = read_dataset(spark, data_dir, "order_events")
    backfilled = repair.backfill(
        table, events, newer_than=ORDERS_RAW.expiry_limit(REPORTING_TIME)
    )
    merged = existing.withColumn("backfilled", F.lit(False)).union(
        backfilled.withColumn("backfilled", F.lit(True))
    )
    return merged.drop("ingested_at", "event_month")


def rebuild_warehouse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw table and its views, reload one month from the archive, and return the whole table."""
    root = new_temp_path(spark, "rebuild")
    raw_orders = read_dataset(spark, data_dir, "orders_raw")
    view_jobs = [
        partial(view.under(spark, root).append, view.contributions(raw_orders))
        for view in DAILY_VIEWS
    ]
    table, *_ = run_concurrently(
        spark, [partial(ORDERS_RAW.store, raw_orders, root), *view_jobs]
    )
    repair.rebuild_month(
        root, read_dataset(spark, data_dir, "order_events"), RELOADED_MONTH
    )
    return table.read().drop("ingested_at", "event_month")


def dedupe_orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table, keeping the first ingested row per event and storing the duplicates separately."""
    deduped, _ = repair.deduplicate(
        read_dataset(spark, data_dir, "orders_raw"), new_temp_path(spark, "dedupe-raw")
    )
    return deduped.read().drop("event_month")


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers from stored copies of all tables, and count retained and erased rows per table and month.

    Customer lookups of paid or cancelled orders are used to simulate erasure requests.
    """
    root = new_temp_path(spark, "erasure")
    read_input = partial(read_dataset, spark, data_dir)
    stores = erasure.CustomerStores(
        spark, archive=root, orders=root, warehouse=root, log=f"{root}/topics"
    )
    copy_jobs = [
        partial(stores.archive.append, read_input("order_events")),
        partial(import_orders, stores.orders, read_input("order_state")),
        *(
            partial(table.append, read_input(name))
            for name, table in stores.facts.items()
        ),
        partial(
            stores.customer_view.append,
            CUSTOMER_DAILY.contributions(read_input("orders_raw")),
        ),
        partial(
            STATUS_DAILY.under(spark, root).append,
            STATUS_DAILY.contributions(read_input("orders_raw")),
        ),
        partial(stores.log.restore, read_input("topic_messages")),
    ]
    run_concurrently(spark, copy_jobs)
    requests = read_input("order_lookups").filter("status IN ('paid', 'cancelled')")
    return erasure.erase_customers(
        requests, stores, read_registry(spark, data_dir)
    ).counts
