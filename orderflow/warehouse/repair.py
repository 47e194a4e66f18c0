"""Reconcile the raw table against the event archive, and backfill, rebuild or deduplicate it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import to_money
from orderflow.functions.times import to_year_month, to_timestamp_sql
from orderflow.operators.merges import aggregate_per_key, earliest_per_key
from orderflow.orders.archive import ARRIVAL_ORDER, with_event_timestamp
from orderflow.session import run_concurrently
from orderflow.sources.table import Table, TableSpec, partition_by_month
from orderflow.warehouse.rows import raw_rows_from_archive
from orderflow.warehouse.tables import ORDERS_RAW
from orderflow.warehouse.views import DAILY_VIEWS, DailyView

DEDUPLICATED_ORDERS = TableSpec(
    "orders_deduplicated",
    f"{ORDERS_RAW.columns}, copies bigint, amount_conflict boolean",
    partition_by_month("event_ts"),
    ORDERS_RAW.sort_by,
)
REMOVED_DUPLICATES = TableSpec(
    "orders_removed_copies",
    f"{ORDERS_RAW.columns}, times_removed bigint",
    partition_by_month("event_ts"),
    ORDERS_RAW.sort_by,
)


def reconcile(events: DataFrame, raw_df: DataFrame, start: datetime) -> DataFrame:
    """Return event ids from ``start`` onward that differ between archive and warehouse, each with a ``finding``.

    The two sides are unioned and aggregated rather than joined, so duplicates cannot cause join fan-out.
    """

    def prepare_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.filter(f"event_id != '' AND event_ts >= {to_timestamp_sql(start)}")
            .withColumn("value", to_money("amount"))
            .selectExpr(
                "event_id",
                f"1 AS {side}_rows",
                f"0 AS {other_side}_rows",
                f"value AS {side}_amount",
                f"0 AS {other_side}_amount",
            )
        )

    combined = prepare_side(
        with_event_timestamp(events), "archive", "warehouse"
    ).unionByName(prepare_side(raw_df, "warehouse", "archive"))
    aggregations = dict.fromkeys(
        ["archive_rows", "warehouse_rows", "archive_amount", "warehouse_amount"], "sum"
    )
    return (
        aggregate_per_key(combined, ["event_id"], **aggregations)
        .selectExpr(
            "event_id",
            """CASE WHEN warehouse_rows = 0 THEN 'lost'
                    WHEN archive_rows = 0 THEN 'unarchived'
                    WHEN warehouse_rows > archive_rows THEN 'extra_copies'
                    WHEN warehouse_rows < archive_rows THEN 'fewer_copies'
                    WHEN warehouse_amount != archive_amount THEN 'amount_differs' END AS finding""",
            "archive_rows",
            "warehouse_rows",
            "double(archive_amount) AS archive_amount",
            "double(warehouse_amount) AS warehouse_amount",
        )
        .filter("finding IS NOT NULL")
    )


def backfill(table: Table, events: DataFrame, newer_than: datetime) -> DataFrame:
    """Append the deduplicated archive events missing from the raw ``table`` and return the rows written.

    Events at or before ``newer_than`` are skipped because they would expire again. Existing files are not modified.
    """
    candidates = raw_rows_from_archive(events).filter(
        f"event_id != '' AND event_ts > {to_timestamp_sql(newer_than)}"
    )
    deduplicated = earliest_per_key(
        candidates.drop("event_time"), ["event_id"], ARRIVAL_ORDER
    )
    missing_events = deduplicated.join(
        table.read().select("event_id").distinct(), "event_id", "left_anti"
    )
    table.append(ORDERS_RAW.stamped(missing_events))
    return table.read_last_write()


def rebuild_month(
    root: str, events: DataFrame, month: int, views: Sequence[DailyView] = DAILY_VIEWS
) -> None:
    """Reload one month (yyyyMM) of the raw table in ``root`` from the archive, and refresh it in the views.

    In each table, readers see the old partition until its replacement is complete.
    """
    spark = events.sparkSession
    # Valid timestamp strings start with yyyy-MM, and a prefix filter is pushed down to the Parquet scan.
    month_events = events.filter(
        F.col("event_time").startswith(f"{month // 100:04d}-{month % 100:02d}")
    )
    raw_table = ORDERS_RAW.under(spark, root)
    raw_table.replace(
        ORDERS_RAW.stamped(
            raw_rows_from_archive(month_events).filter(
                to_year_month("event_ts") == month
            )
        ),
        [month],
    )
    reloaded = raw_table.read([month])
    run_concurrently(
        spark,
        [
            partial(
                view.under(spark, root).replace, view.contributions(reloaded), [month]
            )
            for view in views
        ],
    )


def get_first_loaded_records(raw_df: DataFrame) -> DataFrame:
    """Return the first-loaded record for each event, with a ``copies`` count and an ``amount_conflict`` flag.

    Rows are duplicates if they share an event id. Rows with an empty id must match on every column except the
    load timestamps.
    """
    load_time_columns = ["ingested_at", "processed_at"]
    content_columns = [
        name for name in raw_df.columns if name not in (*load_time_columns, "event_id")
    ]
    return (
        raw_df.withColumn("value", to_money("amount"))
        .groupBy(
            "event_id",
            F.expr(
                f"IF(event_id = '', struct({', '.join(content_columns)}), NULL) AS anonymous"
            ),
        )
        .agg(
            F.expr(
                f"min(struct({', '.join(load_time_columns + content_columns)})) AS kept"
            ),
            F.expr("count(*) AS copies"),
            F.expr("min(value) != max(value) AS amount_conflict"),
        )
        .selectExpr(
            *(
                name if name == "event_id" else f"kept.{name}"
                for name in raw_df.columns
            ),
            "copies",
            "amount_conflict",
        )
    )


def deduplicate(raw_df: DataFrame, root: str) -> tuple[Table, Table]:
    """Write the result of :func:`get_first_loaded_records` and a table of removed duplicates with their counts."""
    spark = raw_df.sparkSession
    deduplicated_table = DEDUPLICATED_ORDERS.under(spark, root)
    duplicates_table = REMOVED_DUPLICATES.under(spark, root)
    deduplicated_table.replace(get_first_loaded_records(raw_df))
    count_deltas = raw_df.selectExpr("*", "1 AS times_removed").union(
        deduplicated_table.read().selectExpr(*raw_df.columns, "-1")
    )
    duplicates_table.replace(
        aggregate_per_key(count_deltas, raw_df.columns, times_removed="sum").filter(
            "times_removed > 0"
        )
    )
    return deduplicated_table, duplicates_table
