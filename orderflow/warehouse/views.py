"""The two daily materialized views over the raw events.

Each view stores mergeable aggregates (counts, exact sums and maxima) and derives averages at read time.
A batch can therefore update it incrementally without scanning older raw rows, and it is unaffected when those expire.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.money import MONEY_SUM_TYPE, to_money
from orderflow.operators.merges import aggregate_per_key
from orderflow.sources.table import Table, TableSpec, partition_by_month


@dataclass(frozen=True)
class DailyView:
    """A daily aggregate defined by a merge-on-read table, per-row input expressions and output expressions."""

    spec: TableSpec
    contribution: tuple[str, ...]
    presentation: tuple[str, ...]

    def under(self, spark: SparkSession, root: str) -> Table:
        """Open this view's backing table in the warehouse directory ``root``."""
        return self.spec.under(spark, root)

    def contributions(self, raw_df: DataFrame) -> DataFrame:
        """Return the rows to append to the backing table when ``raw_df`` is loaded."""
        return raw_df.withColumn("value", to_money("amount")).selectExpr(
            "date(event_ts) AS event_day", *self.contribution
        )

    def exact(self, raw_df: DataFrame) -> DataFrame:
        """Aggregate ``raw_df`` into the view's stored form, keeping sums as decimals."""
        return self.spec.merge(self.contributions(raw_df))

    def compute(self, raw_df: DataFrame) -> DataFrame:
        """Compute the view from ``raw_df`` in a single batch."""
        return self.exact(raw_df).selectExpr("event_day", *self.presentation)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the materialized view from ``root``."""
        return (
            self.under(spark, root).read().selectExpr("event_day", *self.presentation)
        )


STATUS_DAILY = DailyView(
    TableSpec(
        "orders_by_status_daily",
        f"event_day date, status string, currency string, orders_count bigint, total_amount {MONEY_SUM_TYPE}",
        partition_by_month("event_day"),
        sort_by=("event_day", "status", "currency"),
        merge=lambda df: aggregate_per_key(
            df,
            ["event_day", "status", "currency"],
            orders_count="sum",
            total_amount="sum",
        ),
    ),
    contribution=("status", "currency", "1 AS orders_count", "value AS total_amount"),
    presentation=(
        "status",
        "currency",
        "orders_count",
        "double(total_amount) AS total_amount",
        "double(total_amount) / orders_count AS avg_amount",
    ),
)

CUSTOMER_DAILY = DailyView(
    TableSpec(
        "top_customers_daily",
        f"event_day date, customer_id string, orders_count bigint, total_spent {MONEY_SUM_TYPE}, last_order timestamp_ntz",
        partition_by_month("event_day"),
        sort_by=("event_day", "customer_id"),
        merge=lambda df: aggregate_per_key(
            df,
            ["event_day", "customer_id"],
            orders_count="sum",
            total_spent="sum",
            last_order="max",
        ),
    ),
    contribution=(
        "customer_id",
        "1 AS orders_count",
        "value AS total_spent",
        "event_ts AS last_order",
    ),
    presentation=(
        "customer_id",
        "orders_count",
        "double(total_spent) AS total_spent",
        "last_order",
    ),
)

DAILY_VIEWS = (STATUS_DAILY, CUSTOMER_DAILY)
