"""Definitions of the three fact tables: layout, retention and merge rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.functions.times import (
    current_load_timestamp,
    datetime_to_year_month,
    to_year_month,
    to_timestamp_sql,
)
from orderflow.model import TOTALS_TOPIC, TRANSFORMED_TOPIC, WINDOWS_TOPIC
from orderflow.operators.merges import latest_per_key, sum_per_key
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.table import Table, TableSpec, partition_by_month


@dataclass(frozen=True)
class FactTable:
    """A table partitioned by the month of ``event_ts``. Use ``dataclasses.replace`` to override its settings.

    Loads are append-only. Maintenance merges rows that share ``merge_keys`` by summing their ``summed``
    columns or, if there are none, by keeping the row with the highest ``version``.
    """

    name: str
    columns: str
    sort_by: tuple[str, ...]
    load_time_column: str
    retention_days: int
    merge_keys: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    summed: tuple[str, ...] = ()

    def under(self, spark: SparkSession, root: str) -> Table:
        """Open this table in the warehouse directory ``root``."""
        return TableSpec(
            self.name, self.columns, partition_by_month("event_ts"), self.sort_by
        ).under(spark, root)

    def store(self, df: DataFrame, root: str) -> Table:
        """Overwrite this table in ``root`` with ``df``."""
        table = self.under(df.sparkSession, root)
        table.replace(df)
        return table

    def stamped(self, df: DataFrame) -> DataFrame:
        """Set the load timestamp to the current time and conform ``df`` to the table schema."""
        return df.withColumn(self.load_time_column, current_load_timestamp()).to(
            StructType.fromDDL(self.columns)
        )

    def expiry_limit(self, as_of: datetime) -> datetime:
        """Return the retention cutoff for ``as_of``. Rows at or before it have expired."""
        return as_of - timedelta(days=self.retention_days)

    def is_live(self, as_of: datetime) -> str:
        """Return a SQL predicate matching rows that have not expired at ``as_of``."""
        return f"event_ts > {to_timestamp_sql(self.expiry_limit(as_of))}"

    def merged(self, df: DataFrame) -> DataFrame:
        """Return one row per merge key and month, or ``df`` unchanged if the table has no merge keys."""
        if not self.merge_keys:
            return df
        with_month = df.withColumn("event_month", to_year_month("event_ts"))
        keys = ["event_month", *self.merge_keys]
        merged = (
            sum_per_key(with_month, keys, self.summed)
            if self.summed
            else latest_per_key(with_month, keys, self.version)
        )
        return merged.selectExpr(*df.columns)


def read_between(
    table: Table, time_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the rows in ``[start, end)`` from a month-partitioned table, pruning partitions outside that range."""
    first_month = datetime_to_year_month(start)
    last_month = datetime_to_year_month(end - timedelta(microseconds=1))
    months = [
        month for month in table.partitions() if first_month <= int(month) <= last_month
    ]
    return table.read(months).filter(
        f"{time_column} >= {to_timestamp_sql(start)} AND {time_column} < {to_timestamp_sql(end)}"
    )


ORDERS_RAW = FactTable(
    "orders_raw",
    SCHEMAS["orders_raw"],
    sort_by=("customer_id", "event_ts", "order_id"),
    load_time_column="ingested_at",
    retention_days=90,
)
CUSTOMER_TOTALS = FactTable(
    "customer_totals",
    SCHEMAS["customer_totals"],
    sort_by=("customer_id", "event_ts"),
    load_time_column="updated_at",
    retention_days=365,
    merge_keys=("customer_id", "event_ts"),
    version=("updated_at", "insert_no"),
)
ORDER_WINDOWS = FactTable(
    "order_windows",
    SCHEMAS["order_windows"],
    sort_by=("window_name", "event_ts"),
    load_time_column="processed_at",
    retention_days=30,
    merge_keys=("window_name", "event_ts"),
    summed=("window_count",),
)
FACT_TABLES = (ORDERS_RAW, CUSTOMER_TOTALS, ORDER_WINDOWS)

# Maps each source topic to its target table.
TABLES_BY_TOPIC = {
    TRANSFORMED_TOPIC: ORDERS_RAW,
    TOTALS_TOPIC: CUSTOMER_TOTALS,
    WINDOWS_TOPIC: ORDER_WINDOWS,
}
