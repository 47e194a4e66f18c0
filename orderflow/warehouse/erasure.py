"""Right-to-erasure processing: delete the requested customers from every store that holds their data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import to_year_month
from orderflow.operators.codec import decode_any_record
from orderflow.operators.merges import aggregate_per_key, union_tables
from orderflow.operators.skew import can_broadcast, lookup_join
from orderflow.orders.state import ORDERS
from orderflow.session import materialize, run_concurrently
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.message_log import MessageLog
from orderflow.sources.registry import SchemaRegistry
from orderflow.sources.table import Table, TableSpec, partition_by_month
from orderflow.warehouse.tables import FACT_TABLES
from orderflow.warehouse.views import CUSTOMER_DAILY

EVENT_ARCHIVE = TableSpec(
    "order_events",
    SCHEMAS["order_events"],
    partition_by_month("received_at", "received_month"),
)


class CustomerStores:
    """The stores that hold customer data, opened from the given paths."""

    def __init__(
        self, spark: SparkSession, archive: str, orders: str, warehouse: str, log: str
    ):
        self.archive = EVENT_ARCHIVE.under(spark, archive)
        self.orders = ORDERS.under(spark, orders)
        self.facts = {
            fact_table.name: fact_table.under(spark, warehouse)
            for fact_table in FACT_TABLES
        }
        self.customer_view = CUSTOMER_DAILY.under(spark, warehouse)
        self.log = MessageLog(spark, log)

    def tables(self) -> list[Table]:
        """Return the underlying tables of all stores."""
        return [
            self.archive,
            self.orders,
            *self.facts.values(),
            self.customer_view,
            self.log.table,
        ]


class ErasureResult(NamedTuple):
    """``kept_rows`` and ``erased_rows`` per ``table_name`` and ``row_month``, plus the folders pending deletion."""

    counts: DataFrame
    superseded_folders: list[str]


def erase_customers(
    requests: DataFrame, stores: CustomerStores, registry: SchemaRegistry
) -> ErasureResult:
    """Delete all rows for the ``customer_id`` values in ``requests``. Null and empty ids are ignored.

    A message is deleted if its key is a requested id, or if it decodes as any of the four record types and
    references one. Remaining messages keep their offsets. The status view has no customer ids and is unchanged.
    Only partitions containing a requested customer are rewritten, in one commit per table, so an interrupted run
    is safe to retry.

    Superseded files written through ``stores`` are deleted. Those from earlier runs are returned, and erasure is
    complete only once storage cleanup has removed them. A file stream reading a rewritten topic receives the
    remaining messages again, so restart consumers from their committed offsets.
    """
    requested_ids = (
        requests.filter("customer_id != ''")
        .selectExpr("binary(customer_id) AS _id", "true AS _asked")
        .distinct()
    )
    requested_ids = materialize(requested_ids, "erasure")
    use_broadcast = can_broadcast(requested_ids)

    def mark_rows(df: DataFrame, *id_columns: str) -> DataFrame:
        df = df.withColumn("_erased", F.lit(False))
        for id_column in id_columns or ["customer_id"]:
            joined = lookup_join(
                df.withColumn("_id", F.col(id_column).cast("binary")),
                requested_ids,
                ["_id"],
                "left",
                use_broadcast,
            )
            df = joined.withColumn(
                "_erased", F.expr("_erased OR _asked IS NOT NULL")
            ).drop("_id", "_asked")
        return df

    def mark_events(events: DataFrame) -> DataFrame:
        return mark_rows(events, "payload.customer_id")

    def mark_messages(messages: DataFrame) -> DataFrame:
        return mark_rows(
            decode_any_record(messages, registry, ["customer_id"]),
            "msg_key",
            "customer_id",
        )

    erasure_tasks = [
        partial(
            _erase_marked_rows,
            "customer_view",
            stores.customer_view,
            mark_rows,
            to_year_month("event_day"),
        ),
        partial(
            _erase_marked_rows,
            "order_events",
            stores.archive,
            mark_events,
            to_year_month("received_at"),
        ),
        partial(_erase_marked_rows, "order_state", stores.orders, mark_rows, F.lit(0)),
        *(
            partial(
                _erase_marked_rows, name, table, mark_rows, to_year_month("event_ts")
            )
            for name, table in stores.facts.items()
        ),
        partial(
            _erase_marked_rows,
            "topic_messages",
            stores.log.table,
            mark_messages,
            to_year_month("msg_ts"),
        ),
    ]
    _, *counts = run_concurrently(requests.sparkSession, erasure_tasks)
    return ErasureResult(
        union_tables(counts),
        [path for table in stores.tables() for path in table.retired_folders()],
    )


def _erase_marked_rows(
    name: str, table: Table, marked: Callable[[DataFrame], DataFrame], month: Column
) -> DataFrame:
    partition_col = (
        table.spec.partitioning.value()
        if table.spec.partitioning
        else F.lit(None).cast("string")
    )

    def count_marked_rows(df: DataFrame) -> DataFrame:
        return (
            marked(df)
            .filter("_erased")
            .groupBy(partition_col.alias("partition"), month.alias("row_month"))
            .count()
        )

    erased_counts = materialize(count_marked_rows(table.read()), "erasure")
    # In a merge-on-read table, rows hidden by newer versions can still reference a customer.
    unmerged_counts = (
        count_marked_rows(table.read_folders(table.live_folders(), merged=False))
        if table.spec.merge
        else erased_counts
    )
    if affected_partitions := [
        value for (value,) in unmerged_counts.select("partition").distinct().collect()
    ]:
        table.rewrite(
            lambda df: marked(df).filter("NOT _erased"),
            affected_partitions if table.spec.partitioning else None,
        )
    table.release()
    remaining = table.read().select(
        month.alias("row_month"),
        F.lit(1).alias("kept_rows"),
        F.lit(0).alias("erased_rows"),
    )
    combined = remaining.union(erased_counts.selectExpr("row_month", "0", "count"))
    counts = aggregate_per_key(
        combined, ["row_month"], kept_rows="sum", erased_rows="sum"
    )
    return counts.select(F.lit(name).alias("table_name"), "*")
