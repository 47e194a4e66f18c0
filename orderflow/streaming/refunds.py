"""Running totals net of refunds: a cancellation refunds its order's payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from orderflow.functions.events import IS_CANCELLATION, IS_PAYMENT
from orderflow.functions.money import MONEY_SUM_TYPE, to_money
from orderflow.model import CURRENCY
from orderflow.operators.merges import aggregate_per_key, union_tables
from orderflow.operators.ordered import (
    HotKeySegmenter,
    previous_non_null,
    running_sum,
    with_ordered_measures,
)
from orderflow.orders.archive import ARRIVAL_ORDER, CUSTOMER_OR_UNKNOWN, flatten
from orderflow.session import cached
from orderflow.sources.table import BatchId, Table, TableSpec
from orderflow.streaming.job import StreamJob

_ORDER_KEY = ["customer_id", "order_id"]

NET_TOTALS = TableSpec(
    "net_totals",
    f"seq bigint, customer_id string, order_id string, taken_back bigint, value {MONEY_SUM_TYPE}, total {MONEY_SUM_TYPE}",
)
# Count and sum of unrefunded payments per order.
UNREFUNDED_PAYMENTS = TableSpec(
    "standing_payments",
    f"customer_id string, order_id string, payments bigint, value {MONEY_SUM_TYPE}",
    sort_by=tuple(_ORDER_KEY),
    merge=lambda rows: aggregate_per_key(
        rows, _ORDER_KEY, payments="sum", value="sum"
    ).filter("payments != 0 OR value != 0"),
)
BALANCES = TableSpec(
    "balances",
    f"customer_id string, value {MONEY_SUM_TYPE}",
    sort_by=("customer_id",),
    merge=lambda rows: aggregate_per_key(rows, ["customer_id"], value="sum"),
)


class NetTotals(StreamJob):
    """Appends the customer's running total after every payment and every cancellation that triggers a refund.

    A cancellation refunds all previously received, unrefunded payments for its customer and order, regardless
    of age, so state never expires and no row can be late. Each batch appends its deltas to two merge-on-read
    tables and looks up only the cancelled orders and the affected customers.
    """

    reads = (*ARRIVAL_ORDER, "event_type", "payload")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self.table(NET_TOTALS)
        self.standing, self.balances = self.table(UNREFUNDED_PAYMENTS), self.table(
            BALANCES
        )

    def plan(self, source: DataFrame) -> DataFrame:
        return (
            flatten(source)
            .filter(f"{IS_PAYMENT} OR {IS_CANCELLATION} AND order_id != ''")
            .withColumn("value", to_money(f"IF({IS_PAYMENT}, amount, 0)"))
            .selectExpr(
                *ARRIVAL_ORDER,
                f"{CUSTOMER_OR_UNKNOWN} AS customer_id",
                "order_id",
                f"bigint({IS_PAYMENT}) AS payments",
                "value",
            )
        )

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        if not self.output.has(batch):
            self._append_totals(rows, batch)
        # Derive state updates from the persisted output, so a retry after a partial failure applies them exactly once.
        deltas = self.output.read_last_write().selectExpr(
            "*", "IF(taken_back = 0, 1, -taken_back) AS payments"
        )
        self.standing.append(deltas.filter("order_id != ''"), batch)
        self.balances.append(deltas, batch)

    def totals(self) -> DataFrame:
        """Return all output rows, each with its signed change and the resulting running total."""
        amount_exprs = "double(value) AS change_amount", "double(total) AS total_amount"
        return self.output.read().selectExpr(
            "seq", *_ORDER_KEY, "taken_back", *amount_exprs, f"'{CURRENCY}' AS currency"
        )

    def _append_totals(self, rows: DataFrame, batch: BatchId) -> None:
        # State rows have a null arrival time, so they sort before the batch's rows.
        unrefunded = _read_rows_for_keys(
            self.standing, rows.filter("payments = 0").select(*_ORDER_KEY)
        )
        opening_balances = _read_rows_for_keys(
            self.balances, rows.select("customer_id")
        )
        payments = rows.filter("payments = 1").selectExpr("*", "0L AS taken_back")
        with cached(union_tables([rows, unrefunded])) as order_history:
            with cached(
                union_tables([payments, self._refunds(order_history), opening_balances])
            ) as deltas:
                running_totals = with_ordered_measures(
                    deltas, ["customer_id"], ARRIVAL_ORDER, total=running_sum("value")
                )
                self.output.append(running_totals.filter("seq IS NOT NULL"), batch)

    @staticmethod
    def _refunds(order_history: DataFrame) -> DataFrame:
        """Compute each refund as the order's cumulative payments at a cancellation minus those at the previous one."""
        segmenter = HotKeySegmenter(order_history, _ORDER_KEY, ARRIVAL_ORDER)
        running_totals = segmenter.scan(
            order_history, count=running_sum("payments"), amount=running_sum("value")
        )
        cancellations = running_totals.filter("payments = 0").selectExpr(
            *_ORDER_KEY, *ARRIVAL_ORDER, "count", "amount"
        )
        return (
            segmenter.scan_derived(
                cancellations, before=previous_non_null("struct(count, amount)")
            )
            .selectExpr(
                *_ORDER_KEY,
                *ARRIVAL_ORDER,
                "count - coalesce(before.count, 0) AS taken_back",
                "coalesce(before.amount, 0) - amount AS value",
            )
            .filter("taken_back > 0")
        )


def _read_rows_for_keys(table: Table, keys: DataFrame) -> DataFrame:
    """Read the rows for ``keys`` from a merge-on-read table, filtering out other keys before the merge."""
    unmerged = table.read_folders(table.live_folders(), merged=False)
    return table.spec.merge(unmerged.join(keys.distinct(), keys.columns, "left_semi"))
