"""Per-key deduplication, aggregation and top-N selection.

Each operator reduces every input partition before the shuffle, so a hot key shuffles at most one row
(or ``n`` rows) per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``version_cols`` per key. The other columns break ties, in schema order."""
    return _extreme_per_key("max", rows, keys, version_cols)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest ``version_cols`` per key. The other columns break ties, in schema order."""
    return _extreme_per_key("min", rows, keys, version_cols)


def _extreme_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    order_cols = [
        *version_cols,
        *(name for name in rows.columns if name not in (*keys, *version_cols)),
    ]
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"{agg_func}(struct({', '.join(order_cols)})) AS _row"))
        .selectExpr(
            *(name if name in keys else f"_row.{name}" for name in rows.columns)
        )
    )


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Merge partial results per key. Each keyword maps a column to an aggregate function, such as ``total="sum"``."""
    return rows.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregates.items()
        )
    )


def sum_per_key(
    rows: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` per key, take the minimum of the other columns, and drop keys whose sums are all 0."""
    aggregates = {
        name: "sum" if name in sum_cols else "min"
        for name in rows.columns
        if name not in keys
    }
    return (
        aggregate_per_key(rows, keys, **aggregates)
        .filter(" OR ".join(f"{name} != 0" for name in sum_cols))
        .selectExpr(*rows.columns)
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep each key's first ``n`` rows by ``order_cols``, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark does not apply the limit before the shuffle, so apply it per partition here.
        local_window = Window.partitionBy(*keys, "_origin").orderBy(*order_cols)
        rows = rows.withColumn("_origin", F.spark_partition_id()).withColumn(
            rank_col, F.row_number().over(local_window)
        )
        rows = rows.filter(f"{rank_col} <= {n}").drop("_origin")
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
