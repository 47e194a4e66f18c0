"""Temporal joins that avoid a per-key Cartesian product.

Both sides are unioned into one timeline per key and scanned once in order, so the cost is that of a
sort even when a key has many rows on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from orderflow.functions.times import to_interval_sql
from orderflow.operators.ordered import (
    next_non_null,
    latest,
    running_sum,
    with_ordered_measures,
)


def as_of_join(
    left_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    version_cols: Sequence[str],
    alias: str,
) -> DataFrame:
    """Join each row to its key's latest ``history_df`` row at or before its timestamp, as the struct ``alias``.

    Both sides must have the columns ``keys`` and ``timestamp_col``. Timestamp ties go to the greatest
    ``version_cols``. The struct holds the non-key history columns, and is null if there is no match.
    """
    payload_sql = ", ".join(name for name in history_df.columns if name not in keys)
    entries_df = history_df.selectExpr(
        *keys,
        timestamp_col,
        "false AS _asks",
        f"struct({', '.join(version_cols)}) AS _version",
        f"struct({payload_sql}) AS _entry",
    )
    # Probe rows do not affect other rows, so the input partition id can break ties between exact duplicates.
    probe_df = left_df.selectExpr(
        "*", "true AS _asks", "spark_partition_id() AS _origin"
    )
    timeline_df = probe_df.unionByName(entries_df, allowMissingColumns=True)
    return (
        with_ordered_measures(
            timeline_df,
            keys,
            [timestamp_col, "_asks", "_version", "_origin"],
            **{alias: latest("_entry")},
        )
        .filter("_asks")
        .select(*left_df.columns, alias)
    )


def match_within(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """For each left row at time ``t``, count the right rows with the same key in ``[t - before, t + after]``.

    Both sides must have the columns ``keys`` and ``order_cols``, which starts with the timestamp. Null keys
    never match. Adds the count ``matches``, and ``first_match``: a struct of the earliest match's ``order_cols``.
    """
    timestamp_col, *tiebreak_cols = order_cols
    # A right row at time t matches the left rows in [t - after, t + before].
    interval_bounds_df = right_df.dropna(subset=list(keys)).selectExpr(
        *keys,
        *order_cols,
        f"stack(2, {timestamp_col} - {to_interval_sql(after)}, -1, {timestamp_col} + {to_interval_sql(before)}, 1) AS (_at, _side)",
    )
    timeline_df = left_df.selectExpr(
        "*", f"{timestamp_col} AS _at", "0 AS _side"
    ).unionByName(interval_bounds_df, allowMissingColumns=True)
    # Intervals close in the order of their right rows, so the next one to close is the earliest match.
    return (
        with_ordered_measures(
            timeline_df,
            keys,
            ["_at", "_side", *tiebreak_cols],
            matches=running_sum("-_side"),
            _next_out=next_non_null(
                f"IF(_side = 1, struct({', '.join(order_cols)}), NULL)"
            ),
        )
        .filter("_side = 0")
        .selectExpr(
            *left_df.columns,
            "matches",
            "IF(matches > 0, _next_out, NULL) AS first_match",
        )
    )
