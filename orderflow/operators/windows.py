"""Trailing window aggregations that produce one result per row.

A row's window contains the row itself and the preceding rows with the same key that are less than
``width`` older. A range frame cannot express this because it includes all rows with the same timestamp,
and it also recomputes the whole frame for every row. Instead, a sweep line expands each row into two
boundaries, one entering the window and one leaving it, and takes a running sum over them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import epoch_micros, to_interval_sql, duration_to_micros
from orderflow.operators.ordered import (
    WindowMeasure,
    next_non_null,
    previous_non_null,
    running_sum,
    with_ordered_measures,
    total,
)
from orderflow.session import materialize


def with_trailing_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    width: timedelta,
    value: str,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``window_sum``, the sum of ``value`` over each row's window.

    ``order`` must start with the timestamp column. Additional ``measures`` over all of a key's rows,
    such as a running sum, are computed in the same shuffle.
    """
    row_measures = {
        name: replace(spec, value=f"IF(_enters, {spec.value}, NULL)")
        for name, spec in measures.items()
    }
    return _sweep_window_boundaries(
        rows,
        keys,
        order,
        width,
        window_sum=running_sum(f"IF(_enters, {value}, -({value}))"),
        **row_measures,
    )


def with_trailing_counts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    width: timedelta,
    item_col: str,
) -> DataFrame:
    """Add ``window_rows`` (row count) and ``window_items`` (exact distinct count of non-null ``item_col`` values).

    The distinct count increases when an item's first occurrence enters the window and decreases when
    its last occurrence leaves, so no set of items is held in memory.
    """
    time_col = order[0]
    interval = to_interval_sql(width)
    with_neighbours = with_ordered_measures(
        rows,
        [*keys, item_col],
        order,
        _before=previous_non_null(time_col),
        _after=next_non_null(time_col),
    )
    distinct_delta = f"""CASE WHEN {item_col} IS NULL THEN 0
                           WHEN _enters THEN IF(_before > {time_col} - {interval}, 0, 1)
                           ELSE IF(_after < {time_col} + {interval}, 0, -1) END"""
    counts = {
        "window_rows": running_sum("IF(_enters, 1, -1)"),
        "window_items": running_sum(distinct_delta),
    }
    return _sweep_window_boundaries(
        materialize(with_neighbours), keys, order, width, **counts
    ).drop("_before", "_after")


def _sweep_window_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    width: timedelta,
    **measures: WindowMeasure,
) -> DataFrame:
    if width <= timedelta(0):
        raise ValueError("a window needs a positive width")
    time_col, *tiebreakers = order
    boundaries = rows.selectExpr(
        "*",
        f"stack(2, {time_col}, true, {time_col} + {to_interval_sql(width)}, false) AS (_at, _enters)",
    )
    # Exits sort before entries at the same timestamp, which excludes rows exactly ``width`` older.
    with_measures = with_ordered_measures(
        boundaries, keys, ["_at", "_enters", *tiebreakers], **measures
    )
    return with_measures.filter("_enters").drop("_at", "_enters")


def trailing_sums_on_arrival(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    arrival_cols: Sequence[str],
    width: timedelta,
    value: str,
) -> DataFrame:
    """Compute each row's trailing sum over ``time_col``, excluding rows that arrived after it.

    Returns the key, time and arrival columns with ``window_sum``. ``arrival_cols`` must uniquely identify a row.

    The window is bounded by both time and arrival order, so a single running sum is not enough. Time is
    split into buckets of size ``width``, and each row is also copied to the next bucket. Ranked by offset
    within the bucket, a row's window consists of the original rows ranked below it and the copied rows ranked
    above it. Any two ranks have exactly one highest differing bit, so one running sum in arrival order per
    bit counts each pair once. This takes O(n log n) per bucket and never materializes the pairs.
    """
    width_us = duration_to_micros(width)
    bucket_keys = [*keys, "_cell"]
    columns = [*keys, time_col, *arrival_cols]
    bucketed = (
        rows.withColumn("_micros", epoch_micros(time_col))
        .selectExpr(
            *columns,
            f"{value} AS _value",
            "_micros",
            f"pmod(_micros, {width_us}) AS _offset",
        )
        .selectExpr(
            "*",
            f"stack(2, _micros - _offset, true, _micros - _offset + {width_us}, false) AS (_cell, _own)",
        )
        .drop("_micros")
    )
    ranked = with_ordered_measures(
        bucketed,
        bucket_keys,
        ["_offset", "_own", *arrival_cols],
        _rank=running_sum("1"),
        _size=total("1"),
    )
    rank_bits = (
        materialize(ranked)
        .selectExpr("*", "explode(sequence(0, length(bin(_size - 1)) - 1)) AS _bit")
        .selectExpr(
            *columns,
            "_cell",
            "_own",
            "_value",
            "_bit",
            "shiftright(_rank - 1, _bit + 1) AS _block",
            "getbit(_rank - 1, _bit) = 1 AS _upper",
        )
        .filter("_own OR _upper")
    )
    partial_sums = with_ordered_measures(
        rank_bits,
        [*bucket_keys, "_bit", "_block"],
        arrival_cols,
        _own_below=running_sum("IF(_own AND NOT _upper, _value, 0)"),
        _lent_above=running_sum("IF(_own, 0, _value)"),
    )
    return (
        partial_sums.filter("_own")
        .groupBy(*columns)
        .agg(
            F.expr(
                "sum(IF(_upper, _own_below, _lent_above) + IF(_bit = 0, _value, 0)) AS window_sum"
            )
        )
    )
