"""Running sums and neighbour look-ups per key that stay parallel when a key is hot.

A plain window puts all rows of a key into one task. Here a hot key's rows are cut into consecutive
segments at sampled positions. Each segment gets its own window, and what it needs to know about the
other segments (the sum so far, the row before) is carried in from one summary row per segment. The
rows are shuffled once, and without hot keys the plan is just the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderflow.functions.expressions import evaluate_once
from orderflow.operators.skew import JSON_OPTIONS, find_hot_keys, position
from orderflow.session import materialize

_OVER_CUMULATIVE = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_OVER_PRECEDING = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_OVER_PARTITION = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_LAST_NON_NULL = "max_by({value}, {place}) FILTER (WHERE ({value}) IS NOT NULL)"
_FIRST_NON_NULL_SQL = "min_by({value}, {place}) FILTER (WHERE ({value}) IS NOT NULL)"

_MAX_CHAINED_STEPS = 5


@dataclass(frozen=True)
class WindowMeasure:
    """A value, and SQL templates that compute it across segments.

    ``within`` runs over a segment's rows and ``summary`` reduces them to one value. ``across`` runs
    over the summaries of a key, and ``combine`` puts the two results together.
    """

    value: str
    within: str
    summary: str
    across: str
    combine: str = "coalesce({within}, {across})"


def running_sum(value: str) -> WindowMeasure:
    """The sum up to and including the row. ``running_sum("1")`` numbers the rows from 1."""
    add = "coalesce({within} + {across}, {within}, {across})"
    return WindowMeasure(
        value,
        "sum({value}) " + _OVER_CUMULATIVE,
        "sum({value})",
        "sum({value}) " + _OVER_PRECEDING,
        add,
    )


def total(value: str) -> WindowMeasure:
    """The sum over all rows of the key."""
    over_all = "sum({value}) " + _OVER_PARTITION
    return WindowMeasure(
        value, over_all, "sum({value})", over_all, "coalesce({across}, {within})"
    )


def latest(value: str) -> WindowMeasure:
    """The last non-null value up to and including the row."""
    return WindowMeasure(
        value,
        "last({value}, true) " + _OVER_CUMULATIVE,
        _LAST_NON_NULL,
        "last({value}, true) " + _OVER_PRECEDING,
    )


def previous_non_null(value: str) -> WindowMeasure:
    """The last non-null value before the row."""
    before = "last({value}, true) " + _OVER_PRECEDING
    return WindowMeasure(value, before, _LAST_NON_NULL, before)


def next_non_null(value: str) -> WindowMeasure:
    """The first non-null value after the row."""
    after = "lead({value}) IGNORE NULLS OVER ({window})"
    return WindowMeasure(value, after, _FIRST_NON_NULL_SQL, after)


def with_ordered_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one new column per measure, taken over each key's rows in ascending ``order``.

    ``keys`` and ``order`` name columns; with no keys the whole table is one sequence. Rows that tie
    in ``order`` share a segment, so it should tell nearly all rows of a key apart. Large inputs are
    read up to three times: pass costly ones through :func:`~orderflow.session.materialize`.
    """
    return HotKeySegmenter(rows, keys, order).scan(rows, **measures)


class HotKeySegmenter:
    """Where the hot keys of ``source`` are cut. One sample serves it and any tables derived from it."""

    def __init__(self, source: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = keys, order
        self._hot = find_hot_keys(source, keys, order)

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add the measures to rows that are cheap to read twice."""
        if not self._hot:
            return self._within(rows, self.keys, measures)
        segmented = self._with_segment(rows)
        part = [*self.keys, "_segment"]
        combined = (
            f"{own.combine.format(within=name, across=f'_{name}')} AS {name}"
            for name, own in measures.items()
        )
        # There is one carried row per sampled position and hot key, so the broadcast does not grow with the data.
        return (
            self._within(segmented, part, measures)
            .withColumn("_part", F.struct(*part))
            .join(F.broadcast(self._carried(segmented, measures)), "_part", "left")
            .selectExpr(*rows.columns, *combined)
        )

    def scan_derived(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add the measures to the result of an aggregation or of an earlier scan.

        That result is stored first only if there are hot keys. Otherwise scans in a row share a shuffle.
        """
        return self.scan(materialize(rows) if self._hot else rows, **measures)

    def _within(
        self, rows: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = _window_spec_sql(keys, self.order)
        columns = (
            f"{own.within.format(value=own.value, window=window)} AS {name}"
            for name, own in measures.items()
        )
        return rows.selectExpr("*", *columns)

    def _carried(
        self, segmented: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """For each segment of a hot key, what each measure takes from the key's other segments."""
        part = [*self.keys, "_segment"]
        place = f"struct({', '.join(self.order)})"
        summaries = (
            f"{own.summary.format(value=own.value, place=place)} AS {name}"
            for name, own in measures.items()
        )
        window = _window_spec_sql(self.keys, ["_segment"])
        across = (
            f"{own.across.format(value=name, window=window)} AS _{name}"
            for name, own in measures.items()
        )
        return (
            segmented.filter(self._hot.holds_row())
            .groupBy(*part)
            .agg(*map(F.expr, summaries))
            .selectExpr(f"struct({', '.join(part)}) AS _part", *across)
        )

    def _with_segment(self, rows: DataFrame) -> DataFrame:
        """Give each row of a hot key the number of sampled positions at or before it, and other rows 0.

        This is a binary search with one projection per step, which keeps it inside generated code.
        """
        cuts = self._hot.positions
        own = F.when(self._hot.holds_row(), position(self.keys, self.order))
        cuts_type = ArrayType(rows.select(own).schema[0].dataType).toNullable()
        rows = rows.withColumns(
            {"_position": own.cast(cuts_type.elementType), "_segment": F.lit(0)}
        )
        for power in reversed(range(len(cuts).bit_length())):
            midpoints = ",".join(cuts[2**power - 1 :: 2 ** (power + 1)])
            cut = F.get(
                F.from_json(F.lit(f"[{midpoints}]"), cuts_type, JSON_OPTIONS),
                "_segment",
            )
            step = F.shiftleft("_segment", 1).bitwiseOR(
                F.when(cut <= F.col("_position"), 1).otherwise(0)
            )
            # The optimizer traces a join key back through projections, and each step would double its work.
            rows = rows.withColumn(
                "_segment", step if power % _MAX_CHAINED_STEPS else evaluate_once(step)
            )
        return rows.drop("_position")


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition}ORDER BY {', '.join(order)}"
