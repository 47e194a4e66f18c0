"""Sigma clipping: iteratively remove each group's outliers until none remain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.merges import union_tables
from orderflow.operators.skew import salted_join
from orderflow.session import materialize


def _is_outlier(value_col: str, num_stddevs: int) -> str:
    """Build the SQL predicate ``|x - mean| > k * deviation``, scaled by n and squared for exact integer arithmetic.

    Falls back to doubles only when the calculation would overflow 38 digits.
    """
    scaled_distance = f"try_subtract(try_multiply(kept, {value_col}), _sum)"
    scaled_variance = (
        "try_subtract(try_multiply(kept, _squares), try_multiply(_sum, _sum))"
    )
    exact_predicate = f"try_multiply({scaled_distance}, {scaled_distance}) > try_multiply({num_stddevs**2}, {scaled_variance})"
    return f"coalesce({exact_predicate}, abs({value_col} - mean) > {num_stddevs} * deviation)"


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: int = 3
) -> DataFrame:
    """Per key, remove values more than ``num_stddevs`` standard deviations from the mean until convergence.

    ``value_col`` must hold integers. Returns the keys, the input (``seen``) and retained (``kept``) counts, the
    number of ``passes`` that removed values, and the ``mean`` and population ``deviation`` of the retained values.

    Each pass is a single aggregation, so no group is ever collected into one task. A group's retained values
    always form a contiguous range, and only groups that have not converged are processed in the next pass.
    """
    values_df = df.selectExpr(*keys, f"CAST({value_col} AS decimal(18,0)) AS _value")
    remaining_df = values_df.withColumn("seen", F.lit(None).cast("bigint"))
    results = []
    while True:
        stats_df = remaining_df.groupBy(*keys).agg(
            F.expr("coalesce(max(seen), count(*)) AS seen"),
            F.expr("count(*) AS kept"),
            F.expr("double(sum(_value)) / count(*) AS mean"),
            F.expr("IF(min(_value) = max(_value), 0, stddev_pop(_value)) AS deviation"),
            F.expr("sum(_value) AS _sum"),
            F.expr("try_sum(_value * _value) AS _squares"),
            F.expr("min(_value) AS _low"),
            F.expr("max(_value) AS _high"),
        )
        has_outliers = f"_low < _high AND ({_is_outlier('_low', num_stddevs)} OR {_is_outlier('_high', num_stddevs)})"
        stats_df = materialize(
            stats_df.selectExpr("*", f"{has_outliers} AS _losing"), "clipping"
        )
        converged_df = stats_df.filter("NOT _losing")
        results.append(
            converged_df.selectExpr(
                *keys, "seen", "kept", f"{len(results)} AS passes", "mean", "deviation"
            )
        )
        unconverged_df = stats_df.filter("_losing")
        if unconverged_df.isEmpty():
            return union_tables(results)
        remaining_df = (
            salted_join(values_df, unconverged_df, keys)
            .filter(
                f"_value BETWEEN _low AND _high AND NOT {_is_outlier('_value', num_stddevs)}"
            )
            .selectExpr(*keys, "_value", "seen")
        )
        remaining_df = materialize(remaining_df, "clipping")
        values_df = remaining_df.drop("seen")
