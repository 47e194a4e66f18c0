"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add zero-filled rows for missing dates between each key's first and last date."""
    date_spine_df = (
        daily_df.groupBy(*keys)
        .agg(F.expr(f"sequence(min({date_col}), max({date_col})) AS _days"))
        .selectExpr(*keys, f"explode(_days) AS {date_col}")
    )
    value_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in daily_df.columns
        if name not in (*keys, date_col)
    ]
    return date_spine_df.join(daily_df, [*keys, date_col], "left").selectExpr(
        *keys, date_col, *value_exprs
    )
