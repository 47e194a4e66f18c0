"""Money arithmetic.

Amounts are serialized as doubles but summed as decimals, so results do not depend on the order in
which Spark processes rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts of this magnitude or greater are considered producer errors and treated as zero.
AMOUNT_LIMIT = 1e12

# Storage type for exact sums.
MONEY_SUM_TYPE = "decimal(38,2)"


def to_money(amount: str) -> Column:
    """Cast an amount to a two-place decimal, rounding half away from zero. Null, non-finite or out-of-range is 0."""
    return F.expr(
        f"CAST(IF(abs({amount}) < {AMOUNT_LIMIT}D, {amount}, 0D) AS decimal(15,2))"
    )


def is_finite(amount: str) -> Column:
    """Return true unless the amount is null, NaN or infinite."""
    return F.expr(f"coalesce(abs({amount}) < double('Infinity'), false)")


def fits_int32(number: str) -> Column:
    """Check whether the number, truncated toward zero, fits in the wire format's signed 32-bit int."""
    return F.expr(f"{number} > {-(2**31) - 1} AND {number} < {2**31}")
