"""Column expressions for numeric values that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

_BIGINT_LIMIT = 2.0**63


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite, propagating nulls. In Spark, NaN > infinity."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_positive(value: Column) -> Column:
    """Check that a value is finite and greater than zero, propagating nulls."""
    return (value > 0) & (value < float("inf"))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def whole(value: Column) -> Column:
    """Truncate a double toward zero, returning null for NaN or bigint overflow."""
    return when(
        (value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), value.cast("bigint")
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places."""
    return F.round(amount, 2)


def unrounded_revenue() -> Column:
    """Sum finite totals without rounding, so that `revenue` can re-aggregate the result."""
    return F.sum(finite(col("total_amount"))).alias("total_amount")


def revenue() -> Column:
    """Sum finite totals, including negatives, and round to cents. Return 0 if there are none."""
    return round_to_cents(zero_if_null(unrounded_revenue())).alias("revenue")
