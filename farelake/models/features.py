"""Feature engineering helpers for building non-null, bounded model inputs from any record."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pass as `maxIter` to run an estimator until it converges.
NO_LIMIT = 2**31 - 1


def clamp(expr: str, low: float, high: float, default: float | str) -> str:
    """Return SQL that clamps `expr` to [low, high] and replaces null and NaN with `default`."""
    clamped = f"least(greatest({expr}, {low}), {high})"
    return f"double(if({expr} IS NULL OR isnan({expr}), {default}, {clamped}))"


def is_weekend(date_expr: str) -> str:
    """Return SQL that checks whether a date or timestamp falls on a Saturday or Sunday."""
    return f"(weekday({date_expr}) >= 5)"


def one_hot(expr: str, categories: Iterable[int]) -> list[str]:
    """Return one SQL indicator expression per category."""
    return [f"{expr} = {category}" for category in categories]


def assemble_features(exprs: Iterable[str]) -> Column:
    """Assemble SQL expressions into an MLlib `features` vector column."""
    elements_sql = ", ".join(f"double({expr})" for expr in exprs)
    return array_to_vector(F.expr(f"array({elements_sql})")).alias("features")
