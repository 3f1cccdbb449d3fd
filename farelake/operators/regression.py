"""Per-group ordinary least squares regression in a single aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the preceding features explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-11


def least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Mapping[str, str]
) -> DataFrame:
    """Regress `target` on an intercept and `features`, which maps coefficient names to columns.

    Returns one row per group with `observations`, `intercept`, the coefficients and `rmse`. All but
    `observations` are null if there is no unique solution. Rows with a null target or feature are
    excluded. Only means and covariances are shuffled, so this scales to any group size.
    """
    columns = [*features.values(), target]
    num_features = len(features)
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    values_df = df.selectExpr(
        *keys,
        *(
            f"if({is_complete}, double({column}), NULL) AS x{i}"
            for i, column in enumerate(columns)
        ),
    )
    pairs = list(combinations_with_replacement(range(num_features + 1), 2))
    moment_exprs = [
        "count(x0) AS observations",
        " AND ".join(f"min(x{i}) < max(x{i})" for i in range(num_features))
        + " AS is_unique",
        *(f"avg(x{i}) AS mean{i}" for i in range(num_features + 1)),
        *(f"covar_pop(x{i}, x{j}) AS c{i}_{j}" for i, j in pairs),
    ]
    matrix_df = (
        values_df.groupBy(*keys)
        .agg(*map(F.expr, moment_exprs))
        .selectExpr(
            "*",
            *(f"c{i}_{j} AS c{j}_{i}" for i, j in pairs if i < j),
            *(f"c{i}_{i} AS variance{i}" for i in range(num_features)),
        )
    )
    for pivot in range(num_features):
        matrix_df = _eliminate(matrix_df, pivot, num_features)

    # The last matrix column now holds the coefficients, followed by the residual variance.
    mean_contribution = " + ".join(
        f"c{i}_{num_features} * mean{i}" for i in range(num_features)
    )
    result_exprs = {
        "intercept": f"mean{num_features} - ({mean_contribution})",
        **{name: f"c{i}_{num_features}" for i, name in enumerate(features)},
        "rmse": f"sqrt(greatest(c{num_features}_{num_features}, 0))",
    }
    guarded_exprs = (
        f"if(is_unique, {expr}, NULL) AS {name}" for name, expr in result_exprs.items()
    )
    return matrix_df.selectExpr(*keys, "observations", *guarded_exprs)


def _eliminate(matrix_df: DataFrame, pivot: int, num_features: int) -> DataFrame:
    """Apply one Gauss-Jordan step to the covariance matrix; cell (i, j) is column `c<i>_<j>`."""
    updates = {
        "is_unique": f"is_unique AND c{pivot}_{pivot} > {_COLLINEARITY_TOLERANCE} * variance{pivot}"
    }
    for j in range(pivot + 1, num_features + 1):
        scaled = f"try_divide(c{pivot}_{j}, c{pivot}_{pivot})"
        for i in range(num_features + 1):
            updates[f"c{i}_{j}"] = (
                scaled if i == pivot else f"c{i}_{j} - c{i}_{pivot} * {scaled}"
            )
    return matrix_df.withColumns({name: F.expr(expr) for name, expr in updates.items()})
