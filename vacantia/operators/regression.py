"""Feature importance based on standardised regression coefficients."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.columns import as_double
from vacantia.operators.pairs import varies
from vacantia.operators.shaping import constant_rows

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10

# Round coefficients before deriving rank and sign, so floating-point noise does not break ties.
_SIGNIFICANT_DECIMALS = 12

_RESULT_FIELDS = (
    "attribute: string, coefficient: double, importance: double, importance_rank: int, "
    "direction: string, rows_used: bigint"
)


def driver_importance(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Rank features by their absolute standardised coefficients in a least-squares fit of target.

    Only complete rows are used. The metrics are null if a column is constant or the fit is not
    unique. The normal equations are solved from a covariance matrix computed in one pass.
    """
    columns = [*features, target]
    aliases = [f"c{i}" for i in range(len(columns))]
    complete_df = (
        df.select(*(as_double(df, name) for name in columns)).toDF(*aliases).dropna()
    )
    rows_used, all_vary, covariances = complete_df.agg(
        F.count("*"),
        F.array_min(F.array(*map(varies, aliases))),
        F.array(
            *(F.covar_pop(a, b) for a, b in combinations_with_replacement(aliases, 2))
        ),
    ).first()

    rows = [{"attribute": name, "rows_used": rows_used} for name in features]
    weights = _standardised_weights(covariances, len(columns)) if all_vary else None
    if weights is not None:
        for row, weight in zip(rows, weights.round(_SIGNIFICANT_DECIMALS) + 0.0):
            direction = "positive" if weight >= 0 else "negative"
            row.update(coefficient=weight, importance=abs(weight), direction=direction)
        rows.sort(key=lambda row: (-row["importance"], row["attribute"]))
        for rank, row in enumerate(rows, start=1):
            row["importance_rank"] = rank
    return constant_rows(df.sparkSession, rows, _RESULT_FIELDS)


def _standardised_weights(upper_triangle: list[float], size: int) -> np.ndarray | None:
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(covariance.diagonal())
    correlation = covariance / np.outer(stddev, stddev)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr).min() < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(feature_corr, target_corr)
