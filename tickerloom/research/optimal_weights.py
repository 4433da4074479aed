"""Find the risk weights, within the tuning bounds, that maximize the score's correlation with outcomes.

Any weighted score's correlation with the R-multiple follows from the covariances of the four norms and R.
Spark aggregates each quarter's samples into that 5 x 5 matrix, from which the optimum is solved exactly.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.operators.config import DEFAULT_WEIGHTS, WEIGHT_COLUMNS
from tickerloom.operators.risk import RISK_NORM_COLUMNS
from tickerloom.plans.tuning import MAX_WEIGHT, MIN_SAMPLES, MIN_WEIGHT
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.tables import double_columns_ddl

register_pickle_by_value(__name__)

_COVARIANCE_COLUMNS = (*RISK_NORM_COLUMNS, "r_multiple")
_SOLUTION_COLUMNS = (*WEIGHT_COLUMNS, "best_corr", "default_corr")


def _correlation(weights: np.ndarray, covariances: np.ndarray) -> float:
    factor_cov = covariances[:-1, :-1]
    variance = weights @ factor_cov @ weights
    if covariances[-1, -1] == 0 or variance <= 1e-14 * (
        weights @ np.abs(factor_cov) @ weights
    ):
        return 0.0
    return weights @ covariances[:-1, -1] / np.sqrt(variance * covariances[-1, -1])


def _iter_stationary_points(covariances: np.ndarray) -> Iterator[np.ndarray]:
    """Yield up to one candidate per face of the feasible region, where each weight is free or fixed at a bound.

    Correlation is scale-invariant, so the optimum on a face is the regression of R on the directions
    that the face spans, rescaled to sum to 1.
    """
    identity = np.eye(len(WEIGHT_COLUMNS))
    for face in product((None, MIN_WEIGHT, MAX_WEIGHT), repeat=len(WEIGHT_COLUMNS)):
        fixed_weights = np.array([bound or 0.0 for bound in face])
        vertices = (
            fixed_weights
            + (1 - fixed_weights.sum()) * identity[[bound is None for bound in face]]
        )
        coefficients = np.ones(len(vertices))
        if len(vertices) > 1:
            coefficients = np.linalg.lstsq(
                vertices @ covariances[:-1, :-1] @ vertices.T,
                vertices @ covariances[:-1, -1],
            )[0]
        if coefficients.sum() != 0:
            yield coefficients / coefficients.sum() @ vertices


def _solve(upper_triangle: np.ndarray) -> list[float]:
    covariances = np.zeros((len(_COVARIANCE_COLUMNS), len(_COVARIANCE_COLUMNS)))
    rows, columns = np.triu_indices(len(_COVARIANCE_COLUMNS))
    covariances[rows, columns] = covariances[columns, rows] = upper_triangle
    default_weights = np.array(list(DEFAULT_WEIGHTS.values()))
    feasible_weights = [
        weights.clip(MIN_WEIGHT, MAX_WEIGHT)
        for weights in _iter_stationary_points(covariances)
        if MIN_WEIGHT - 1e-12 <= weights.min() and weights.max() <= MAX_WEIGHT + 1e-12
    ]
    best_weights = max(
        [default_weights, *feasible_weights],
        key=lambda weights: _correlation(weights, covariances),
    )
    return [
        *best_weights,
        _correlation(best_weights, covariances),
        _correlation(default_weights, covariances),
    ]


def _solve_batch(matrices: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_solve(matrix) for matrix in matrices], columns=_SOLUTION_COLUMNS
    )


def compute_optimal_risk_weights(samples: DataFrame) -> DataFrame:
    """Return the optimal weights and the optimal and default correlations for each quarter with enough samples."""
    covariances_sql = ", ".join(
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN covar_pop({x}, {y}) ELSE 0D END"
        for x, y in combinations_with_replacement(_COVARIANCE_COLUMNS, 2)
    )
    quarterly_stats = aggregate_by(
        derive_columns(samples, quarter_start="trunc(week_start, 'quarter')"),
        ["quarter_start"],
        n_samples="count(*)",
        covariances=f"array({covariances_sql})",
    ).where(f"n_samples >= {MIN_SAMPLES}")
    solutions = quarterly_stats.withColumn(
        "solution",
        pandas_udf(_solve_batch, double_columns_ddl(*_SOLUTION_COLUMNS))("covariances"),
    )
    return solutions.select("quarter_start", "n_samples", "solution.*")
