"""Ridge regression of the forward return on the reward factors, refitted for every week.

Samples are aggregated once into weekly cross-product sums. Their cumulative sums give each week the
normal equations over all prior weeks, so the samples are scanned only once.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from tickerloom.functions import aggregate_by
from tickerloom.operators.indicators import weekly_closes
from tickerloom.operators.reward import PRICE_NORM_COLUMNS, with_reward
from tickerloom.research.factors import with_forward_return
from tickerloom.session import register_pickle_by_value
from tickerloom.sources.tables import DAILY_BARS, Table, double_columns_ddl
from tickerloom.sources.warehouse import Warehouse

register_pickle_by_value(__name__)

COEFFICIENTS = ("intercept", "b_mom", "b_trend", "b_bb", "b_vol")
REWARD_COEFFICIENTS = Table(
    "model_reward_coefficients",
    f"week_start date, n_samples bigint, {double_columns_ddl(*COEFFICIENTS)}",
    ("week_start",),
)

_TERMS = ("1D", *PRICE_NORM_COLUMNS, "forward_return")


def fit_expanding_ridge(
    rewards: DataFrame, penalty: float = 1.0, min_samples: int = 30
) -> DataFrame:
    """Fit each week's coefficients on all strictly earlier weeks. The intercept is not penalised."""
    product_exprs = {
        f"product_{i}": f"sum({x} * {y}) FILTER (WHERE forward_return IS NOT NULL)"
        for i, (x, y) in enumerate(combinations_with_replacement(_TERMS, 2))
    }
    weekly_sums = aggregate_by(
        rewards, ["week_start"], n_samples="count(forward_return)", **product_exprs
    )
    # Only one row per week remains, so an unpartitioned window is cheap.
    prior_weeks_window = (
        "OVER (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    cumulative_sums = weekly_sums.selectExpr(
        "week_start",
        f"sum(n_samples) {prior_weeks_window} AS n_samples",
        f"array({', '.join(f'sum({name}) {prior_weeks_window}' for name in product_exprs)}) AS products",
    ).where(f"n_samples >= {min_samples}")

    def solve_normal_equations(upper_triangles: pd.Series) -> pd.DataFrame:
        gram = np.zeros((len(upper_triangles), len(_TERMS), len(_TERMS)))
        rows, columns = np.triu_indices(len(_TERMS))
        gram[:, rows, columns] = gram[:, columns, rows] = np.stack(upper_triangles)
        penalty_matrix = penalty * np.diag([0] + [1] * len(PRICE_NORM_COLUMNS))
        solutions = np.linalg.solve(
            gram[:, :-1, :-1] + penalty_matrix, gram[:, :-1, -1:]
        )
        return pd.DataFrame(solutions[..., 0], columns=COEFFICIENTS)

    fitted = cumulative_sums.withColumn(
        "fit",
        pandas_udf(solve_normal_equations, double_columns_ddl(*COEFFICIENTS))(
            "products"
        ),
    )
    return fitted.select("week_start", "n_samples", "fit.*")


def learn_reward_weights(warehouse: Warehouse) -> DataFrame:
    """Fit the weekly coefficients and write them to the warehouse."""
    rewards = with_reward(
        with_forward_return(weekly_closes(warehouse.read(DAILY_BARS)))
    )
    warehouse.replace(REWARD_COEFFICIENTS, fit_expanding_ridge(rewards))
    return warehouse.read(REWARD_COEFFICIENTS)
