"""Evaluate how well scores and their factors predict the next week's return."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, get, lit

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.numbers import price_return, round_score
from tickerloom.functions.technical import WEEKLY
from tickerloom.operators.ordering import top_k_per_key, with_running_aggregates
from tickerloom.operators.ranking import PICKS_PER_WEEK, with_rank
from tickerloom.operators.reward import PRICE_NORM_COLUMNS
from tickerloom.operators.risk import RISK_NORM_COLUMNS
from tickerloom.plans.tuning import MIN_SAMPLES
from tickerloom.session import materialize, create_parameter_df

FACTOR_COLUMNS = (*RISK_NORM_COLUMNS, *PRICE_NORM_COLUMNS, "risk_score", "reward_score")

GRID_COLUMNS = ("w_mom", "w_trend", "w_bb", "w_vol")
WEIGHT_GRID = tuple(
    weights for weights in product(range(10, 51, 10), repeat=4) if sum(weights) == 100
)

_RETURN_AGGREGATES = {
    "n_returns": "count(forward_return)",
    "mean_return": "avg(forward_return)",
    "win_rate": "try_divide(count_if(forward_return > 0), count(forward_return))",
}


def next_week_expr(column: str) -> str:
    """Return SQL for a column's value in the next calendar week, or null if the symbol has no row that week."""
    return f"CASE WHEN {WEEKLY.lead('week_start')} = week_start + 7 THEN {WEEKLY.lead(column)} END"


def with_forward_return(closes: DataFrame) -> DataFrame:
    """Add the return from each weekly close to the next week's close."""
    return derive_columns(
        derive_columns(closes, next_close=next_week_expr("close")),
        forward_return=price_return("next_close", "close"),
    )


def compute_decile_returns(scores: DataFrame) -> DataFrame:
    """Aggregate forward returns by week and rank decile, where decile 1 is the best."""
    df = materialize(
        scores.selectExpr(
            "symbol", "week_start", "risk_score", "reward_score", "forward_return"
        )
    )
    deciles = derive_columns(
        with_rank(df, week_size="n"), decile="1 + 10 * (rr_rank - 1) DIV n"
    )
    decile_stats = aggregate_by(
        deciles, ["week_start", "decile"], n_symbols="count(*)", **_RETURN_AGGREGATES
    )
    return derive_columns(decile_stats, mean_return=round_score("mean_return"))


def _with_mean_rank(
    value_counts: DataFrame,
    partition_by: list[str],
    value_column: str,
    rank_column: str,
) -> DataFrame:
    """Rank distinct values that occur ``n`` times each, assigning ties their average rank."""
    cumulative_counts = with_running_aggregates(
        value_counts, partition_by, [value_column], last_rank=("sum", "n")
    )
    return derive_columns(cumulative_counts, **{rank_column: "last_rank - (n - 1) / 2"})


def compute_rank_correlations(scores: DataFrame) -> DataFrame:
    """Compute each factor's weekly cross-sectional Spearman correlation with the forward return.

    Only distinct values are ranked. Return ranks are summed per factor value, which avoids
    joining factor ranks back to the input rows.
    """
    samples = scores.filter("forward_return IS NOT NULL")
    samples = materialize(
        samples.selectExpr(
            "week_start", *FACTOR_COLUMNS, f"{round_score('forward_return')} AS outcome"
        )
    )
    outcome_counts = aggregate_by(samples, ["week_start", "outcome"], n="count(*)")
    ranked = samples.join(
        _with_mean_rank(outcome_counts, ["week_start"], "outcome", "y"),
        ["week_start", "outcome"],
    )

    factor_values = ranked.selectExpr(
        "week_start",
        f"posexplode(array({', '.join(FACTOR_COLUMNS)})) AS (factor, value)",
        "y",
    )
    value_stats = aggregate_by(
        factor_values,
        ["week_start", "factor", "value"],
        n="count(*)",
        sum_y="sum(y)",
        sum_yy="sum(y * y)",
        min_y="min(y)",
    )
    mean_correction = "sum(n) * pow((sum(n) + 1) / 2, 2)"
    moments = aggregate_by(
        _with_mean_rank(value_stats, ["week_start", "factor"], "value", "x"),
        ["week_start", "factor"],
        n_samples="sum(n)",
        both_vary="count(*) > 1 AND min(min_y) < (sum(n) + 1) / 2",
        xy=f"sum(x * sum_y) - {mean_correction}",
        xx=f"sum(n * x * x) - {mean_correction}",
        yy=f"sum(sum_yy) - {mean_correction}",
    )
    is_defined = f"n_samples >= {MIN_SAMPLES} AND both_vary"
    return moments.withColumn(
        "factor", get(lit(list(FACTOR_COLUMNS)), "factor")
    ).selectExpr(
        "week_start",
        "factor",
        "n_samples",
        f"CASE WHEN {is_defined} THEN {round_score('xy / sqrt(xx * yy)')} ELSE 0D END AS rank_corr",
    )


def filter_pick_candidates(
    df: DataFrame, lower_bound: str, upper_bound: str, n_picks: int = PICKS_PER_WEEK
) -> DataFrame:
    """Keep the rows that could be among their week's picks, given bounds on their score.

    A row is pruned only if ``n_picks`` others have a lower bound above its upper bound, so no pick is lost.
    """
    top_rows = top_k_per_key(
        df.select("week_start", lower_bound),
        ["week_start"],
        f"{lower_bound} DESC",
        n_picks,
        "place",
    )
    thresholds = aggregate_by(top_rows, ["week_start"], hurdle=f"min({lower_bound})")
    return (
        df.join(broadcast(thresholds), "week_start")
        .filter(f"{upper_bound} >= hurdle")
        .drop("hurdle")
    )


def grid_search_weights(
    rewards: DataFrame, grid: tuple[tuple[int, ...], ...] = WEIGHT_GRID
) -> DataFrame:
    """Summarize the forward returns of the weekly picks for each candidate set of reward weights (in percent)."""
    grid_sql = ", ".join(
        f"array({', '.join(f'{weight}L' for weight in weights)})" for weights in grid
    )
    score_expr = " + ".join(
        f"weights[{i}] * {norm}" for i, norm in enumerate(PRICE_NORM_COLUMNS)
    )
    score_bounds = derive_columns(
        rewards, scores=f"transform(array({grid_sql}), weights -> {score_expr})"
    ).selectExpr(
        "symbol",
        "week_start",
        *PRICE_NORM_COLUMNS,
        "forward_return",
        "round(array_min(scores), 9) AS worst_case",
        "round(array_max(scores), 9) AS best_case",
    )
    trials = derive_columns(
        filter_pick_candidates(materialize(score_bounds), "worst_case", "best_case"),
        weights=f"explode(array({grid_sql}))",
    )
    trials = derive_columns(
        trials,
        score=f"round({score_expr}, 9)",
        **{name: f"weights[{i}]" for i, name in enumerate(GRID_COLUMNS)},
    )
    picks = top_k_per_key(
        trials,
        ["week_start", *GRID_COLUMNS],
        "score DESC, symbol",
        PICKS_PER_WEEK,
        "place",
    )

    grid_df = create_parameter_df(
        rewards.sparkSession, grid, ", ".join(f"{name} bigint" for name in GRID_COLUMNS)
    )
    picks = picks.unionByName(grid_df, allowMissingColumns=True)
    return aggregate_by(
        picks, GRID_COLUMNS, n_picks="count(place)", **_RETURN_AGGREGATES
    )
