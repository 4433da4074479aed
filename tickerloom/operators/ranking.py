"""Ranking symbols within a week: highest reward first, then lowest risk, then by symbol."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tickerloom.functions import derive_columns
from tickerloom.operators.ordering import top_k_per_key, with_row_number
from tickerloom.operators.reward import with_reward
from tickerloom.operators.risk import with_risk
from tickerloom.session import StagedFrame, cached

PICKS_PER_WEEK = 5

RANKING_COLUMNS = ("symbol", "week_start", "risk_score", "reward_score", "rr_ratio")

_RANK_ORDER = "reward_score DESC, risk_score NULLS LAST, symbol"
_RR_RATIO_EXPR = "CASE WHEN risk_score > 0 THEN reward_score / risk_score END"

# The ranking's columns, from a row of the risk table and its row of the reward table, if it has one.
RISK_REWARD_COLUMNS = (
    "symbol",
    "week_start",
    "score AS risk_score",
    "coalesce(reward_score, 0D) AS reward_score",
    "CASE WHEN score > 0 THEN coalesce(reward_score, 0D) / score END AS rr_ratio",
)


def with_scores(
    closes: DataFrame, fundamentals: DataFrame, weights: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Add both scores and their ratio to weekly closes; no join of the two is needed."""
    return derive_columns(
        with_risk(with_reward(closes), fundamentals, weights, bounds),
        rr_ratio=_RR_RATIO_EXPR,
    )


def join_risk_reward(risk: DataFrame, reward: DataFrame) -> DataFrame:
    """Pair the rows of the risk and reward tables. A missing reward counts as 0."""
    return risk.join(reward, ["symbol", "week_start"], "left").selectExpr(
        *RISK_REWARD_COLUMNS
    )


def with_rank(
    scores: DataFrame | StagedFrame,
    name: str = "rr_rank",
    reward: str = "reward_score",
    risk: str = "risk_score",
    week_size: str | None = None,
) -> DataFrame:
    """Rank all of each week's rows, without sending a week to one task."""
    order = [desc_nulls_last(reward), asc_nulls_last(risk), "symbol"]
    return with_row_number(scores, name, order, ["week_start"], week_size)


def compute_ranking(scores: DataFrame) -> DataFrame:
    """The risk-reward view of weekly scores."""
    with cached(scores.selectExpr(*RANKING_COLUMNS)) as scored:
        return with_rank(scored)


def build_ranking_sql(scores: str, bands: int = 1024) -> str:
    """SQL for the rows of ``ranking`` over the relation ``scores``. As a view, a filter on weeks prunes its scan.

    Rewards lie between 0 and 1, so a week is ranked in fixed ``bands`` of them, each in a task of its own.
    The calendar and the number of bands bound the counts that are broadcast.
    """
    banded = f"(SELECT *, least(greatest(floor(reward_score * {bands}), -1), {bands}) AS band FROM {scores})"
    return f"""
        SELECT /*+ BROADCAST(counted) */ {', '.join(RANKING_COLUMNS)},
               ahead + row_number() OVER (PARTITION BY week_start, band ORDER BY {_RANK_ORDER}) AS rr_rank
        FROM {banded} banded
        JOIN (SELECT week_start, band, sum(n) OVER (PARTITION BY week_start ORDER BY band DESC) - n AS ahead
              FROM (SELECT week_start, band, count(*) AS n FROM {banded} GROUP BY week_start, band)) counted
        USING (week_start, band)"""


def compute_lazy_ranking(scores: DataFrame, bands: int = 1024) -> DataFrame:
    """The rows of ``ranking``, for which nothing runs until they are asked for."""
    return scores.sparkSession.sql(build_ranking_sql("{scores}", bands), scores=scores)


def select_top_picks(scores: DataFrame, picks: int = PICKS_PER_WEEK) -> DataFrame:
    """Each week's best rows with their ``rr_rank``; the other rows are never ranked."""
    return top_k_per_key(scores, ["week_start"], _RANK_ORDER, picks, "rr_rank")
