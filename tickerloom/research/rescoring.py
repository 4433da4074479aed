"""What-if analysis of weekly scores under alternative scoring rules or inputs."""

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.operators.beta import rolling_beta
from tickerloom.operators.breadth import sector_momentum, with_sector_strength
from tickerloom.operators.calendar import as_of_join
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.ordering import first_per_key
from tickerloom.operators.ranking import PICKS_PER_WEEK, with_rank
from tickerloom.operators.reward import with_reward
from tickerloom.operators.risk import rescore_risk
from tickerloom.operators.symbols import with_sector
from tickerloom.research.factors import next_week_expr
from tickerloom.session import materialize
from tickerloom.sources.fundamentals import extract_debt_ratios


def compare_legacy_ranks(scores: DataFrame) -> DataFrame:
    """Compare each row's rank with its rank under the legacy reward, which ignored momentum and volume."""
    comparison = with_reward(
        derive_columns(scores, repaired_reward="reward_score"), as_written=True
    ).selectExpr(
        "symbol",
        "week_start",
        "risk_score",
        "repaired_reward AS reward_score",
        "reward_score AS literal_reward",
    )
    ranked = with_rank(
        with_rank(materialize(comparison)), "literal_rank", reward="literal_reward"
    )
    return derive_columns(
        ranked,
        top5=f"""
            CASE WHEN greatest(rr_rank, literal_rank) <= {PICKS_PER_WEEK} THEN 'both'
                 WHEN rr_rank <= {PICKS_PER_WEEK} THEN 'repaired_only'
                 WHEN literal_rank <= {PICKS_PER_WEEK} THEN 'literal_only'
                 ELSE 'neither' END""",
    )


def extended_ranking(
    scores: DataFrame, bars: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Recompute weekly scores and ranks with measured beta and sector strength instead of the constants."""
    momentum = sector_momentum(with_indicators(bars), symbols, ["momentum_1w"])
    df = derive_columns(
        scores, default_risk="risk_score", default_reward="reward_score"
    )
    df = derive_columns(
        as_of_join(df, rolling_beta(bars), ["beta_1y"]), beta="coalesce(beta_1y, 1D)"
    )
    df = with_reward(with_sector_strength(rescore_risk(df), momentum, symbols))
    output_columns = (
        "symbol",
        "week_start",
        "beta",
        "sector_norm",
        "risk_score",
        "bucket",
        "reward_score",
    )
    ranked = with_rank(
        materialize(df.selectExpr(*output_columns, "default_risk", "default_reward"))
    )
    ranked = with_rank(
        ranked, "default_rank", reward="default_reward", risk="default_risk"
    )
    return ranked.selectExpr(*output_columns, "rr_rank", "default_rank")


def rescore_risk_point_in_time(scores: DataFrame, responses: DataFrame) -> DataFrame:
    """Rescore risk with the latest debt ratio available as of each row's date, to avoid look-ahead bias."""
    ratios = extract_debt_ratios(responses, "body").filter("der IS NOT NULL")
    daily_ratios = first_per_key(
        ratios, ["symbol", "fetch_date"], "fetched_at DESC, response_id DESC"
    )
    daily_ratios = daily_ratios.selectExpr(
        "symbol", "fetch_date AS date", "fetch_date AS known_since", "der AS known_der"
    )
    joined = as_of_join(scores, daily_ratios, ["known_since", "known_der"])
    return rescore_risk(
        derive_columns(joined, stored_score="risk_score", der="coalesce(known_der, 1D)")
    ).selectExpr(
        "symbol",
        "week_start",
        "known_since",
        "der",
        "der_norm",
        "risk_score AS score",
        "bucket",
        "stored_score",
    )


def compute_bucket_transitions(scores: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute weekly risk bucket transition counts and rates per sector, using 'NONE' for a missing next week."""
    transitions = scores.selectExpr(
        "symbol",
        "week_start",
        "bucket AS from_bucket",
        f"coalesce({next_week_expr('bucket')}, 'NONE') AS to_bucket",
    )
    group_key = ["sector", "from_bucket", "to_bucket"]
    weekly_counts = materialize(
        aggregate_by(
            with_sector(transitions, symbols),
            [*group_key, "week_start"],
            n_moves="count(*)",
        )
    )
    completed_weeks = weekly_counts.filter(
        weekly_counts.week_start < weekly_counts.selectExpr("max(week_start)").scalar()
    )
    counts = aggregate_by(completed_weeks, group_key, n_moves="sum(n_moves)")
    return derive_columns(
        counts,
        fraction="n_moves / sum(n_moves) OVER (PARTITION BY sector, from_bucket)",
    )
