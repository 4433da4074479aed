"""K-means clustering of symbols into segments with similar risk and reward profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import aggregate_by
from tickerloom.jobs.scores import score_history
from tickerloom.learning.registry import with_features
from tickerloom.operators.reward import PRICE_NORM_COLUMNS
from tickerloom.session import materialize
from tickerloom.sources.tables import Table, double_columns_ddl
from tickerloom.sources.warehouse import Warehouse

# Beta is excluded because it is the same for all symbols unless it has been measured.
PROFILE_FEATURES = ("rsi_norm", "atrp_norm", "der_norm", *PRICE_NORM_COLUMNS)
SEGMENT_CENTRES = Table(
    "model_segment_centres",
    f"segment bigint, n_symbols bigint, {double_columns_ddl(*PROFILE_FEATURES)}",
    ("segment",),
)


def build_symbol_profiles(scores: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Return the mean factor values of each symbol with at least ``min_weeks`` weekly scores."""
    profiles = aggregate_by(
        scores,
        ["symbol"],
        n_weeks="count(*)",
        **{name: f"avg({name})" for name in PROFILE_FEATURES},
    )
    return profiles.filter(f"n_weeks >= {min_weeks}").drop("n_weeks")


def with_segment(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add a zero-based ``segment`` column. The segment count is capped at the number of distinct profiles."""
    features = with_features(materialize(profiles), list(PROFILE_FEATURES))
    segments = features.select(*PROFILE_FEATURES).distinct().limit(segments).count()
    if segments < 2:
        return features.selectExpr(*profiles.columns, "0L AS segment")
    model = KMeans(
        k=segments, initSteps=segments, maxIter=200, tol=1e-4, seed=seed
    ).fit(features)
    return model.transform(features).selectExpr(
        *profiles.columns, "CAST(prediction AS bigint) AS segment"
    )


def learn_symbol_segments(
    warehouse: Warehouse, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster the symbols, store the centroids and return each symbol's distance to its centroid."""
    assignments = with_segment(
        build_symbol_profiles(score_history(warehouse)), segments, seed
    )
    mean_exprs = {name: f"avg({name})" for name in PROFILE_FEATURES}
    warehouse.replace(
        SEGMENT_CENTRES,
        aggregate_by(assignments, ["segment"], n_symbols="count(*)", **mean_exprs),
    )
    centroids = warehouse.read(SEGMENT_CENTRES).selectExpr(
        "segment", f"struct({', '.join(PROFILE_FEATURES)}) AS centre"
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in PROFILE_FEATURES
    )
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.selectExpr(
        "symbol", *PROFILE_FEATURES, "segment", f"sqrt({squared_distance}) AS distance"
    )
