"""Vendor response health metrics and reconciliation of the live feed against polled prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import aggregate_by
from tickerloom.market import PRICE_COLUMNS
from tickerloom.session import materialize
from tickerloom.sources.responses import classify_responses


def response_health(
    prices: DataFrame, listings: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Count responses, duplicates and bytes per source, date and outcome. Bodies are classified before any shuffle."""

    def classify_source(
        responses: DataFrame, source_expr: str, expected_shape: str
    ) -> DataFrame:
        return classify_responses(responses, expected_shape).selectExpr(
            f"{source_expr} AS source",
            "fetch_date",
            "outcome",
            "response_id",
            "coalesce(octet_length(body), 0) AS bytes",
        )

    classified = (
        classify_source(prices, "kind", "array")
        .unionByName(classify_source(listings, "'listing'", "array"))
        .unionByName(classify_source(fundamentals, "'fundamentals'", "object"))
    )
    return aggregate_by(
        aggregate_by(classified, classified.columns, landings="count(*)"),
        ["source", "fetch_date", "outcome"],
        n_responses="count(*)",
        n_repeats="sum(landings - 1)",
        n_bytes="sum(bytes)",
    )


def reconcile_feed(feed_bars: DataFrame, polled_bars: DataFrame) -> DataFrame:
    """Compare daily bars from the live feed with polled bars on the dates present in both sources."""

    def project_bars(bars: DataFrame, source: str) -> DataFrame:
        return bars.selectExpr(
            "symbol",
            "date",
            f"struct({', '.join(PRICE_COLUMNS)}) AS {source}",
            f"volume AS {source}_volume",
        )

    joined = materialize(
        project_bars(feed_bars, "feed").join(
            project_bars(polled_bars, "polled"), ["symbol", "date"], "full"
        )
    )
    common_dates = aggregate_by(
        joined, ["date"], by_both="count(feed) > 0 AND count(polled) > 0"
    ).filter("by_both")
    return joined.join(broadcast(common_dates), "date", "left_semi").selectExpr(
        "symbol",
        "date",
        """CASE WHEN polled IS NULL THEN 'feed_only'
                WHEN feed IS NULL THEN 'polled_only'
                WHEN feed != polled THEN 'price_differs'
                WHEN NOT feed_volume <=> polled_volume THEN 'volume_differs'
                ELSE 'match' END AS verdict""",
        "feed.close AS feed_close",
        "polled.close AS polled_close",
        "feed_volume",
        "polled_volume",
    )
