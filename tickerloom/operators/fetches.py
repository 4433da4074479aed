"""Request planning for the market data vendor. The requests are sent outside this library."""

from datetime import date

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.dates import date_literal
from tickerloom.functions.documents import with_parsed_json
from tickerloom.market import BAR_MINUTES, EXCHANGE, HISTORY_START_DATE, INDEX_SYMBOL
from tickerloom.operators.calendar import filter_by_date_span
from tickerloom.operators.ordering import with_row_number
from tickerloom.session import create_parameter_df

REQUESTS_PER_BATCH = 40


def with_high_water_mark(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the symbol's latest bar date as ``last_date`` and ``high_water``, which defaults to ``HISTORY_START_DATE``."""
    joined = df.join(
        aggregate_by(bars, ["symbol"], last_date="max(date)"), "symbol", "left"
    )
    return derive_columns(
        joined, high_water=f"coalesce(last_date, {date_literal(HISTORY_START_DATE)})"
    )


def compute_ingest_ranges(
    bars: DataFrame, symbols: DataFrame, as_of: date
) -> DataFrame:
    """Return the date range after the high-water mark through ``as_of`` for each listed symbol and the index."""
    index_symbol = create_parameter_df(
        bars.sparkSession, [(INDEX_SYMBOL,)], "symbol string"
    )
    all_symbols = (
        symbols.select("symbol")
        .filter(f"symbol != '{INDEX_SYMBOL}'")
        .unionByName(index_symbol)
    )
    return with_high_water_mark(
        all_symbols, filter_by_date_span(bars, "so_far", as_of)
    ).selectExpr(
        "symbol",
        "last_date",
        "date_add(high_water, 1) AS from_date",
        f"{date_literal(as_of)} AS to_date",
        f"greatest(datediff({date_literal(as_of)}, high_water), 0L) AS n_days",
    )


def build_request_manifest(
    symbols: DataFrame,
    tickers: DataFrame,
    as_of: date,
    batch_size: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Build batches of one intraday request per stored symbol and one fundamentals request per listed ticker."""
    intraday = symbols.selectExpr(
        "'intraday' AS kind",
        "symbol",
        f"'{EXCHANGE}' AS exchange",
        f"'{BAR_MINUTES}m' AS bar_interval",
        f"{date_literal(as_of)} AS session",
    )
    fundamentals = tickers.selectExpr(
        "'fundamentals' AS kind", "symbol", "exchange"
    ).distinct()
    requests = intraday.unionByName(fundamentals, allowMissingColumns=True)
    return with_row_number(
        requests, "request_no", ["symbol", "exchange"], ["kind"]
    ).selectExpr(
        "kind",
        "symbol",
        "exchange",
        "concat(symbol, '.', exchange) AS ticker",
        "bar_interval",
        "session AS from_date",
        "session AS to_date",
        "request_no",
        f"(request_no - 1) DIV {batch_size} + 1 AS batch_no",
    )


def get_fetch_attempts(responses: DataFrame) -> DataFrame:
    """Return distinct price responses without their bodies. ``answers`` is true for any JSON array, even if empty."""
    parsed = with_parsed_json(responses, "body")
    return parsed.selectExpr(
        "fetch_date", "response_id", "kind", "symbol", "shape = 'array' AS answers"
    ).distinct()


def find_unanswered_sessions(attempts: DataFrame) -> DataFrame:
    """Return each ``symbol`` and ``fetch_date`` whose intraday attempts all failed, with the count in ``n_tries``."""
    intraday_attempts = attempts.filter("kind = 'intraday'")
    sessions = aggregate_by(
        intraday_attempts,
        ["symbol", "fetch_date"],
        n_tries="count(*)",
        answered="any(answers)",
    )
    return sessions.filter("NOT answered").drop("answered")


def fetch_queue(
    bars: DataFrame,
    symbols: DataFrame,
    failed_sessions: DataFrame,
    attempts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the requests pending on ``as_of``: index bars past the high-water mark, and missing sessions.

    A listed symbol's session is queued if it is in ``failed_sessions``, or if it is the ``as_of`` session and
    has no entry in ``attempts``. Bars and sessions after ``as_of`` are ignored.
    """
    as_of_literal = date_literal(as_of)
    index_range = compute_ingest_ranges(
        bars.filter(f"symbol = '{INDEX_SYMBOL}'"), symbols.limit(0), as_of
    ).filter("n_days > 0")
    retries = failed_sessions.filter(f"fetch_date <= {as_of_literal}").join(
        symbols, "symbol", "left_semi"
    )
    unattempted = symbols.join(
        attempts.filter(f"kind = 'intraday' AND fetch_date = {as_of_literal}"),
        "symbol",
        "left_anti",
    )
    pending = retries.unionByName(
        unattempted.selectExpr(
            "symbol", f"{as_of_literal} AS fetch_date", "0L AS n_tries"
        )
    )
    reason_expr = "if(n_tries = 0, 'new', 'retry') AS reason"
    return pending.selectExpr(
        "'intraday' AS kind",
        "symbol",
        "fetch_date AS from_date",
        "fetch_date AS to_date",
        reason_expr,
        "n_tries",
    ).union(
        index_range.selectExpr(
            "'daily'", "symbol", "from_date", "to_date", "'index'", "0L"
        )
    )
