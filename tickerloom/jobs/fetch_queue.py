"""Publish pending requests for the fetch client incrementally, parsing each response only once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickerloom.jobs.common import resolve_as_of
from tickerloom.jobs.landed import LandedFiles
from tickerloom.market import INDEX_SYMBOL
from tickerloom.operators.fetches import (
    fetch_queue,
    get_fetch_attempts,
    find_unanswered_sessions,
)
from tickerloom.session import materialize, create_parameter_df
from tickerloom.sources.tables import (
    DAILY_BARS,
    RAW_PRICES,
    SYMBOLS,
    Table,
    partition_by_day,
    partition_by_month,
)
from tickerloom.sources.warehouse import Warehouse

FETCH_QUEUE = Table(
    "fetch_queue",
    "as_of date, kind string, symbol string, from_date date, to_date date, reason string, n_tries bigint",
    key=("as_of", "kind", "symbol", "from_date"),
    filing=partition_by_day("as_of"),
    format="json",
)

_FETCH_ATTEMPTS = Table(
    "state_fetch_tries",
    "fetch_date date, response_id bigint, kind string, symbol string, answers boolean",
    key=("fetch_date", "response_id"),
    filing=partition_by_month("fetch_date"),
)
_OPEN_SESSIONS = Table(
    "state_open_sessions",
    "symbol string, fetch_date date, n_tries bigint",
    ("symbol", "fetch_date"),
    _FETCH_ATTEMPTS.filing,
)


def publish_fetch_queue(
    warehouse: Warehouse, landing_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write the day's pending requests as JSON Lines for the fetch client, and return them.

    New files are recorded as fetch attempts, and unanswered sessions are recomputed for the affected months.
    ``as_of`` defaults to the latest attempted fetch date. A rerun overwrites that day's requests.
    """

    def record_attempts(responses: DataFrame) -> None:
        if months := warehouse.upsert(_FETCH_ATTEMPTS, get_fetch_attempts(responses)):
            warehouse.replace_periods(
                _OPEN_SESSIONS,
                find_unanswered_sessions(warehouse.read(_FETCH_ATTEMPTS, months)),
                months,
            )

    LandedFiles(warehouse, "publish_fetch_queue", landing_dir, RAW_PRICES).take(
        record_attempts
    )
    as_of = resolve_as_of(warehouse, as_of or warehouse.latest_date(_FETCH_ATTEMPTS))
    index_symbol_df = create_parameter_df(
        warehouse.spark, [(INDEX_SYMBOL,)], "symbol string"
    )
    requests = fetch_queue(
        warehouse.read_buckets_of(DAILY_BARS, index_symbol_df),
        warehouse.read(SYMBOLS),
        warehouse.read(_OPEN_SESSIONS),
        warehouse.read_between(_FETCH_ATTEMPTS, as_of, as_of),
        as_of,
    )
    warehouse.refresh_period(
        FETCH_QUEUE, materialize(requests.withColumn("as_of", lit(as_of))), as_of
    )
    return warehouse.read(FETCH_QUEUE, [as_of]).drop("as_of")
