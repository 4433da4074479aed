"""Shared defaults and scratch warehouse helpers for the predefined queries."""

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tickerloom.session import generate_scratch_path
from tickerloom.sources.files import Location, table_path
from tickerloom.sources.tables import DAILY_BARS
from tickerloom.sources.warehouse import Warehouse

# Fixed defaults that make the queries reproducible: the run date and time, and the first week
# held out from model training.
RUN_DATE = date(2024, 6, 17)
RUN_TIME = datetime(2024, 6, 17, 1, tzinfo=UTC)
HOLDOUT_START_DATE = date(2024, 1, 1)

# A scratch warehouse's bucket count scales with the size of the price history, up to a maximum.
_BYTES_PER_BUCKET, _MOST_BUCKETS = 1 << 30, 256


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, sized_for: str | None = None
) -> Warehouse:
    """Create a warehouse from the exports in ``data_dir``, or an empty one sized for the exports in ``sized_for``."""
    sizing_dir = data_dir or sized_for
    bars_location = sizing_dir and Location(spark, table_path(sizing_dir, DAILY_BARS))
    n_buckets = 1 + (
        bars_location.size() // _BYTES_PER_BUCKET
        if bars_location and bars_location.exists()
        else 0
    )
    return Warehouse(
        spark,
        generate_scratch_path(spark, "warehouse"),
        data_dir,
        min(n_buckets, _MOST_BUCKETS),
    )


def generate_scratch_database_name() -> str:
    """Generate a unique database name so that publishing a scratch warehouse does not overwrite another."""
    return f"scratch_{uuid.uuid4().hex}"
