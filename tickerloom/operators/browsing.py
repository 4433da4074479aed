"""Default sort order and row numbering for browsing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tickerloom.operators.ordering import with_row_number

_DESCENDING_SORT_COLUMNS = ("week_start", "date", "effective_from", "id")
_ASCENDING_SORT_COLUMNS = ("symbol", "sector")


def browse(df: DataFrame, symbol: str | None = None) -> DataFrame:
    """Add ``row_no``, ordered newest first and then alphabetically, optionally filtering to one symbol first."""
    if symbol is not None:
        df = df.filter(col("symbol") == symbol)
    sort_cols = [desc(name) for name in _DESCENDING_SORT_COLUMNS if name in df.columns]
    sort_cols += [name for name in _ASCENDING_SORT_COLUMNS if name in df.columns]
    return with_row_number(df, "row_no", sort_cols)
