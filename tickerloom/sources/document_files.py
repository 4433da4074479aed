"""Read company documents stored one per file, each containing only the raw vendor response::

    <folder>/<fetch date>/<response id>_<fetch time in epoch microseconds>_<URL-encoded symbol>.json

Spark's file sources skip empty files, but empty responses must still be recorded. File names therefore come
from a directory listing, and the contents are left-joined to them.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from tickerloom.functions import derive_columns
from tickerloom.functions.documents import with_parsed_json
from tickerloom.session import create_parameter_df
from tickerloom.sources.catalog import sql_text
from tickerloom.sources.files import Location, escape_glob_path

FILE_NAMES_PER_BATCH = 50_000

# Spark estimates the cost of opening a file at several megabytes, so it would launch a task for every few documents.
_FILES_PER_TASK = 1000

# SQL expression for a response's path relative to the folder.
RESPONSE_PATH_SQL = "concat(fetch_date, '/', response_id, '_', unix_micros(fetched_at), '_', url_encode(symbol), '.json')"

_FILE_PATTERN = r"^(\d{4}-\d\d-\d\d)/(-?\d+)_(-?\d{1,17})_(.*)\.json\z"


def list_document_files(
    spark: SparkSession, folder: str, since: date | None = None
) -> Iterator[list[str]]:
    """Yield batches of paths relative to ``folder``, listing one day at a time and starting at ``since`` if given."""
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"There is no folder {folder}.")
    days = [
        day
        for day in Location(spark, folder).children()
        if since is None or day >= str(since)
    ]
    files = (
        f"{day}/{name}"
        for day in days
        for name in Location(spark, f"{folder}/{day}").children()
    )
    while batch := list(islice(files, FILE_NAMES_PER_BATCH)):
        yield batch


def parse_response_paths(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Parse the four metadata fields from each ``file`` path. ``is_named`` flags paths that follow the convention."""
    matches_pattern = f"file RLIKE r'{_FILE_PATTERN}'"
    field_exprs = [
        f"CASE WHEN {matches_pattern} THEN regexp_extract(file, r'{_FILE_PATTERN}', {n}) END"
        for n in (1, 2, 3, 4)
    ]
    parsed = derive_columns(
        create_parameter_df(spark, zip(files), "file string"),
        fetch_date=f"try_cast({field_exprs[0]} AS date)",
        response_id=f"try_cast({field_exprs[1]} AS bigint)",
        fetched_at=f"timestamp_micros(bigint({field_exprs[2]}))",
        symbol=f"try_url_decode({field_exprs[3]})",
    )
    return derive_columns(
        parsed,
        is_named="fetch_date IS NOT NULL AND response_id IS NOT NULL AND symbol IS NOT NULL",
    )


def read_document_files(
    spark: SparkSession, folder: str, files: Sequence[str]
) -> DataFrame:
    """Read the responses in ``files``, adding ``n_bytes`` and ``outcome``. No other files are opened.

    ``body`` is the full file content, with invalid or truncated UTF-8 replaced by U+FFFD. The outcome is 'empty',
    'document' for a single complete JSON object, or 'unusable' otherwise.
    """
    encoded_path_expr = (
        "replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B')"
    )
    days = sorted({file.partition("/")[0] for file in files})
    contents = spark.read.load(
        [escape_glob_path(f"{folder}/{day}") for day in days], "binaryFile"
    )
    contents = contents.selectExpr(
        f"url_decode({encoded_path_expr}) AS file", "length", "content"
    )
    # Spark pushes path filters down to the file listing. Days that are read in full need no per-file filter.
    files_by_day = {
        day: list(group)
        for day, group in groupby(sorted(files), lambda file: file.partition("/")[0])
    }
    full_days = [
        day
        for day in days
        if len(Location(spark, f"{folder}/{day}").children())
        == len(set(files_by_day[day]))
    ]
    if partial_day_files := [
        file for day in set(days) - set(full_days) for file in files_by_day[day]
    ]:
        is_in_full_day = substring_index("file", "/", 1).isin(full_days)
        contents = contents.filter(
            is_in_full_day
            | expr(f"file IN ({', '.join(map(sql_text, partial_day_files))})")
        )
    contents = contents.coalesce(
        max(spark.sparkContext.defaultParallelism, len(files) // _FILES_PER_TASK)
    )
    responses = derive_columns(
        parse_response_paths(spark, files).join(contents, "file", "left"),
        body="coalesce(make_valid_utf8(string(content)), '')",
        n_bytes="coalesce(length, 0)",
    )
    outcome_expr = "CASE WHEN n_bytes = 0 THEN 'empty' WHEN shape = 'object' THEN 'document' ELSE 'unusable' END"
    return with_parsed_json(responses, "body").selectExpr(
        "response_id",
        "symbol",
        "fetch_date",
        "fetched_at",
        "body",
        "n_bytes",
        f"{outcome_expr} AS outcome",
    )
