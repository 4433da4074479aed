"""Import company documents that arrive as one file per document."""

from datetime import date

from pyspark.sql import DataFrame

from tickerloom.operators.ordering import first_per_key
from tickerloom.session import stage
from tickerloom.sources.document_files import (
    list_document_files,
    parse_response_paths,
    read_document_files,
)
from tickerloom.sources.tables import RAW_FUNDAMENTALS, Table, partition_by_month
from tickerloom.sources.warehouse import Warehouse

IMPORTED_DOCUMENTS = Table(
    "imported_fundamentals",
    f"{RAW_FUNDAMENTALS.ddl}, n_bytes bigint, outcome string",
    key=("fetch_date", "response_id"),
    filing=partition_by_month("fetch_date"),
)
MISNAMED_FILES = Table("quarantine_import_document_files", "file string", key=("file",))


def import_document_files(
    warehouse: Warehouse, directory: str, since: date | None = None
) -> DataFrame:
    """Import new files and return all imported responses in the schema that ``sync_fundamentals`` expects.

    Each path encodes its response key, so new files are found by an anti-join with the target table and an
    interrupted run cannot lose or duplicate one. Empty and truncated files are imported too. Files with
    unparseable paths are only recorded in ``MISNAMED_FILES``. ``since`` skips listing earlier dates. Source
    files are never modified or moved.
    """
    spark = warehouse.spark
    directory = str(directory)
    key_columns = list(IMPORTED_DOCUMENTS.key)
    for file_batch in list_document_files(spark, directory, since):
        staged_paths = stage(
            parse_response_paths(spark, file_batch), misnamed="any(NOT is_named)"
        )
        if staged_paths.figures["misnamed"]:
            warehouse.upsert(MISNAMED_FILES, staged_paths.rows.filter("NOT is_named"))
        valid_paths = staged_paths.rows.filter("is_named")
        new_paths = valid_paths.join(
            warehouse.read_around(IMPORTED_DOCUMENTS, valid_paths),
            key_columns,
            "left_anti",
        )
        if new_files := [
            row.file
            for row in first_per_key(new_paths, key_columns, "file")
            .select("file")
            .collect()
        ]:
            warehouse.upsert(
                IMPORTED_DOCUMENTS,
                read_document_files(spark, directory, new_files),
                compare=False,
            )
    return warehouse.read(IMPORTED_DOCUMENTS)
