"""Report which landing files the daily jobs still have to process and which can be archived.

Every run lists the landing directory, so runs slow down unless processed files are archived. The library never moves them.
"""

from functools import reduce

from pyspark.sql import DataFrame

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.jobs.landed import LandedFiles, file_ledger
from tickerloom.sources.tables import RAW_FUNDAMENTALS, RAW_LISTINGS, RAW_PRICES
from tickerloom.sources.warehouse import Warehouse

# Raw source table for each job. Optional jobs are only included once they have run.
_DAILY_JOBS = {
    "sync_symbols": RAW_LISTINGS,
    "store_fundamentals": RAW_FUNDAMENTALS,
    "ingest_intraday": RAW_PRICES,
    "ingest_index": RAW_PRICES,
}
_OPTIONAL_JOBS = {"publish_fetch_queue": RAW_PRICES}


def landing_status(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Return each file's ``source``, ``path`` and ``n_bytes``, and the ``pending_jobs`` that have not fully processed it.

    A file with no pending jobs is marked ``is_finished`` and can be moved out of the landing directory: rows
    waiting for their symbol to be listed are kept in the warehouse. Archive the file rather than delete it,
    since rebuilds read all responses. Streaming jobs track their own progress and are not checked. No landing
    file is opened and nothing is written.
    """
    job_sources = _DAILY_JOBS | {
        job: source
        for job, source in _OPTIONAL_JOBS.items()
        if warehouse.exists(file_ledger(job))
    }
    file_states = (
        derive_columns(
            LandedFiles(warehouse, job, landing_dir, source).states(),
            source=f"'{source.name}'",
            job=f"'{job}'",
        )
        for job, source in job_sources.items()
    )
    return aggregate_by(
        reduce(DataFrame.unionByName, file_states),
        ["source", "path", "n_bytes"],
        pending_jobs="array_join(sort_array(collect_list(job) FILTER (WHERE NOT is_taken)), ',')",
        is_finished="every(is_taken)",
    )
