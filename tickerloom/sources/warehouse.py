"""File-based keyed tables with atomic, crash-safe upserts.

Parquet files cannot be updated in place, so an upsert rewrites the affected partitions: usually one symbol
bucket in one month. They are written to a new directory, then committed by adding a small manifest that maps
each partition to its current directory::

    <root>/<table>/data/<write id>/bucket=3/period=2024-06-01/*.parquet
    <root>/<table>/manifests/00000007.json

Corrections may affect a few symbols in every month. In large partitions only those key ranges (``Table.stretch``)
are shuffled, and the other rows are copied without a shuffle. Tables that support patches avoid the copy too
(merge-on-read): changed ranges go to one patch directory per partition, which is compacted once it grows large.
Spark's catalog allows only one location per partition, so a published warehouse has no patches.

A write is invisible until its manifest exists, and files are never overwritten or deleted. A
DataFrame is therefore a snapshot of the table at the time it was read. Each table supports one writer
at a time.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date, timedelta
from functools import lru_cache
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.dates import date_literal
from tickerloom.session import (
    StagedFrame,
    apply_runtime_settings,
    await_earlier_steps,
    collect_metrics,
    stage,
)
from tickerloom.sources.catalog import CatalogTable
from tickerloom.sources.files import (
    Location,
    read_files,
    table_path,
    nullify_non_finite,
)
from tickerloom.sources.key_filter import KeyFilter
from tickerloom.sources.layout import (
    TableLayout,
    Part,
    Period,
    distinct_periods,
    cast_to_schema,
)
from tickerloom.sources.manifests import Manifest, ManifestLog
from tickerloom.sources.merge import (
    Merge,
    MergeRule,
    exclude_matching_rows,
    overwrite,
    exclude_matching_ranges,
)
from tickerloom.sources.tables import DAILY_BARS, DatePartitioning, Table

DEFAULT_BUCKETS = 4

# Above this stored size, filtering to the affected key ranges is cheaper than shuffling every row.
LARGE_BYTES = 1 << 20

# Compaction thresholds: the patch-to-base size ratio, and the files per partition above which copied rows are reshuffled.
_PATCH_SHARE, _FILES_PER_PART = 0.5, 16

# Metadata tables: the version of _RESETS counts resets, and the note of _PUBLISHED lists the catalog databases.
_RESETS = Table("_resets", ddl="", key=())
_PUBLISHED = Table("_published", ddl="", key=())


class Warehouse:
    """A collection of tables under one root directory.

    ``start_from`` is a directory of exports (``<table>.parquet``) or another warehouse, which provides the
    initial rows of any table not yet written here. Those rows are read in place and never modified,
    so a job on a long history only pays for the periods that it writes.

    ``buckets`` applies only to a new warehouse: existing tables keep their count, and later ones use the daily bars'.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start_from: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        if start_from is not None and not Location(spark, str(start_from)).exists():
            raise FileNotFoundError(f"There is no folder {start_from}.")
        apply_runtime_settings(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.start_from = start_from
        self.after_write: Callable[[str], None] = lambda table_name: None
        self._buckets = buckets
        self._logs: dict[str, ManifestLog] = {}
        self._origins: dict[Table, Manifest] = {}
        self._size = lru_cache(4096)(lambda path: Location(spark, path).size())

    def exists(self, table: Table) -> bool:
        return self._manifest(table) != Manifest()

    def tables(self) -> list[Table]:
        """List every table written to this warehouse, including reports and job state."""
        logs = (
            self._log(f"{self.root}/{name}")
            for name in Location(self.spark, self.root).children()
        )
        return [manifest.table for log in logs if (manifest := log.latest())]

    def layout(self, table: Table) -> TableLayout:
        if not table.by_symbol:
            return TableLayout(table)
        return TableLayout(
            table,
            self._manifest(table).buckets
            or self._manifest(DAILY_BARS).buckets
            or self._buckets,
        )

    def read(
        self, table: Table, periods: Collection[Period] | None = None
    ) -> DataFrame:
        """Read the table's current snapshot, scanning only the files of ``periods`` if given."""
        manifest = self._manifest(table)
        return self._read(
            table,
            manifest,
            None if periods is None else _partitions_for_periods(manifest, periods),
        )

    def read_between(self, table: Table, start_date: date, end_date: date) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive, pruning all other periods."""
        periods = {
            table.filing.period_of(start_date + timedelta(days=offset))
            for offset in range((end_date - start_date).days + 1)
        }
        date_filter = f"{table.filing.dated_by} BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
        return self.read(table, periods).filter(date_filter)

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        manifest = self._manifest(table)
        return self._read(
            table,
            manifest,
            (
                _collect_partitions(self.layout(table), df)
                if manifest != Manifest()
                else None
            ),
        )

    def read_near(
        self, table: Table, df: DataFrame, periods: Collection[Period]
    ) -> DataFrame:
        """Read a superset of the rows in ``periods`` that share a key with ``df``. Large tables skip most other rows."""
        manifest = self._manifest(table)
        return self._read_near(
            table, manifest, _partitions_for_periods(manifest, periods), df
        )

    def read_matching(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the rows that share a key with ``df``, scanning only their partitions."""
        staged_keys = _stage_partitions(self.layout(table), df.select(*table.key))
        existing_df = self._read_near(
            table, self._manifest(table), _parts(staged_keys), staged_keys.rows
        )
        return existing_df.join(
            staged_keys.lookup(*table.key), list(table.key), "left_semi"
        )

    def read_buckets_of(
        self, table: Table, symbols_df: DataFrame, since: date = date.min
    ) -> DataFrame:
        """Read a date-partitioned table from ``since`` onward, scanning only the buckets of the given symbols."""
        manifest = self._manifest(table)
        layout = self.layout(table)
        first_period = table.filing.period_of(since)
        selected_folders = {
            partition: folder
            for partition, folder in manifest.folders.items()
            if partition.period >= first_period
        }
        if layout.buckets > 1:
            buckets = {
                partition.bucket
                for partition in _collect_partitions(
                    TableLayout(replace(table, filing=None), layout.buckets), symbols_df
                )
            }
            selected_folders = {
                partition: folder
                for partition, folder in selected_folders.items()
                if partition.bucket in buckets
            }
        df = self._read(
            table,
            replace(
                manifest, folders=dict.fromkeys(manifest.folders) | selected_folders
            ),
        )
        return df.filter(f"{table.filing.dated_by} >= {date_literal(since)}")

    def latest_date(self, table: Table) -> date | None:
        """Return the table's latest date. Only the last period is scanned unless the table is backed by an export."""
        manifest = self._manifest(table)
        periods = (
            None
            if manifest.export
            else sorted(distinct_periods(self.parts(table)))[-1:]
        )
        dates_df = self.read(table, periods).selectExpr(
            f"{table.filing.dated_by} AS day"
        )
        return next(
            (row.day for row in dates_df.orderBy("day", ascending=False).take(1)), None
        )

    def version(self, table: Table) -> int:
        """Return the table's version, which increments on every commit."""
        return self._manifest(table).version

    def note(self, table: Table) -> dict[str, Any] | None:
        """Return the metadata recorded when the table was last replaced. A table with a note can be recomputed."""
        return self._manifest(table).note

    def parts_written_since(self, table: Table, version: int) -> set[Part] | None:
        """Return the partitions upserted after ``version``, or None if rows may also have been deleted."""
        manifest = self._manifest(table)
        if not manifest.replaced_in <= version <= manifest.version:
            return None
        old_manifest = self._manifest_at(table, version)
        patched = {
            partition
            for partition, _ in manifest.patches.items() - old_manifest.patches.items()
        }
        return patched | {
            partition
            for partition, folder in manifest.folders.items()
            if folder != old_manifest.folders.get(partition)
        }

    def read_rewritten(self, table: Table, version: int) -> DataFrame:
        """Read the partitions written after ``version``, or the whole table if they cannot be determined."""
        return self._read(
            table, self._manifest(table), self.parts_written_since(table, version)
        )

    def rows_written_since(
        self, table: Table, version: int, until: date | None = None
    ) -> DataFrame | None:
        """Return the rows inserted or updated after ``version``, or None if they can no longer be determined.

        ``until`` is an inclusive upper bound on the row date. If all writes affected later dates, no files are scanned.
        """
        partitions = self.parts_written_since(table, version)
        if partitions is None:
            return None
        commits = (
            self._manifest_at(table, prev_version + 1)
            for prev_version in range(version, self.version(table))
        )
        if until and all(
            (commit.changed_from or "") > str(until) for commit in commits
        ):
            return self.read(table, periods=())
        old_manifest = self._manifest_at(table, version)
        required_folders = [
            *self._main_folders(table, old_manifest, partitions),
            *self._patch_folders(table, old_manifest, partitions),
        ]
        if not all(
            Location(self.spark, folder).exists() for folder in required_folders
        ):
            return None
        changed_df = self._not_stored(
            table, old_manifest, partitions, self.read_rewritten(table, version)
        )
        return (
            changed_df.filter(f"{table.filing.dated_by} <= {date_literal(until)}")
            if until
            else changed_df
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        merge_rule: MergeRule = overwrite,
        compare: bool = True,
        sized_like: DataFrame | None = None,
    ) -> set[Period]:
        """Merge ``df`` into the table by key and return its periods. Only changed partitions are rewritten.

        Extra columns are ignored, and columns missing from ``df`` keep their stored values. Pass
        ``compare=False`` to skip change detection when all rows are known to be new or changed.

        The initial load is written without staging or counting. ``sized_like`` is a cheap-to-count DataFrame
        with roughly the same keys, used to limit the rows per task in that write.
        """
        manifest = self._manifest(table)
        layout = self.layout(table)
        key_columns = list(table.key)
        df = df.selectExpr(*cast_to_schema(table, df.columns))
        if not any(manifest.folders.values()) and not (
            manifest.export and layout.is_split
        ):
            new_folders = layout.write(
                merge_rule(self._read(table, manifest), df, key_columns),
                self._home(table),
                sized_like,
            )
            if new_folders or manifest == Manifest():
                self._commit(table, manifest, export=None, folders=new_folders)
            return distinct_periods(new_folders)

        updates = _stage_partitions(layout, df)
        periods = distinct_periods(_parts(updates))
        if compare and _parts(updates) & manifest.folders.keys():
            if merge_rule is overwrite and not updates.is_small:
                changed_df = self._not_stored(
                    table, manifest, _parts(updates), updates.rows
                )
            else:
                existing_df = self._read_near(
                    table, manifest, _parts(updates), updates.rows
                )
                changed_df = Merge(
                    existing_df, updates, key_columns, merge_rule
                ).changes()
            updates = _stage_partitions(layout, changed_df)
            merge_rule = overwrite
        if not updates.count:
            self._announce(table)
            return periods

        if self._is_large(table, manifest, _parts(updates)):
            manifest_changes = self._merge_stretches(
                table, manifest, updates, merge_rule
            )
        else:
            merge = Merge(
                self._read(table, manifest, _parts(updates)),
                updates,
                key_columns,
                merge_rule,
            )
            new_folders = layout.write(
                merge.result(), self._home(table), in_one_task=merge.in_one_task
            )
            manifest_changes = {"folders": manifest.folders | new_folders}
        export = manifest.export if table.filing else None
        self._commit(
            table,
            manifest,
            export=export,
            changed_from=updates.figures["first_day"],
            **manifest_changes,
        )
        return periods

    def replace(
        self, table: Table, df: DataFrame | None, note: dict[str, Any] | None = None
    ) -> None:
        """Atomically overwrite the table with ``df`` and record a small JSON-serializable ``note``."""
        manifest = self._manifest(table)
        folders = {} if df is None else self.layout(table).write(df, self._home(table))
        self._commit(
            table,
            manifest,
            export=None,
            folders=folders,
            replaced_in=manifest.version + 1,
            note=note,
        )

    def replace_periods(
        self, table: Table, df: DataFrame, periods: Collection[Period] = ()
    ) -> None:
        """Overwrite the periods present in ``df``, and truncate any others listed in ``periods``."""
        manifest = self._manifest(table)
        new_folders = self.layout(table).write(df, self._home(table))
        truncated = dict.fromkeys(
            _partitions_for_periods(
                manifest, {*periods, *distinct_periods(new_folders)}
            )
        )
        self._commit(
            table,
            manifest,
            folders=manifest.folders | truncated | new_folders,
            replaced_in=manifest.version + 1,
        )

    def refresh_period(self, table: Table, df: DataFrame, period: Period) -> None:
        """Overwrite a single period with ``df``, skipping the write if its content is unchanged."""
        if period in distinct_periods(self._manifest(table).folders):
            existing_df = self.read(table, [period])
            new_df = df.selectExpr(*cast_to_schema(table, table.columns))
            if table.format == "text":
                new_df = new_df.selectExpr(
                    *[rf"{name} || '\n' AS {name}" for name in table.columns]
                )
            if (
                exclude_matching_rows(new_df, existing_df)
                .unionByName(exclude_matching_rows(existing_df, new_df))
                .isEmpty()
            ):
                return
        self.replace_periods(table, df, [period])

    def truncate(self, table: Table) -> None:
        """Remove all rows but keep the schema, creating the table if it does not exist."""
        self.replace(table, None)

    def reset(self) -> None:
        """Truncate every table, including reports and job state, and give all streams new checkpoints."""
        for table in [*self.tables(), _RESETS]:
            self.truncate(table)

    def publish(self, database: str, tables: Collection[Table]) -> None:
        """Register tables in an existing Spark catalog database. Every writer then keeps the entries in sync.

        Missing tables are created. Tables that are still backed by an export or have patches are rewritten first.
        """
        databases = self._databases()
        if database not in databases:
            self.replace(_PUBLISHED, None, {"databases": [*databases, database]})
        for table in tables:
            if (manifest := self._manifest(table)).export or manifest.patches:
                self.replace(table, self.read(table))
            elif not manifest.version:
                self._commit(table, manifest)
            if (
                catalog_table := self._catalog_table(database, table)
            ).shown_version() is None:
                catalog_table.declare()
            self._announce(table)

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint location, which changes on every reset."""
        return f"{self.root}/_streams/{self._resets()}/{name}"

    def parts(self, table: Table) -> dict[Part, str]:
        """Return each written partition's current base directory, for external readers. See also ``patches``."""
        return self._manifest(table).paths(self._home(table))

    def patches(self, table: Table) -> dict[Part, str]:
        """Return the patch directories, whose rows replace all rows for the same symbols in the base directory."""
        return self._manifest(table).patch_paths(self._home(table))

    def folders(self, table: Table, bucket: int = 0) -> dict[Period, str]:
        """Return each written period's current directory in ``bucket`` (0 for a single-bucket table)."""
        return {
            partition.period: folder
            for partition, folder in sorted(self.parts(table).items())
            if partition.bucket == bucket
        }

    def superseded_folders(self, table: Table) -> list[str]:
        """List directories with no current rows, which a retention policy may delete while no job is running."""
        paths = [f"{self._home(table)}/data"]
        for _ in range(
            1 + (table.filing is not None) + (self.layout(table).buckets > 1)
        ):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in Location(self.spark, parent).children()
            ]
        return sorted(
            set(paths) - {*self.parts(table).values(), *self.patches(table).values()}
        )

    @staticmethod
    def periods_of(table: Table, df: DataFrame) -> set[Period]:
        """Return the periods that the rows of ``df`` map to under the table's partitioning."""
        return distinct_periods(_collect_partitions(TableLayout(table), df))

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _log(self, table_dir: str) -> ManifestLog:
        return self._logs.get(table_dir) or self._logs.setdefault(
            table_dir, ManifestLog(self.spark, table_dir)
        )

    def _resets(self) -> int:
        return (self._log(self._home(_RESETS)).latest() or Manifest()).version

    def _databases(self) -> list[str]:
        manifest = self._log(self._home(_PUBLISHED)).latest()
        return manifest.note["databases"] if manifest else []

    def _manifest(self, table: Table) -> Manifest:
        return self._log(self._home(table)).latest() or self._starting_manifest(table)

    def _manifest_at(self, table: Table, version: int) -> Manifest:
        return (
            self._log(self._home(table)).load(version)
            if version
            else self._starting_manifest(table)
        )

    def _starting_manifest(self, table: Table) -> Manifest:
        if self.start_from is None or self._resets():
            return Manifest()
        return self._origins.get(table) or self._origins.setdefault(
            table, self._origin(table)
        )

    def _origin(self, table: Table) -> Manifest:
        export = Location(self.spark, table_path(self.start_from, table))
        source_dir = Location(self.spark, f"{self.start_from}/{table.name}").absolute()
        if source_manifest := self._log(source_dir).latest():
            folders = source_manifest.folders | source_manifest.paths(source_dir)
            patches = source_manifest.patch_paths(source_dir)
            return Manifest(
                0,
                source_manifest.export,
                folders,
                buckets=source_manifest.buckets,
                patches=patches,
            )
        return Manifest(export=export.absolute() if export.exists() else None)

    def _commit(self, table: Table, old_manifest: Manifest, **changes: Any) -> None:
        """Wait for earlier steps, then commit the next version. A patch is dropped when its base directory changes."""
        await_earlier_steps()
        manifest = replace(
            old_manifest,
            version=old_manifest.version + 1,
            table=table,
            changed_from=None,
        )
        manifest = replace(manifest, buckets=self.layout(table).buckets, **changes)
        retained_partitions = {
            partition
            for partition, _ in manifest.folders.items() & old_manifest.folders.items()
        }
        patches = {
            partition: folder
            for partition, folder in manifest.patches.items()
            if partition in retained_partitions
        }
        self._log(self._home(table)).add(replace(manifest, patches=patches))
        self._announce(table)
        self.after_write(table.name)

    def _catalog_table(self, database: str, table: Table) -> CatalogTable:
        table_dir = Location(self.spark, self._home(table)).absolute()
        return CatalogTable(self.spark, database, self.layout(table), table_dir)

    def _announce(self, table: Table) -> None:
        """Sync the table's catalog entries to its current version."""
        for database in self._databases():
            catalog_table = self._catalog_table(database, table)
            manifest = self._manifest(table)
            if (catalog_version := catalog_table.shown_version()) not in (
                None,
                manifest.version,
            ):
                old_manifest = (
                    self._manifest_at(table, catalog_version)
                    if 0 < catalog_version < manifest.version
                    else Manifest()
                )
                catalog_table.show(
                    manifest.version,
                    manifest.paths(catalog_table.home),
                    old_manifest.paths(catalog_table.home),
                )

    def _main_folders(
        self, table: Table, manifest: Manifest, partitions: Collection[Part] | None
    ) -> list[str]:
        return [
            path
            for partition, path in manifest.paths(self._home(table)).items()
            if partitions is None or partition in partitions
        ]

    def _patch_folders(
        self, table: Table, manifest: Manifest, partitions: Collection[Part] | None
    ) -> list[str]:
        paths = manifest.patch_paths(self._home(table)).items()
        return [
            path
            for partition, path in paths
            if manifest.folders[partition]
            and (partitions is None or partition in partitions)
        ]

    def _is_large(
        self, table: Table, manifest: Manifest, partitions: Collection[Part]
    ) -> bool:
        if table.stretch is None:
            return False
        paths = [manifest.export] * _needs_export(
            manifest, partitions
        ) + self._main_folders(table, manifest, partitions)
        return any(
            total_bytes > LARGE_BYTES
            for total_bytes in accumulate(map(self._size, paths))
        )

    def _merge_stretches(
        self,
        table: Table,
        manifest: Manifest,
        updates: StagedFrame,
        merge_rule: MergeRule,
    ) -> dict[str, Any]:
        """Merge and write, shuffling only the updated key ranges. Return the resulting ``folders`` and ``patches``."""
        table_dir = self._home(table)
        partitions = _parts(updates)
        key_filter = KeyFilter.of(updates.rows, table.stretch)
        merged_df = merge_rule(
            self._read(table, manifest, partitions, key_filter),
            updates.rows,
            list(table.key),
        )

        base_paths, patch_paths, patched = (
            manifest.paths(table_dir),
            manifest.patch_paths(table_dir),
            set(),
        )
        if table.takes_patches and not self._databases():
            patch_ratios = {
                partition: self._size(patch_paths[partition])
                / self._size(base_paths[partition])
                for partition in partitions & patch_paths.keys()
            }
            patched = {
                partition
                for partition in partitions & base_paths.keys()
                if patch_ratios.get(partition, 0) < _PATCH_SHARE
            }
        unchanged_df = read_files(
            self.spark, table, self._patch_folders(table, manifest, patched)
        )
        unchanged_df = key_filter.far(
            unchanged_df.unionByName(self._read(table, manifest, partitions - patched))
        )
        if _needs_export(manifest, partitions) or len(
            unchanged_df.inputFiles()
        ) > _FILES_PER_PART * len(partitions):
            new_folders = self.layout(table).write(
                merged_df.unionByName(unchanged_df), table_dir
            )
        else:
            new_folders = self.layout(table).write(
                merged_df, table_dir, copied=unchanged_df
            )
        return {
            "folders": manifest.folders
            | {
                partition: new_folders[partition]
                for partition in new_folders.keys() - patched
            },
            "patches": manifest.patches
            | {
                partition: new_folders[partition]
                for partition in new_folders.keys() & patched
            },
        }

    def _not_stored(
        self,
        table: Table,
        manifest: Manifest,
        partitions: Collection[Part],
        df: DataFrame,
    ) -> DataFrame:
        """Return the rows of ``df`` with no exact match in ``partitions``. Large ones join only differing key ranges."""
        existing_df = self._read(table, manifest, partitions)
        if not self._is_large(table, manifest, partitions):
            return exclude_matching_rows(df, existing_df)
        diff_filter = KeyFilter.of_differences(df, existing_df, table.stretch)
        return exclude_matching_rows(
            diff_filter.near(df), self._read(table, manifest, partitions, diff_filter)
        )

    def _read_near(
        self,
        table: Table,
        manifest: Manifest,
        partitions: Collection[Part],
        df: DataFrame,
    ) -> DataFrame:
        """Read a superset of the rows in ``partitions`` that share a key with ``df``."""
        key_filter = (
            KeyFilter.of(df, table.stretch)
            if self._is_large(table, manifest, partitions)
            else None
        )
        return self._read(table, manifest, partitions, key_filter)

    def _read(
        self,
        table: Table,
        manifest: Manifest,
        partitions: Collection[Part] | None = None,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Read the given partitions, optionally pre-filtered to the key ranges in ``key_filter``.

        Exports are not bucketed, so a period that is still backed by one is read for all buckets.
        """

        def scan(paths: list[str]) -> DataFrame:
            df = read_files(self.spark, table, paths)
            return key_filter.near(df) if key_filter else df

        base_paths = self._main_folders(table, manifest, partitions)
        stored_df = scan(base_paths)
        if patch_paths := self._patch_folders(table, manifest, partitions):
            current_df = patch_df = scan(patch_paths)
            if not key_filter:
                patch_filter = KeyFilter.of(patch_df, table.stretch)
                stored_df, current_df = patch_filter.near(stored_df), patch_filter.far(
                    stored_df
                ).unionByName(patch_df)
            stored_df = exclude_matching_ranges(
                stored_df, patch_df, table.stretch
            ).unionByName(current_df)
        rewritten_periods = distinct_periods(manifest.folders)
        export_periods = (
            None
            if partitions is None
            else distinct_periods(partitions) - rewritten_periods
        )
        if manifest.export is None or export_periods == set():
            return stored_df
        export_df = nullify_non_finite(scan([manifest.export]), table)
        if export_periods and table.filing:
            export_df = export_df.filter(table.filing.is_in(export_periods))
        elif rewritten_periods:
            export_df = export_df.filter(f"NOT {table.filing.is_in(rewritten_periods)}")
        return export_df.unionByName(stored_df) if base_paths else export_df


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a warehouse or an export directory, raising FileNotFoundError if it is missing."""
    source = Warehouse(spark, folder, start_from=folder)
    if not source.exists(table):
        raise FileNotFoundError(f"{folder} has no table {table.name}.")
    return source.read(table)


def _stage_partitions(layout: TableLayout, df: DataFrame) -> StagedFrame:
    """Materialize ``df`` and collect its earliest date and its partitions (bounded by periods times buckets)."""
    partitioning = layout.table.filing
    date_expr = (
        partitioning.dated_by
        if isinstance(partitioning, DatePartitioning)
        else "date(NULL)"
    )
    return stage(
        df, parts=f"collect_set({layout.part_name})", first_day=f"min({date_expr})"
    )


def _parts(staged: StagedFrame) -> set[Part]:
    return set(map(Part.parse, staged.figures["parts"]))


def _collect_partitions(layout: TableLayout, df: DataFrame) -> set[Part]:
    partition_names = collect_metrics(
        df.selectExpr(f"{layout.part_name} AS part"), names="collect_set(part)"
    )["names"]
    return set(map(Part.parse, partition_names))


def _needs_export(manifest: Manifest, partitions: Collection[Part]) -> bool:
    return bool(
        manifest.export
        and distinct_periods(partitions) - distinct_periods(manifest.folders)
    )


def _partitions_for_periods(
    manifest: Manifest, periods: Collection[Period]
) -> set[Part]:
    """Return the manifest's partitions in ``periods``, always including at least one per period."""
    return {
        partition for partition in manifest.folders if partition.period in periods
    } | set(map(Part, periods))
