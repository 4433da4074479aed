"""Physical table layout: rows are partitioned by period and bucketed by symbol."""

import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.functions.numbers import finite_or_null
from tickerloom.session import create_parameter_df
from tickerloom.sources.files import Location
from tickerloom.sources.tables import Table

Period = date | int

# Sentinel period for tables that are not partitioned by period.
UNPARTITIONED_PERIOD = date.min

# A write task sorts its rows only once, so it can handle more rows than a task that computes window functions.
ROWS_PER_WRITER = 1_000_000


class Part(NamedTuple):
    """A partition: the rows stored in one directory, and the smallest unit that a write can replace."""

    period: Period
    bucket: int = 0

    def __str__(self) -> str:
        return f"{self.period}/{self.bucket}"

    @staticmethod
    def parse(text: str) -> "Part":
        period, _, bucket = text.partition("/")
        return Part(
            int(period) if period.isdigit() else date.fromisoformat(period),
            int(bucket or 0),
        )


def distinct_periods(parts: Iterable[Part]) -> set[Period]:
    return {part.period for part in parts}


def cast_to_schema(table: Table, columns: Collection[str]) -> list[str]:
    """Return casts of ``columns`` to the table's types. Nulling non-finite doubles here allows pushdown on read."""
    casts = {
        name: (f"CAST({name} AS {dtype})", dtype)
        for name, dtype in table.types.items()
        if name in columns
    }
    return [
        f"{finite_or_null(cast) if dtype == 'double' else cast} AS {name}"
        for name, (cast, dtype) in casts.items()
    ]


@dataclass(frozen=True)
class TableLayout:
    """A table and its bucket count. Bucketing is Spark-native, so a catalog table can be declared over the files."""

    table: Table
    buckets: int = 1

    @property
    def _period(self) -> str:
        error_expr = (
            f"raise_error('A row for {self.table.name} has no date to be filed under.')"
        )
        return (
            f"coalesce({self.table.filing.period}, {error_expr})"
            if self.table.filing
            else f"'{UNPARTITIONED_PERIOD}'"
        )

    @property
    def _bucket(self) -> str:
        return f"pmod(hash(symbol), {self.buckets})" if self.buckets > 1 else "0"

    @property
    def is_split(self) -> bool:
        return self.table.filing is not None or self.buckets > 1

    @property
    def part_name(self) -> str:
        """The SQL expression for a row's partition name."""
        return f"concat(string({self._period}), '/', {self._bucket})"

    def write(
        self,
        df: DataFrame,
        home: str,
        sized_like: DataFrame | None = None,
        in_one_task: bool = False,
        copied: DataFrame | None = None,
    ) -> dict[Part, str]:
        """Write ``df`` to a new directory under ``home`` and return each written partition's path relative to ``home``.

        ``sized_like`` is counted instead of ``df`` and should have a similar row count in each partition.
        Additional rows ``copied`` from a partitioned table's files are already distributed and are not shuffled.
        """
        spark = df.sparkSession
        table = self.table
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{home}/{folder}"
        df = df.coalesce(1) if in_one_task else df
        if not self.is_split:
            df.selectExpr(*cast_to_schema(table, table.columns)).write.save(
                path, table.format
            )
            return {Part(UNPARTITIONED_PERIOD): folder}

        keys = {"bucket": self._bucket} if self.buckets > 1 else {}
        keys |= {"period": self._period} if table.filing else {}
        columns = [
            *cast_to_schema(table, table.columns),
            *[f"{expr} AS {name}" for name, expr in keys.items()],
        ]
        output_df = df.selectExpr(*columns)
        if table.format == "text":
            # Text output is one small file per period, so the cost is in file creation rather than data volume.
            output_df = output_df.repartition(
                spark.sparkContext.defaultParallelism, *keys
            )
        elif not in_one_task:
            output_df = self._dealt(output_df, list(keys), sized_like)
        if copied is not None:
            output_df = output_df.union(copied.selectExpr(*columns))
        if self.buckets > 1:
            # Spark only tags files with bucket IDs when saving a table. Dropping an external table keeps its files.
            temp_table = f"tickerloom_write_{uuid.uuid4().hex}"
            writer = output_df.write.bucketBy(self.buckets, "symbol").sortBy(*table.key)
            writer.saveAsTable(
                temp_table,
                table.format,
                partitionBy=list(keys),
                path=Location(spark, path).absolute(),
            )
            spark.sql(f"DROP TABLE {temp_table}")
        else:
            output_df.sortWithinPartitions(*keys, *table.key).write.save(
                path, table.format, partitionBy=list(keys)
            )

        folders = [folder]
        for _ in keys:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in Location(spark, f"{home}/{parent}").children()
            ]
        return {
            _parse_partition_path(partition_path): partition_path
            for partition_path in folders
        }

    def _sizes(self, df: DataFrame, keys: list[str]) -> list[Row]:
        """Collect each partition's keys and row count, sorted. The period and bucket counts bound the result size."""
        keyed_df = derive_columns(
            df,
            bucket=self._bucket,
            period=self.table.filing.period if self.table.filing else "NULL",
        )
        return sorted(aggregate_by(keyed_df, keys, size="count(*)").dropna().collect())

    def _dealt(
        self, df: DataFrame, keys: list[str], sized_like: DataFrame | None
    ) -> DataFrame:
        """Repartition rows across the tasks that sort and write them.

        The rebalance hint gives a small partition one file and splits a large one across tasks, but it measures
        compressed bytes. Null columns compress to almost nothing yet take their full width in the sort. Inputs known
        to be large are therefore split by row count, into equal ranges of cumulative row offsets across partitions.
        """
        sizes = [] if sized_like is None else self._sizes(sized_like, keys)
        *offsets, n_rows = accumulate((part.size for part in sizes), initial=0)
        if n_rows <= ROWS_PER_WRITER:
            return df.hint("rebalance", *keys)

        spark = df.sparkSession
        n_tasks = max(
            spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_WRITER)
        )
        ddl = f"{df.select(*keys).schema.toDDL()}, _size bigint, _start bigint"
        ranges = create_parameter_df(
            spark,
            [(*part, offset) for part, offset in zip(sizes, offsets, strict=True)],
            ddl,
        )
        # A symbol's rows stay together within a partition. Uncounted partitions are spread across all tasks.
        position = f"coalesce(_start, 0) + pmod(xxhash64({self.table.key[0]}), coalesce(_size, {n_rows}))"
        assigned = derive_columns(
            df.join(broadcast(ranges), keys, "left"),
            _task=f"int(({position}) * {n_tasks} DIV {n_rows})",
        )
        return (
            assigned.select(*df.columns, "_task")
            .repartitionById(n_tasks, "_task")
            .drop("_task")
        )


def _parse_partition_path(folder: str) -> Part:
    values = dict(segment.split("=") for segment in folder.split("/") if "=" in segment)
    return Part.parse(
        f"{values.get('period', UNPARTITIONED_PERIOD)}/{values.get('bucket', 0)}"
    )
