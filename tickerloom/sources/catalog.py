"""Register warehouse tables in Spark's catalog as external tables whose partitions point to the current data.

Sessions fetch a table's partitions from the catalog during query planning, so no refresh is needed. Spark's
built-in catalog is shared by all sessions of one application; a metastore also serves other applications.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickerloom.sources.layout import TableLayout, Part
from tickerloom.sources.tables import DatePartitioning

_HOME = "tickerloom.home"
_VERSION = "tickerloom.version"


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def validate_database_name(database: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name.")
    return database


@dataclass(frozen=True)
class CatalogTable:
    """The catalog entry in ``database`` for the table whose root directory is ``home``.

    Adds the partition column ``period`` to the table's schema, and ``bucket`` if there are multiple buckets.
    """

    spark: SparkSession
    database: str
    layout: TableLayout
    home: str

    @property
    def name(self) -> str:
        return f"{validate_database_name(self.database)}.{self.layout.table.name}"

    def shown_version(self) -> int | None:
        """Return the registered version, or None if the entry is missing or belongs to another warehouse."""
        properties = self._properties() or {}
        return int(properties[_VERSION]) if properties.get(_HOME) == self.home else None

    def declare(self) -> None:
        """Create the entry with no partitions. An existing entry is replaced only if it is a warehouse table."""
        if (properties := self._properties()) is not None:
            if _HOME not in properties:
                raise FileExistsError(f"{self.name} exists and is no warehouse table.")
            self.spark.sql(f"DROP TABLE {self.name}")
        table = self.layout.table
        n_buckets = self.layout.buckets
        partition_ddl = (
            f"period {'date' if isinstance(table.filing, DatePartitioning) else 'int'}"
            + ", bucket int" * (n_buckets > 1)
        )
        bucket_clause = (
            f"CLUSTERED BY (symbol) SORTED BY ({', '.join(table.key)}) INTO {n_buckets} BUCKETS"
            * (n_buckets > 1)
        )
        self.spark.sql(
            f"""
            CREATE TABLE {self.name} ({table.ddl}) USING {table.format} PARTITIONED BY ({partition_ddl}) {bucket_clause}
            LOCATION {sql_text(self.home)} TBLPROPERTIES ('{_HOME}' = {sql_text(self.home)}, '{_VERSION}' = '0')"""
        )

    def show(
        self,
        version: int,
        locations: dict[Part, str],
        previous_locations: dict[Part, str],
    ) -> None:
        """Sync the catalog partitions from ``previous_locations`` to the given version's ``locations``.

        The version is recorded last so that an interrupted sync is retried.
        """
        existing = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        target = {self._partition(part): part for part in locations}
        add_specs = [
            f"{_partition_spec(name)} LOCATION {sql_text(locations[target[name]])}"
            for name in target.keys() - existing
        ]
        alter_clauses = (
            [f"ADD IF NOT EXISTS {' '.join(add_specs)}"] if add_specs else []
        )
        for name, part in target.items():
            if name in existing and locations[part] != previous_locations.get(part):
                alter_clauses.append(
                    f"{_partition_spec(name)} SET LOCATION {sql_text(locations[part])}"
                )
        if stale := existing - target.keys():
            alter_clauses.append(
                f"DROP IF EXISTS {', '.join(map(_partition_spec, stale))}"
            )
        for clause in [
            *alter_clauses,
            f"SET TBLPROPERTIES ('{_VERSION}' = '{version}')",
        ]:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _partition(self, part: Part) -> str:
        period = part.period if self.layout.table.filing else 0
        return f"period={period}" + f"/bucket={part.bucket}" * (self.layout.buckets > 1)

    def _properties(self) -> dict[str, str] | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())


def _partition_spec(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {sql_text(value)}' for name, value in pairs)})"
