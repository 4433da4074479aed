"""File-based table readers and the file system operations used by the warehouse."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.numbers import finite_or_null
from tickerloom.sources.tables import Table


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names in the directory, excluding hidden and metadata files."""
        if not self.exists():
            return []
        # Fetch all paths as one string, since a JVM call per name is far slower than the listing itself.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.absolute())


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def table_path(export_dir: str, table: Table) -> str:
    """Return the path of a table's file or directory within an export directory."""
    return f"{str(export_dir).rstrip('/')}/{table.name}.{table.format}"


def nullify_non_finite(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, replacing NaN and infinities with null, since NaN sorts above every number."""
    return df.selectExpr(
        *[
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in table.types.items()
        ]
    )


def read_files(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read files with the table's declared schema, failing on any malformed record."""
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")
    reader = spark.read.format(table.format).schema(table.ddl)
    if table.format != "parquet":
        reader = reader.options(mode="FAILFAST", wholetext=True)
    return reader.load(list(paths))


def read_export(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read one table from an export directory."""
    return nullify_non_finite(
        read_files(spark, table, [table_path(export_dir, table)]), table
    )
