"""Registry for trained models and their evaluation metrics."""

import uuid
from base64 import b64decode

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickerloom.session import create_parameter_df
from tickerloom.sources.files import Location, escape_glob_path, read_files
from tickerloom.sources.tables import Table
from tickerloom.sources.warehouse import Warehouse

MODEL_QUALITY = Table(
    "model_quality",
    "model string, metric string, value double, path string",
    ("model", "metric"),
)


def clip_feature(value: str, lower: float, upper: float, default: float) -> str:
    """Fill nulls with ``default`` and clip a feature to a range, so stock splits and bad ticks cannot dominate a fit."""
    return f"least(greatest(coalesce({value}, {default}D), {lower}D), {upper}D)"


def with_features(samples: DataFrame, feature_exprs: list[str]) -> DataFrame:
    return samples.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )


def save_model(warehouse: Warehouse, name: str, model: Model) -> str:
    """Save a new model version, keeping earlier ones, and return its path."""
    path = f"{warehouse.root}/models/{name}/{uuid.uuid4().hex}"
    model.save(path)
    return path


def record_model_metrics(
    warehouse: Warehouse,
    name: str,
    metrics: dict[str, float | None],
    path: str | None = None,
) -> None:
    """Upsert a model's latest metrics with the evaluated version's path, relative to the warehouse root."""
    path = path and path.removeprefix(f"{warehouse.root}/")
    rows = [
        (name, metric, None if value is None else float(value), path)
        for metric, value in metrics.items()
    ]
    warehouse.upsert(
        MODEL_QUALITY,
        create_parameter_df(warehouse.spark, rows, MODEL_QUALITY.ddl).coalesce(1),
    )


def get_latest_model_path(warehouse: Warehouse, name: str) -> str | None:
    """Return the latest model version's path under the current warehouse root, or None if none was trained."""
    paths = (
        warehouse.read(MODEL_QUALITY)
        .filter(col("model") == name)
        .select("path")
        .dropna()
    )
    return next((f"{warehouse.root}/{row.path}" for row in paths.take(1)), None)


class ModelFiles:
    """Expose saved model files as rows for backup. Models store only coefficients, so each is a few kilobytes."""

    table = Table("model_files", "file string, base64 string", key=("file",))

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = Location(warehouse.spark, f"{warehouse.root}/models").absolute()

    def exists(self) -> bool:
        return Location(self._spark, self._folder).exists()

    def read_all(self) -> DataFrame:
        if not self.exists():
            return read_files(self._spark, self.table, [])
        files = self._spark.read.load(
            escape_glob_path(self._folder), "binaryFile", recursiveFileLookup=True
        )
        return files.selectExpr(
            f"substr(path, {len(self._folder) + 2}) AS file",
            "base64(content) AS base64",
        )

    def append(self, df: DataFrame) -> None:
        """Create any missing files. Model versions are immutable, so existing files are skipped."""
        for relative_path, encoded_content in df.toLocalIterator():
            if not (
                target := Location(self._spark, f"{self._folder}/{relative_path}")
            ).exists():
                target.create(b64decode(encoded_content))
