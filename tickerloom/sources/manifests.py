"""Versioned manifest files that list a table's data directories."""

import json
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

from tickerloom.sources.files import Location
from tickerloom.sources.layout import Part
from tickerloom.sources.tables import Table


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: a directory per written partition (``None`` if emptied), and an export for other periods.

    ``replaced_in`` is the last version that may have removed rows. ``note`` is metadata recorded by the writing job.
    ``changed_from`` is the earliest date among the rows changed in this version, if known.
    A partition's directory in ``patches`` holds complete symbol-period ranges that override its base data.
    """

    version: int = 0
    export: str | None = None
    folders: dict[Part, str | None] = field(default_factory=dict)
    replaced_in: int = 0
    buckets: int | None = None
    note: dict[str, Any] | None = None
    table: Table | None = None
    changed_from: str | None = None
    patches: dict[Part, str] = field(default_factory=dict)

    def paths(self, home: str) -> dict[Part, str]:
        """Resolve partition paths. Table-owned ones are relative to ``home`` so a warehouse can be moved or copied."""
        return _resolve_folders(self.folders, home)

    def patch_paths(self, home: str) -> dict[Part, str]:
        return _resolve_folders(self.patches, home)


def _resolve_folders(folders: dict[Part, str | None], home: str) -> dict[Part, str]:
    non_empty = ((part, folder) for part, folder in folders.items() if folder)
    return {
        part: f"{home}/{folder}" if folder.startswith("data/") else folder
        for part, folder in non_empty
    }


class ManifestLog:
    """The manifest history of the table rooted at ``home``."""

    def __init__(self, spark: SparkSession, home: str):
        self._seen = Manifest()
        self._file = lru_cache(8)(
            lambda version: Location(spark, f"{home}/manifests/{version:08d}.json")
        )

    def latest(self) -> Manifest | None:
        """Return the latest manifest, or ``None`` if there is none.

        Versions are contiguous, so an exponential search from the cached version avoids a directory listing.
        """
        cached = self._seen
        version, step = cached.version, 1
        while step:
            if self._file(version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > cached.version:
            cached = self._seen = self.load(version)
        return cached if version else None

    def load(self, version: int) -> Manifest:
        content = json.loads(self._file(version).read_text())
        folders = {
            Part.parse(name): folder for name, folder in content["folders"].items()
        }
        patches = {
            Part.parse(name): folder
            for name, folder in content.get("patches", {}).items()
        }
        return Manifest(
            **content
            | {
                "folders": folders,
                "patches": patches,
                "table": Table.from_dict(content["table"]),
            }
        )

    def add(self, manifest: Manifest) -> None:
        """Commit a new version. Raise ``FileExistsError`` if another writer has already committed that version."""
        folders = {
            str(part): folder for part, folder in sorted(manifest.folders.items())
        }
        patches = {
            str(part): folder for part, folder in sorted(manifest.patches.items())
        }
        content = vars(manifest) | {
            "folders": folders,
            "patches": patches,
            "table": asdict(manifest.table),
        }
        self._file(manifest.version).create_text(json.dumps(content, indent=1))
        self._seen = manifest
