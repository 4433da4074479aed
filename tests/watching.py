"""Test helpers for inspecting warehouse files and injecting commit failures."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from tickerloom.sources.files import Location
from tickerloom.sources.warehouse import Warehouse


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("part-*"))


@contextmanager
def stopped_before_commit(path_part: str):
    """Inject and expect an ``InterruptedError`` just before committing a file whose path contains ``path_part``."""
    original_create_text = Location.create_text

    def failing_create_text(location: Location, text: str) -> None:
        if path_part in location.absolute():
            raise InterruptedError
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_text", failing_create_text)
        yield
