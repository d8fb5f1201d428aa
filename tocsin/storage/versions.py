"""Append-only, versioned storage for a small JSON value that avoids listing every version."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from tocsin.storage.files import Folder


class VersionStore:
    """Stores one JSON file per version, numbered from 0.

    Files are sharded over two directory levels, each with up to 100 entries per directory.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def latest(self) -> int:
        """Return the latest version number, or -1 if the store is empty."""
        return next(self.newest_first(), -1)

    def newest_first(self) -> Iterator[int]:
        for outer_dir in reversed(self.folder.names()):
            for inner_dir in reversed((self.folder / outer_dir).names()):
                for filename in reversed(
                    (self.folder / f"{outer_dir}/{inner_dir}").names()
                ):
                    yield int(filename.removesuffix(".json"))

    def read(self, version: int) -> Any:
        return self.folder.read_json(self.name(version))

    def add(self, version: int, content: Any) -> bool:
        """Write ``content`` as ``version``. Return False if another writer already created it."""
        try:
            self.folder.write_json(self.name(version), content)
        except FileExistsError:
            return False
        return True

    @staticmethod
    def name(version: int) -> str:
        return f"{version // 10_000:08}/{version // 100 % 100:02}/{version:012}.json"
