"""A table's version log: small, numbered JSON files that list the Parquet directories in each version.

The version file is written after the data, so writes are atomic for readers.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql.types import StructType

from parcelhouse.storage.files import Folder


@dataclass(frozen=True)
class Segment:
    """An immutable Parquet directory with at most one entry per key.

    ``overrides`` is true if the segment may replace or delete rows in earlier segments; false guarantees it does not.
    ``has_updates`` is true if an entry may depend on other entries to determine whether its row exists. ``has_order``
    is true if the table's order column may be non-null. Both default to true when missing from a version file.
    """

    name: str
    rows: int
    key_range: list[int | None]
    columns: list[str]
    overrides: bool
    has_updates: bool = True
    has_order: bool = True


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's metadata. Jobs record their progress in ``notes``."""

    schema: StructType
    keys: list[str]
    order_by: str | None = None
    partition_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    defaults: dict[str, str | None] = field(default_factory=dict)
    segments: list[Segment] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    dropped: bool = False
    number: int = 0


class VersionLog:
    """The version files of one table, numbered consecutively from 1."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._seen: Version | None = None

    @staticmethod
    def _file(version_number: int) -> str:
        return f"_versions/{version_number:012d}.json"

    def load(self, version_number: int) -> Version:
        metadata = json.loads(self.folder.read_text(self._file(version_number)))
        metadata["schema"] = StructType.fromJson(metadata["schema"])
        metadata["segments"] = [Segment(**segment) for segment in metadata["segments"]]
        return Version(**metadata)

    def latest(self) -> Version | None:
        """Find the latest version by exponential search, since streaming writes create too many files to list."""
        cached_number = version_number = self._seen.number if self._seen else 0
        step = 1
        while step:
            if self.folder.has(self._file(version_number + step)):
                version_number += step
                step *= 2
            else:
                step //= 2
        if version_number > cached_number:
            self._seen = self.load(version_number)
        return self._seen

    def publish(self, pending_version: Version) -> Version:
        """Commit ``pending_version`` as the next version. Raise if a concurrent writer committed first."""
        version = replace(pending_version, number=pending_version.number + 1)
        metadata = {
            **vars(version),
            "schema": version.schema.jsonValue(),
            "segments": [asdict(segment) for segment in version.segments],
        }
        self.folder.publish_text(self._file(version.number), json.dumps(metadata))
        self._seen = version
        return version
