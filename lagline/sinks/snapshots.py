"""Versioned snapshots: each write creates a new version directory and commits it with a marker file.

A failed write or validation leaves readers on the previous version. Nothing is deleted; expiring old
versions is left to the storage retention policy.
"""

from collections.abc import Callable, Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lagline.sinks.location import Location

_VERSION_PREFIX = "version="
_PUBLISHED_MARKER = "_published.json"
_VERSION_HINT_FILE = "_current.json"


class VersionStore:
    """Manages the version directories under `root`. Concurrent writers are not supported.

    A hint file points to a published version and only later versions are probed, so lookup cost does not
    grow with the number of versions. Falls back to a directory listing if the hint is missing or unreadable.
    """

    def __init__(self, root: Location):
        self.root = root

    def folder(self, version: int) -> Location:
        return self.root / f"{_VERSION_PREFIX}{version:09d}"

    @staticmethod
    def number(version_dir: Location) -> int:
        return int(version_dir.name.removeprefix(_VERSION_PREFIX))

    def is_published(self, version: int) -> bool:
        return (self.folder(version) / _PUBLISHED_MARKER).exists()

    def _latest_numbers(self) -> list[int]:
        try:
            versions = (
                [(self.root / _VERSION_HINT_FILE).read_json()]
                if (self.root / _VERSION_HINT_FILE).exists()
                else []
            )
        except (ValueError, Py4JJavaError):
            versions = []
        while versions and self.folder(versions[-1] + 1).exists():
            versions.append(versions[-1] + 1)
        return versions or list(map(self.number, self.root.children(_VERSION_PREFIX)))

    def current(self) -> Location | None:
        """Return the directory of the latest published version, or None if there is none."""
        return next(
            map(
                self.folder, filter(self.is_published, reversed(self._latest_numbers()))
            ),
            None,
        )

    def draft(self) -> Location:
        """Return an unused directory path for the next version."""
        return self.folder(max(self._latest_numbers(), default=0) + 1)

    def publish(self, version_dir: Location, metadata: Mapping[str, Any]) -> None:
        (version_dir / _PUBLISHED_MARKER).write_json(metadata)
        (self.root / _VERSION_HINT_FILE).write_hint(self.number(version_dir))

    def note(self, **metadata: Any) -> None:
        """Publish a metadata-only version."""
        self.publish(self.draft(), metadata)

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, or an empty dict if nothing has been published."""
        current_dir = self.current()
        return (current_dir / _PUBLISHED_MARKER).read_json() if current_dir else {}


class SnapshotTable(VersionStore):
    """A Parquet table whose full contents are replaced atomically."""

    def exists(self) -> bool:
        return self.current() is not None

    def read(self) -> DataFrame:
        current_dir = self.current()
        if current_dir is None:
            raise FileNotFoundError(f"no table has been published at {self.root.uri}")
        schema = StructType.fromJson(
            (current_dir / _PUBLISHED_MARKER).read_json()["schema"]
        )
        return self.root.spark.read.schema(schema).parquet(current_dir.uri)

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        read_as: StructType | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Publish `df` as a new snapshot and return it as read from storage. `check` can raise to abort the commit.

        `read_as` overrides the schema exposed to readers, which defaults to the schema of `df`.
        """
        version_dir = self.draft()
        df.write.parquet(version_dir.uri)
        snapshot_df = self.root.spark.read.schema(read_as or df.schema).parquet(
            version_dir.uri
        )
        if check:
            check(snapshot_df)
        self.publish(
            version_dir, {"schema": snapshot_df.schema.jsonValue(), **metadata}
        )
        return snapshot_df

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self.replace(self.read().limit(0))
