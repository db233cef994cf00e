"""Versioned storage for a single table. Files are never overwritten.

A writer saves data to new subdirectories (parts), then commits a numbered manifest of their files
under `_receipts`. The highest-numbered manifest defines the table, so commits are atomic.
"""

import uuid
from collections import deque
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrameWriter, SparkSession

from holdfast.sources import files
from holdfast.sources.buckets import BucketWriter

# A writer expires its own versions once this many newer ones exist, giving readers time to finish.
RETAINED_VERSIONS = 4


class CorruptTableError(OSError):
    """Raised when a table's manifest is unreadable or does not match its data files."""


class VersionStore:
    """Manages table versions for a single writer. Data from earlier runs is never deleted."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.folder = table_dir
        self._receipts = f"{table_dir}/_receipts"
        self._own_parts: set[str] = set()
        self._own_versions: deque[tuple[str, set[str]]] = deque()

    def number(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        names = files.list_names(self.spark, self._receipts)
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def current(self) -> dict:
        """Return the current version's manifest."""
        if not (version := self.number()):
            raise FileNotFoundError(f"{self.folder} holds no finished table")
        if not (manifest := files.read_json(self.spark, self._receipt_path(version))):
            raise CorruptTableError(f"{self._receipt_path(version)} cannot be read")
        return manifest

    def claim(self) -> None:
        """Initialise the table directory if needed. Raise if it is non-empty and not a table."""
        if not files.exists(self.spark, self._receipts):
            if files.list_names(self.spark, self.folder):
                raise FileExistsError(
                    f"{self.folder} is not a stored table and is left alone"
                )
            files.make_folder(self.spark, self._receipts)

    def write_part(self, writer: DataFrameWriter | BucketWriter) -> dict:
        """Write a new part and return its `name` and its `files` with their sizes."""
        self.claim()
        name = f"v{self.number() + 1:06}-{uuid.uuid4().hex[:8]}"
        writer.save(f"{self.folder}/{name}")
        self._own_parts.add(name)
        return {
            "name": name,
            "files": files.list_data_files(self.spark, f"{self.folder}/{name}"),
        }

    def locate(self, part: Mapping) -> str:
        """Return a part's path after validating its data files against the manifest."""
        path = f"{self.folder}/{part['name']}"
        if files.list_data_files(self.spark, path) != part["files"]:
            raise CorruptTableError(f"data files of {path} were added, changed or lost")
        return path

    def commit(self, manifest: dict, part_names: Collection[str] = ()) -> None:
        """Commit the manifest as the current version. `part_names` lists the parts it references."""
        self.claim()
        path = self._receipt_path(self.number() + 1)
        files.write_json(self.spark, path, manifest)
        self._own_versions.append((path, set(part_names)))
        if len(self._own_versions) > RETAINED_VERSIONS:
            expired_manifest_path, expired_parts = self._own_versions.popleft()
            files.remove(self.spark, expired_manifest_path)
            _, referenced_parts = self._own_versions[0]
            for name in (expired_parts & self._own_parts) - referenced_parts:
                self._own_parts.remove(name)
                files.remove(self.spark, f"{self.folder}/{name}")

    def _receipt_path(self, version: int) -> str:
        return f"{self._receipts}/{version:06}.json"
