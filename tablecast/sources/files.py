"""Directories and small JSON manifests on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

Manifest = dict[str, Any]


@dataclass(frozen=True)
class Folder:
    """A location on HDFS, an object store or a local disk. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def fresh(self, prefix: str = "") -> Folder:
        """Return a uniquely named child path without creating it."""
        return self / f"{prefix}{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str = "") -> Iterator[Folder]:
        """Yield a temporary subdirectory and delete it recursively on exit."""
        temp_dir = self.fresh(prefix)
        temp_dir._file_system.mkdirs(temp_dir._location)
        try:
            yield temp_dir
        finally:
            temp_dir._file_system.delete(temp_dir._location, True)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    @property
    def absolute(self) -> str:
        """Same as :attr:`uri` but without percent-encoding, which is the form Spark expects."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's non-hidden entries."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._location)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith("."))

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes under this path."""
        summary = self._file_system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def has_manifest(self, name: str) -> bool:
        """Return whether a manifest was published under ``name``."""
        return self._file_system.exists(self._manifest_location(name))

    def read_manifest(self, name: str) -> Manifest:
        """Read the manifest published under ``name``."""
        stream = self._file_system.open(self._manifest_location(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_manifest(self, name: str, manifest: Manifest) -> None:
        """Write ``manifest`` atomically; raise ``FileExistsError`` if ``name`` already exists."""
        temp_path = self.fresh(".draft-")._location
        target_path = self._manifest_location(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has published {name!r} in {self.path}"
            )

    def _manifest_location(self, name: str):
        return (self / f"{name}.json")._location

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class ManifestLog:
    """A log of manifests numbered consecutively from 1. The highest revision is current."""

    folder: Folder

    def latest(self) -> Manifest:
        """Return the current manifest, or an empty one if none was published."""
        # Use binary search, because a streaming job may have published a large number of revisions.
        low, high = 0, 1
        while self.folder.has_manifest(str(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.has_manifest(str(mid)):
                low = mid
            else:
                high = mid
        return self.folder.read_manifest(str(low)) if low else {}

    def publish(self, previous: Manifest, **updates: Any) -> Manifest:
        """Commit a new revision with ``updates``; fail if ``previous`` is no longer the latest."""
        manifest = {**previous, **updates, "revision": previous.get("revision", 0) + 1}
        self.folder.publish_manifest(str(manifest["revision"]), manifest)
        return manifest
