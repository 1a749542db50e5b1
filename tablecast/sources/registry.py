"""Registries of named datasets and models with immutable versions.

A version's data is written to a new directory and its manifest is published last, so a partially
saved version is neither listed nor readable, and its name remains available.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecast.functions.names import validate_name, version_label
from tablecast.sources.files import Folder, ManifestLog

_VERSION_SCHEMA = (
    "kind string, name string, version_name string, created_on timestamp, remark string, "
    "item_count bigint"
)
_DEFAULT_VERSION_SCHEMA = "name string, version_name string, revision bigint"

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for version timestamps."""
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class Version:
    """The data path and metadata of a stored version."""

    name: str
    version_name: str
    remark: str | None
    path: str
    details: dict[str, Any]


class Registry:
    """Versioned artifacts of one kind. An artifact's first version is its default until changed."""

    def __init__(self, folder: Folder, kind: str, clock: Clock = utc_now):
        self.folder = folder
        self.kind = kind
        self._clock = clock

    def names(self) -> list[str]:
        """Return the names of artifacts with at least one published version."""
        return [name for name in self.folder.names() if self.version_names(name)]

    def version_names(self, name: str) -> list[str]:
        """Return the sorted names of an artifact's published versions."""
        return sorted(
            file.removesuffix(".json") for file in self._manifests(name).names()
        )

    def find(self, name: str, version_name: str | None = None) -> Version:
        """Look up the given or default version; raise ``LookupError`` if it does not exist."""
        if version_name is None:
            version_name = self._defaults(name).latest().get(
                "version_name"
            ) or self._first(name)
        if not self._manifests(name).has_manifest(validate_name(version_name)):
            raise LookupError(f"{self.kind} {name!r} has no version {version_name!r}")
        manifest = self._manifests(name).read_manifest(version_name)
        data_dir = self._contents(name) / manifest["folder"]
        return Version(
            name, version_name, manifest["remark"], data_dir.path, manifest["details"]
        )

    def set_default(self, name: str, version_name: str) -> None:
        """Set the version to use when none is specified."""
        self.find(name, version_name)
        defaults_log = self._defaults(name)
        defaults_log.publish(
            defaults_log.latest(), name=name, version_name=version_name
        )

    def listing(self, name: str | None = None) -> DataFrame:
        """List the published versions of one or all artifacts, with labels and default flags.

        ``item_count`` is the number of rows, fitted series or (if recorded) training rows.
        """
        names = self.folder.names() if name is None else [validate_name(name)]
        versions_df = self._read_manifests(names, "versions", _VERSION_SCHEMA)
        overrides_df = self._read_manifests(names, "defaults", _DEFAULT_VERSION_SCHEMA)
        override = F.max_by("version_name", "revision")
        earliest = F.min_by("version_name", "created_on")
        defaults_df = (
            versions_df.unionByName(overrides_df, allowMissingColumns=True)
            .groupBy("name")
            .agg(F.coalesce(override, earliest).alias("default_name"))
        )
        return versions_df.join(defaults_df, "name").select(
            *versions_df.columns,
            version_label(F.col("created_on"), F.col("version_name")).alias(
                "version_label"
            ),
            (F.col("version_name") == F.col("default_name")).alias("is_default"),
        )

    def _add(
        self,
        name: str,
        version_name: str | None,
        remark: str | None,
        details: dict[str, Any],
        write_fn: Callable[[str], int | None],
    ) -> Version:
        """Write and publish a version. ``write_fn`` saves to a path and returns the item count."""
        existing = set(self.version_names(name))
        if version_name is None:
            version_name = next(
                f"v{n}" for n in count(len(existing) + 1) if f"v{n}" not in existing
            )
        if validate_name(version_name) in existing:
            raise FileExistsError(
                f"{self.kind} {name!r} already has a version {version_name!r}"
            )
        data_dir = self._contents(name).fresh()
        item_count = write_fn(data_dir.path)
        manifest = {
            "kind": self.kind,
            "name": name,
            "version_name": version_name,
            "created_on": self._clock()
            .astimezone(timezone.utc)
            .isoformat("T", "microseconds"),
            "remark": remark,
            "item_count": item_count,
            "folder": data_dir.name,
            "details": details,
        }
        self._manifests(name).publish_manifest(version_name, manifest)
        return Version(name, version_name, remark, data_dir.path, details)

    def _first(self, name: str) -> str:
        manifests = list(
            map(self._manifests(name).read_manifest, self.version_names(name))
        )
        if not manifests:
            raise LookupError(f"there is no {self.kind} {name!r}")
        return min(manifests, key=lambda manifest: manifest["created_on"])[
            "version_name"
        ]

    def _read_manifests(
        self, names: Sequence[str], subfolder: str, schema: str
    ) -> DataFrame:
        folders = [self.folder / name / subfolder for name in names]
        paths = [folder.path for folder in folders if folder.exists()]
        return self.folder.spark.read.schema(schema).json(paths)

    def _manifests(self, name: str) -> Folder:
        return self.folder / validate_name(name) / "versions"

    def _contents(self, name: str) -> Folder:
        return self.folder / validate_name(name) / "data"

    def _defaults(self, name: str) -> ManifestLog:
        return ManifestLog(self.folder / validate_name(name) / "defaults")


class DatasetRegistry(Registry):
    """A registry of versioned DataFrame snapshots."""

    def save(
        self,
        name: str,
        rows: DataFrame,
        version_name: str | None = None,
        remark: str | None = None,
        count_filter: Column | None = None,
        **details: Any,
    ) -> Version:
        """Save ``rows`` as a new version. ``count_filter`` limits which rows count as items."""

        def write_dataset(path: str) -> int:
            rows.write.parquet(path)
            saved_df = self.folder.spark.read.schema(rows.schema).parquet(path)
            return (
                saved_df if count_filter is None else saved_df.filter(count_filter)
            ).count()

        details["schema"] = rows.schema.jsonValue()
        return self._add(name, version_name, remark, details, write_dataset)

    def read(self, name: str, version_name: str | None = None) -> DataFrame:
        """Read a version's snapshot, which is independent of its source tables."""
        version = self.find(name, version_name)
        schema = StructType.fromJson(version.details["schema"])
        return self.folder.spark.read.schema(schema).parquet(version.path)


class ModelRegistry(Registry):
    """A registry of versioned, fitted ``pyspark.ml`` pipelines."""

    def save(
        self,
        name: str,
        model: PipelineModel,
        inputs: Sequence[str],
        version_name: str | None = None,
        remark: str | None = None,
        training_rows: int | None = None,
        **details: Any,
    ) -> Version:
        """Register ``model`` as a new version, with ``inputs`` as its required input columns."""

        def write_model(path: str) -> int | None:
            model.save(path)
            return training_rows

        return self._add(
            name, version_name, remark, {**details, "inputs": list(inputs)}, write_model
        )

    def load(self, name: str, version_name: str | None = None) -> PipelineModel:
        """Load a version's fitted pipeline."""
        path = self.find(name, version_name).path
        return PipelineModel.read().session(self.folder.spark).load(path)

    def apply(
        self, rows: DataFrame, name: str, version_name: str | None = None
    ) -> DataFrame:
        """Apply a model version to ``rows``; raise ``ValueError`` if input columns are missing."""
        version = self.find(name, version_name)
        missing_columns = [
            column for column in version.details["inputs"] if column not in rows.columns
        ]
        if missing_columns:
            raise ValueError(
                f"{self.kind} {name!r} needs the columns {missing_columns}"
            )
        return self.load(name, version.version_name).transform(rows)
