"""Parquet tables with atomic overwrites, appends and updates.

Spark cannot overwrite Parquet that it is reading, and a failed overwrite loses the old data. Each
write therefore goes to a new directory under ``data/``, and a small manifest listing the active
directories is committed last. A failed write leaves the table unchanged, and readers keep the
snapshot they started with. This module never deletes table data; see :meth:`Table.unused_folders`.

Write cost is proportional to the data changed. An update rewrites only the files with affected
rows and marks the originals as retired. Small directories are compacted without the large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from threading import Event, Lock
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablecast.operators.changes import (
    get_latest_per_key,
    outdated,
    update_by_key,
    update_where,
)
from tablecast.session import run_concurrently
from tablecast.sources.files import Folder, Manifest, ManifestLog
from tablecast.sources.schemas import conform_to_schema
from tablecast.sources.scratch import scratch_tables
from tablecast.sources.sizing import repartition_across_cores

Transform = Callable[[DataFrame], DataFrame]

# Compaction runs when a table has more than this many delta directories on top of its base.
MAX_PENDING_DELTAS = 15

_FILE_NAME_COLUMN = "_metadata.file_name"
_FILE_SIZE_COLUMN = "_metadata.file_size"


class Table:
    """A manifest-backed Parquet table. Writes must conform to ``declared_schema``, if given."""

    def __init__(self, folder: Folder, declared_schema: StructType | None = None):
        self.folder = folder
        self.declared = declared_schema
        self._data = folder / "data"
        self._revisions = ManifestLog(folder / "revisions")

    @property
    def name(self) -> str:
        """The table's name in its store."""
        return self.folder.name

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return bool(self._revisions.latest())

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, if any."""
        return self._revisions.latest().get("batch_id")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._revisions.latest())

    def create(self, schema: StructType | None = None) -> Table:
        """Create an empty table if none exists, using the declared schema or else ``schema``."""
        if not self.exists():
            schema = self.declared or schema
            if schema is None:
                raise ValueError(f"table {self.name} has no declared schema")
            self._revisions.publish({}, schema=schema.jsonValue(), folders=[])
        return self

    def start_from(self, rows: DataFrame) -> Table:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self._replace({}, rows, self.declared)
        return self

    def add_absent(self, rows: DataFrame, key: str) -> Table:
        """Insert the ``rows`` that are missing from the table, creating it if necessary.

        Rows sharing a ``key`` are treated as duplicates and inserted up to their count in ``rows``.
        """
        if not self.exists():
            return self.start_from(rows)
        with scratch_tables(self.folder.spark) as materialize:
            missing_keys_df = materialize(
                rows.select(key).exceptAll(self.read().select(key))
            )
            if not missing_keys_df.isEmpty():
                new_df = rows.join(missing_keys_df, key, "semi").dropDuplicates([key])
                upsert_keys = self._revisions.latest().get("keys")
                self._add(
                    new_df.join(missing_keys_df, key),
                    None,
                    upsert_keys,
                    MAX_PENDING_DELTAS,
                )
        return self

    def add_column(self, field: StructField) -> None:
        """Add a column to the schema if it is missing. Existing rows read it as null."""
        manifest = self._revisions.latest()
        schema = StructType.fromJson(manifest["schema"])
        if field.name not in schema.names:
            self._revisions.publish(manifest, schema=schema.add(field).jsonValue())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        return self._replace(self._revisions.latest(), rows, self.declared)

    def rewrite(
        self,
        transform: Transform,
        affected: Transform | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Rewrite the table with ``transform``; fail rather than overwrite a concurrent write.

        ``affected`` selects the rows that a row-wise ``transform`` would modify. Files without
        affected rows are then neither transformed nor rewritten. For an expensive ``transform``,
        ``spread_by`` names the columns used to repartition the affected files across all cores.
        """
        manifest = self._revisions.latest()
        current_df = self._rows(manifest)
        schema = StructType.fromJson(manifest["schema"])
        if affected is None or manifest.get("keys"):
            return self._replace(manifest, transform(current_df), schema)

        affected_df = affected(
            current_df.withColumn(
                "_file", F.struct(_FILE_NAME_COLUMN, _FILE_SIZE_COLUMN)
            )
        )
        file_sizes = dict(affected_df.select("_file.*").distinct().collect())
        files = list(file_sizes)
        rows = current_df.filter(F.col(_FILE_NAME_COLUMN).isin(files))
        if spread_by:
            rows = repartition_across_cores(rows, sum(file_sizes.values()), *spread_by)
        updated_df = conform_to_schema(transform(rows), schema)
        if not files:
            return current_df
        return self._rows(
            self._publish(manifest, manifest["folders"], self._write(updated_df), files)
        )

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
        """Run ``UPDATE ... SET assignments WHERE condition``, writing nothing if no rows match."""
        return self.rewrite(
            lambda rows: update_where(rows, condition, assignments),
            affected=lambda rows: rows.filter(condition),
        )

    def update_from(self, updates_df: DataFrame, key: str, row_id: str) -> DataFrame:
        """Update rows from ``updates_df``, matching on ``key``; see :func:`update_by_key`."""
        return self.rewrite(
            lambda rows: update_by_key(rows, updates_df, key, row_id),
            affected=lambda rows: outdated(rows, updates_df, key, row_id),
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        max_pending: int = MAX_PENDING_DELTAS,
    ) -> None:
        """Append ``rows`` by column name, recording ``batch_id`` if given."""
        self._add(rows, batch_id, None, max_pending)

    def append_parts(
        self,
        build_part: Callable[[int], DataFrame],
        num_parts: int,
        batch_id: int,
        at_once: int = 1,
    ) -> None:
        """Append ``num_parts`` parts to an existing table, writing up to ``at_once`` concurrently.

        Each part is committed as soon as it is written, and no new part starts after a failure.
        Compaction is deferred to the end so that no row is rewritten more than once.
        """
        schema = self._schema_for(self._revisions.latest(), None)
        commit_lock, failed = Lock(), Event()

        def append_part(index: int) -> None:
            if failed.is_set():
                return
            try:
                folder = self._write(conform_to_schema(build_part(index), schema))
                with commit_lock:
                    latest = self._revisions.latest()
                    self._publish(latest, latest["folders"], folder, batch_id=batch_id)
            except BaseException:
                failed.set()
                raise

        run_concurrently(self.folder.spark, append_part, range(num_parts), at_once)
        manifest = self._revisions.latest()
        if len(manifest["folders"]) - 1 > MAX_PENDING_DELTAS:
            self._merge_newest(manifest)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        max_pending: int = MAX_PENDING_DELTAS,
    ) -> None:
        """Upsert ``rows`` by ``keys``, which must be unique in both ``rows`` and the table.

        Uses merge-on-read: only ``rows`` are written, and reads return the latest row per key.
        """
        self._add(rows, batch_id, list(keys), max_pending)

    def compact(self) -> None:
        """Compact the table into one directory, excluding retired files and superseded rows."""
        self.rewrite(lambda rows: rows)

    def folders(self) -> list[str]:
        """Return the paths of the Parquet directories in the current snapshot."""
        return [
            (self._data / name).path
            for name in self._revisions.latest().get("folders", [])
        ]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by rewrites or failed runs. Delete them only while no job runs."""
        paths = {(self._data / name).path for name in self._data.names()}
        return sorted(paths.difference(self.folders()))

    def _rows(self, manifest: Manifest) -> DataFrame:
        if not manifest:
            raise LookupError(f"there is no table at {self.folder.path}")
        reader = self.folder.spark.read.schema(StructType.fromJson(manifest["schema"]))
        retired_files = manifest.get("retired")

        def scan(*folders: str) -> DataFrame:
            df = reader.parquet(*[(self._data / name).path for name in folders])
            return (
                df.filter(~F.col(_FILE_NAME_COLUMN).isin(retired_files))
                if retired_files
                else df
            )

        if manifest.get("keys") and len(manifest["folders"]) > 1:
            return _merge_parts_by_key(
                [scan(name) for name in manifest["folders"]], manifest["keys"]
            )
        return scan(*manifest["folders"])

    def _replace(
        self, manifest: Manifest, rows: DataFrame, schema: StructType | None
    ) -> DataFrame:
        folder = self._write(conform_to_schema(rows, schema) if schema else rows)
        schema = schema or rows.schema.toNullable()
        return self._rows(
            self._publish(manifest, [], folder, schema=schema.jsonValue(), keys=None)
        )

    def _add(
        self,
        rows: DataFrame,
        batch_id: int | None,
        keys: list[str] | None,
        max_pending: int,
    ) -> None:
        manifest = self.create(rows.schema.toNullable())._revisions.latest()
        folder = self._write(conform_to_schema(rows, self._schema_for(manifest, keys)))
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        manifest = self._publish(
            manifest, manifest["folders"], folder, keys=keys, **batch_metadata
        )
        if len(manifest["folders"]) - 1 > max_pending:
            self._merge_newest(manifest)

    def _schema_for(self, manifest: Manifest, keys: list[str] | None) -> StructType:
        """Check ``keys`` (``None`` for appends) against any upsert keys and return the schema."""
        if manifest.get("keys") not in (None, keys):
            raise ValueError(f"table {self.name} takes upserts by {manifest['keys']}")
        return StructType.fromJson(manifest["schema"])

    def _merge_newest(self, manifest: Manifest) -> None:
        """Compact starting at the first directory that is no larger than all later ones combined.

        A directory thus at least doubles in size on each rewrite, which limits write amplification.
        """
        folders = manifest["folders"]
        sizes = [(self._data / name).usage()[1] for name in folders]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(candidates, len(folders) - 2)
        compacted_folder = self._write(
            self._rows({**manifest, "folders": folders[start:]})
        )
        self._publish(manifest, folders[:start], compacted_folder)

    def _publish(
        self,
        manifest: Manifest,
        kept: Sequence[str],
        new_folder: str,
        files_to_retire: Sequence[str] = (),
        **updates: Any,
    ) -> Manifest:
        """Commit the ``kept`` directories plus ``new_folder``, dropping fully retired ones."""
        all_retired = {*manifest.get("retired", ()), *files_to_retire}
        active_folders, retired_files = [], []
        for folder in kept:
            names = (self._data / folder).names() if all_retired else []
            files = {name for name in names if name.endswith(".parquet")}
            if not files or not files <= all_retired:
                active_folders.append(folder)
                retired_files.extend(sorted(files & all_retired))
        updates |= {"folders": [*active_folders, new_folder], "retired": retired_files}
        return self._revisions.publish(manifest, **updates)

    def _write(self, rows: DataFrame) -> str:
        output_dir = self._data.fresh()
        rows.write.parquet(output_dir.path)
        return output_dir.name


def _merge_parts_by_key(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key across ``parts``. The large base part is only anti-joined."""
    base_df, *deltas = parts
    indexed_deltas = [
        delta.withColumn("_part", F.lit(index)) for index, delta in enumerate(deltas)
    ]
    latest_df = get_latest_per_key(
        reduce(DataFrame.union, indexed_deltas), keys, ["_part"]
    ).drop("_part")
    changed_keys_df = latest_df.select(F.struct(*keys).alias("_changed"))
    unchanged_df = base_df.join(
        changed_keys_df, F.struct(*keys) == F.col("_changed"), "anti"
    )
    return unchanged_df.unionByName(latest_df)
