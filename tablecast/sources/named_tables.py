"""Publish results as Spark catalog tables that SQL users can query and append to by name.

A catalog table is a plain Parquet directory containing only its current rows, so it needs neither
this library nor a server. Its partitions and column defaults are registered in the catalog. An
in-memory catalog loses them when the session ends; :meth:`CatalogTable.attach` restores them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecast.functions.literals import quoted
from tablecast.sources.files import Folder, Manifest, ManifestLog

_QUALIFIED_NAME_PATTERN = r"[a-z0-9_]+\.[a-z0-9_]+"


@dataclass(frozen=True)
class CatalogTable:
    """The catalog table ``name``, given as ``schema.table``, whose files lie under ``root``."""

    root: Folder
    name: str

    def __post_init__(self) -> None:
        if not re.fullmatch(_QUALIFIED_NAME_PATTERN, self.name):
            raise ValueError(
                f"name a table schema.table, in a-z, 0-9 and _; not {self.name!r}"
            )

    @property
    def identifier(self) -> str:
        """The table name as a quoted SQL identifier."""
        return ".".join(map(quoted, self.name.split(".")))

    def is_published(self) -> bool:
        """Return whether the table has been published under this root."""
        return bool(self._revisions.latest())

    def read(self) -> DataFrame:
        """Read the current rows. Filters on the partition column use partition pruning."""
        return self.root.spark.table(self.identifier)

    def publish(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        defaults: Mapping[str, str] | None = None,
    ) -> CatalogTable:
        """Create or replace the table. ``defaults`` maps columns to SQL default expressions.

        Data is written to a new directory before the catalog is updated, so ``rows`` may be derived
        from the table itself, a failure leaves the old table intact, and no files are deleted.
        """
        defaults = dict(defaults or {})
        if unknown_columns := sorted(set(defaults) - set(rows.columns)):
            raise ValueError(
                f"there are no columns {unknown_columns} to give a default"
            )
        column_defs = [
            StructType([field]).toDDL()
            + (f" DEFAULT {defaults[field.name]}" if field.name in defaults else "")
            for field in _strip_schema_metadata(rows.schema)
        ]
        data_dir = self._folder.fresh("data-")
        previous_manifest = self._revisions.latest()
        _rebalance_for_write(rows, partition_by).write.parquet(
            data_dir.path, partitionBy=partition_by
        )
        layout = {
            "files": data_dir.name,
            "columns": column_defs,
            "partition_by": partition_by,
        }
        self._declare(layout)
        self._revisions.publish(previous_manifest, **layout)
        return self

    def attach(self) -> CatalogTable:
        """Register the last published table in the catalog, including any rows added since."""
        self._declare(self._layout)
        return self

    def append(self, rows: DataFrame) -> None:
        """Append with ``INSERT INTO ... BY NAME``. Omitted columns get their default or null."""
        self._insert("INTO", rows)

    def reload(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite only the partitions present in ``rows``; other partitions are not read.

        ``merge`` receives the union of those partitions' existing rows and ``rows`` (with defaults
        filled in for omitted columns) and returns the new contents. The reload is idempotent if
        ``merge`` deduplicates.
        """
        partition_by = self._layout["partition_by"]
        existing_df = self.read()
        if partition_by is None:
            raise ValueError(f"{self.name} has no partitions; publish it again instead")
        for field in existing_df.drop(*rows.columns).schema:
            default = F.expr(field.metadata.get("CURRENT_DEFAULT", "NULL"))
            rows = rows.withColumn(field.name, default.cast(field.dataType))

        # Collects one value per partition, which the catalog already holds on the driver.
        key = F.col(quoted(partition_by))
        data_type = existing_df.schema[partition_by].dataType
        partitions = {
            value for (value,) in rows.select(key.cast("string")).distinct().collect()
        }
        predicate = key.isin(
            [F.lit(value).cast(data_type) for value in partitions - {None}]
        )
        existing_df = existing_df.filter(
            predicate | key.isNull() if None in partitions else predicate
        )
        self._insert("OVERWRITE", merge(existing_df.unionByName(rows)))

    def location(self) -> str:
        """Return the path of the current data directory, usable by any Parquet reader."""
        return (self._folder / self._layout["files"]).path

    @property
    def _folder(self) -> Folder:
        return self.root / self.name

    @property
    def _revisions(self) -> ManifestLog:
        return ManifestLog(self._folder / "revisions")

    @property
    def _layout(self) -> Manifest:
        if layout := self._revisions.latest():
            return layout
        raise LookupError(f"no table {self.name} was published in {self.root.path}")

    def _insert(self, mode: str, rows: DataFrame) -> None:
        statement = f"INSERT {mode} {self.identifier} BY NAME SELECT * FROM {{rows}}"
        self.root.spark.sql(
            statement, rows=_rebalance_for_write(rows, self._layout["partition_by"])
        )

    def _declare(self, layout: Manifest) -> None:
        spark = self.root.spark
        partition_by = layout["partition_by"]
        if spark.catalog.tableExists(self.identifier):
            if spark.catalog.getTable(self.identifier).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"replacing {self.name} would delete what others have made"
                )
        schema = quoted(self.name.partition(".")[0])
        staging_table = f"{schema}.draft_{uuid.uuid4().hex}"
        schema_dir, data_dir = (
            (self._folder / subdir).absolute for subdir in ("schema", layout["files"])
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :home", {"home": schema_dir}
        )
        spark.sql(
            f"""CREATE TABLE {staging_table} ({", ".join(layout["columns"])})
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                {f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""} LOCATION :files""",
            {"files": data_dir},
        )
        if partition_by:
            spark.catalog.recoverPartitions(staging_table)
        spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.identifier}")


def _strip_schema_metadata(schema: StructType) -> StructType:
    """Keep only column names and types, dropping defaults inherited from a source table."""
    stripped_schema = StructType()
    for field in schema.toNullable():
        stripped_schema.add(field.name, field.dataType)
    return stripped_schema


def _rebalance_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance to avoid small files. Unlike a repartition, this splits skewed partitions."""
    return rows.hint("rebalance", F.col(quoted(partition_by))) if partition_by else rows
