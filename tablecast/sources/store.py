"""The storage root for the tables, datasets and models that jobs produce."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecast.functions.literals import quoted
from tablecast.functions.names import validate_name
from tablecast.session import get_shared_dir
from tablecast.sources.files import Folder
from tablecast.sources.named_tables import CatalogTable
from tablecast.sources.registry import Clock, DatasetRegistry, ModelRegistry, utc_now
from tablecast.sources.tables import Table


class Store:
    """Tables and registries under ``root``, which defaults to a new path in the shared directory.

    All state is stored under the root, so any session with access to it sees the same objects.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, clock: Clock = utc_now
    ):
        self.spark = spark
        if root is None:
            self.folder = Folder(spark, get_shared_dir(spark)).fresh("store-")
        else:
            self.folder = Folder(spark, str(root))
        self.datasets = DatasetRegistry(self.folder / "datasets", "dataset", clock)
        self.forecasts = DatasetRegistry(self.folder / "forecasts", "forecast", clock)
        self.models = ModelRegistry(self.folder / "models", "model", clock)
        self.vocabularies = DatasetRegistry(
            self.folder / "vocabularies", "vocabulary", clock
        )

    def table(self, name: str, declared_schema: StructType | None = None) -> Table:
        """Return a handle to the table ``name``, which need not exist yet."""
        return Table(self.folder / "tables" / validate_name(name), declared_schema)

    def named_table(self, name: str, schema: str | None = None) -> CatalogTable:
        """Return a handle to a catalog table. ``schema`` defaults to the sanitized store name."""
        schema = schema or re.sub(r"\W", "_", self.folder.name, flags=re.ASCII)
        qualified_name = name if "." in name else f"{schema}.{name}"
        return CatalogTable(self.folder / "published", qualified_name.lower())

    def attach_named_tables(self) -> None:
        """Register any published tables that are missing from this session's catalog."""
        for table in map(self.named_table, (self.folder / "published").names()):
            if table.is_published() and not self.spark.catalog.tableExists(
                table.identifier
            ):
                table.attach()

    def versions(self, kind: str | None = None, name: str | None = None) -> DataFrame:
        """List stored artifact versions, optionally filtered by ``kind`` and ``name``."""
        all_registries = self.datasets, self.forecasts, self.models, self.vocabularies
        registries_by_kind = {registry.kind: registry for registry in all_registries}
        if kind is not None and kind not in registries_by_kind:
            raise ValueError(
                f"kind must be one of {list(registries_by_kind)}, not {kind!r}"
            )
        selected = (
            registries_by_kind.values() if kind is None else [registries_by_kind[kind]]
        )
        return reduce(
            DataFrame.union, [registry.listing(name) for registry in selected]
        )

    def record_versions(self, kind: str) -> None:
        """Snapshot the current :meth:`versions` of one kind to the table ``<kind>_versions``."""
        self.table(f"{kind}_versions").replace(self.versions(kind))

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(quoted(name))

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        return [
            name
            for name in (self.folder / "tables").names()
            if self.table(name).exists()
        ]
