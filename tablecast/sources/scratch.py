"""Intermediate tables materialized in the shared directory, so they survive executor loss.

Unlike a checkpoint, a Parquet table supports column pruning and gives the planner its actual size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablecast.session import default_settings, get_shared_dir
from tablecast.sources.files import Folder

MaterializeFn = Callable[..., DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def written(
    rows: DataFrame, parent: Folder | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet under ``parent`` or the shared directory and read it back."""
    spark = rows.sparkSession
    output_dir = (parent or Folder(spark, get_shared_dir(spark))).fresh("table-")
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(output_dir.path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(output_dir.path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a variant of :func:`written` whose tables are deleted on exit."""
    with Folder(spark, get_shared_dir(spark)).temporary("scratch-") as scratch_dir:
        yield partial(written, parent=scratch_dir)
