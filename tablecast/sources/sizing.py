"""Scale shuffle partition counts with input size to keep the data per task bounded."""

from __future__ import annotations

import math
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tablecast.session import get_shuffle_partitions
from tablecast.sources.files import Folder

# Narrow rows expand to tens of times their Parquet size in a task's hash tables and sort buffers.
FILE_BYTES_PER_TASK = 4 * 2**20


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` by ``keys``, deriving the partition count from the input file size.

    Grouping by these keys, or a superset of them, then needs no further shuffle. Inputs that are
    small or not file-backed use the session's shuffle partition setting.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = _estimate_input_bytes(rows) / FILE_BYTES_PER_TASK
    if num_tasks <= min(num_cores, get_shuffle_partitions(spark)):
        return rows.repartition(*keys)
    return rows.repartition(num_cores * math.ceil(num_tasks / num_cores), *keys)


def repartition_across_cores(rows: DataFrame, file_bytes: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` evenly across all cores, unless the input is very small.

    ``file_bytes`` is the total size of the source files, which may be few and unevenly sized.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = file_bytes / FILE_BYTES_PER_TASK
    return (
        rows
        if num_tasks < 1
        else rows.repartition(num_cores * math.ceil(num_tasks / num_cores), *keys)
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Return an upper bound on the input file size of ``rows``, using one request per directory."""
    files_by_dir = defaultdict(list)
    for path in map(unquote, rows.inputFiles()):
        files_by_dir[path.rpartition("/")[0]].append(path)
    locations = (
        folder if len(paths) > 1 else paths[0] for folder, paths in files_by_dir.items()
    )
    return sum(Folder(rows.sparkSession, location).usage()[1] for location in locations)
