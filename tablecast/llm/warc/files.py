"""The files of an archive, as tasks write and read them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowIterator = Iterator[dict]

# Rows pass between Arrow and Python this many at a time, because each may hold a whole page.
_ROW_CHUNK_SIZE = 256


def generate_unique_filename(prefix: str, suffix: str) -> str:
    """A file name of this attempt's own, so that repeated tasks never mix their bytes."""
    return f"{prefix}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:16]}{suffix}"


def create(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    return file_system.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def open_random_access(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


def map_partition_rows(
    rows: DataFrame, function: Callable[[RowIterator], RowIterator], schema: str
) -> DataFrame:
    """Pass each partition, in order and as dictionaries, through a function that does file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for row in function(_iter_rows(batches)):
            pending.append(row)
            if len(pending) == _ROW_CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending = []
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return rows.mapInArrow(run, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> RowIterator:
    for batch in batches:
        for start in range(0, len(batch), _ROW_CHUNK_SIZE):
            yield from batch.slice(start, _ROW_CHUNK_SIZE).to_pylist()
