"""A two-level index of captures.

Captures are sorted by URL key and written as lines of key and JSON, in gzip blocks. A sparse
directory stores the first key and byte range of each block. A lookup is a binary search of the
directory, a range read of the block, and a binary search of its lines. Each sorted partition is
a shard with its own directory, so no task ever loads the directory of the whole archive.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecast.llm.batches import sliced_udf
from tablecast.llm.warc import files
from tablecast.llm.warc.records import gzip_compress
from tablecast.session import get_shuffle_partitions

_SHARD_SCHEMA = "name string, first_key string, last_key string"
_BLOCKS, _DIRECTORY = ".cdxj.gz", ".idx"


@dataclass(frozen=True)
class CaptureIndex:
    """A sharded index. ``shards`` lists each shard's name, first key and last key, in key order."""

    folder_uri: str
    shards: list[dict[str, str]]

    @classmethod
    def write(
        cls, entries: DataFrame, folder_uri: str, block_lines: int
    ) -> CaptureIndex:
        """Index ``entries`` of a ``key`` and single-line ``json``. A hot key can span shards."""
        sort_cols = ["key", "json"]
        partitioned = entries.repartitionByRange(
            get_shuffle_partitions(entries.sparkSession), *sort_cols
        )
        write_shard = partial(
            _write_shard, folder_uri=folder_uri, block_lines=block_lines
        )
        shards = files.map_partition_rows(
            partitioned.sortWithinPartitions(sort_cols), write_shard, _SHARD_SCHEMA
        )
        sorted_shards = sorted(
            shards.collect(), key=itemgetter("first_key", "last_key")
        )
        return cls(folder_uri, [shard.asDict() for shard in sorted_shards])

    def search(self, ranges: DataFrame) -> DataFrame:
        """Return the ``json`` of every entry whose key is in one of the ``[low, high)`` ranges."""
        shard_ids = sliced_udf(self._shards_of, "array<int>")("low", "high")
        probes = ranges.withColumn("shards", shard_ids).select(
            "low", "high", F.explode("shards").alias("shard")
        )
        probes = probes.repartitionById(max(len(self.shards), 1), "shard")
        probes = probes.sortWithinPartitions("shard", "low")
        return files.map_partition_rows(probes, self._read, "json string")

    def _shards_of(self, lows: pa.Array, highs: pa.Array) -> pa.Array:
        first_keys, last_keys = (
            [shard[field] for shard in self.shards]
            for field in ("first_key", "last_key")
        )
        shard_ids = [
            list(range(bisect_left(last_keys, low), bisect_left(first_keys, high)))
            for low, high in zip(lows.to_pylist(), highs.to_pylist())
        ]
        return pa.array(shard_ids, pa.list_(pa.int32()))

    def _read(self, probes: files.RowIterator) -> files.RowIterator:
        for shard_id, shard_probes in groupby(probes, itemgetter("shard")):
            name = self.shards[shard_id]["name"]
            with files.open_random_access(
                self.folder_uri, name + _DIRECTORY
            ) as directory_file:
                directory = [
                    line.split(b" ") for line in directory_file.read().splitlines()
                ]
            with files.open_random_access(
                self.folder_uri, name + _BLOCKS
            ) as blocks_file:
                reader = ShardReader(directory, blocks_file)
                for probe in shard_probes:
                    matches = reader.between(
                        probe["low"].encode(), probe["high"].encode()
                    )
                    yield from ({"json": entry} for entry in matches)


class ShardReader:
    """Searches one shard, caching the last block so ascending lookups read each block once."""

    def __init__(
        self, directory: list[list[bytes]], blocks_file: pa.NativeFile
    ) -> None:
        self._directory = directory
        self._blocks = blocks_file
        self._loaded: tuple[int, list[list[bytes]]] = (-1, [])

    def between(self, low: bytes, high: bytes) -> Iterator[bytes]:
        """Yield the entries with keys in ``[low, high)``."""
        start, stop = _find_key_range(self._directory, low, high)
        # Include the preceding block, whose last keys may fall within the range.
        for block_idx in range(max(start - 1, 0), stop):
            lines = self._lines(block_idx)
            yield from (
                entry for _, entry in lines[slice(*_find_key_range(lines, low, high))]
            )

    def _lines(self, block_idx: int) -> list[list[bytes]]:
        if self._loaded[0] != block_idx:
            _, offset, length = self._directory[block_idx]
            block = gzip.decompress(self._blocks.read_at(int(length), int(offset)))
            self._loaded = block_idx, [
                line.split(b" ", 1) for line in block.splitlines()
            ]
        return self._loaded[1]


def _find_key_range(
    lines: list[list[bytes]], low: bytes, high: bytes
) -> tuple[int, int]:
    return bisect_left(lines, [low]), bisect_left(lines, [high])


def _write_shard(
    entries: files.RowIterator, folder_uri: str, block_lines: int
) -> files.RowIterator:
    block = list(islice(entries, block_lines))
    if not block:
        return
    shard = {
        "name": files.generate_unique_filename("index", ""),
        "first_key": block[0]["key"],
    }
    with (
        files.create(folder_uri, shard["name"] + _BLOCKS) as blocks_file,
        files.create(folder_uri, shard["name"] + _DIRECTORY) as directory_file,
    ):
        while block:
            compressed = gzip_compress(
                "".join(f"{e['key']} {e['json']}\n" for e in block).encode()
            )
            directory_file.write(
                f"{block[0]['key']} {blocks_file.tell()} {len(compressed)}\n".encode()
            )
            blocks_file.write(compressed)
            shard["last_key"] = block[-1]["key"]
            block = list(islice(entries, block_lines))
    yield shard
