"""Write pages to an indexed archive and fetch them by URL."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecast.llm.sparse_join import filter_definite_misses, filter_possible_matches
from tablecast.llm.warc import files, records
from tablecast.llm.warc.index import CaptureIndex
from tablecast.llm.warc.keys import host_key, url_key
from tablecast.operators.joins import join_lookup
from tablecast.session import get_shuffle_partitions
from tablecast.sources.files import Folder
from tablecast.sources.scratch import MaterializeFn, scratch_tables, written

_CAPTURE_SCHEMA = (
    "url string, refers_to_url string, file string, offset bigint, length bigint"
)
_MANIFEST = "archive"

# Records that start in the same byte window of a file are read by the same task.
_LOCALITY_WINDOW_BYTES = 2**17


@dataclass(frozen=True)
class Archive:
    """A folder of WARC files and their index, on a file system accessible to Spark and PyArrow.

    The archive contains only the files its index references, and is committed when its manifest is
    published. Orphan files from failed or retried tasks are never read.
    """

    spark: SparkSession
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        id_col: str = "page_id",
        url_col: str = "url",
        payload_col: str = "html",
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 2**30,
        block_lines: int = 1_000,
    ) -> Archive:
        """Write one record per row into a new archive; text payloads are stored as UTF-8.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
        smallest id becomes a response, and the others become revisits that refer to it. Files roll
        over on reaching ``file_bytes``, and each index block holds ``block_lines`` captures.

        Null payloads are stored as empty, and payloads are never truncated. Records with a null URL
        can be fetched by looking up null. A row with a null id is always a response and is never
        referenced by a revisit. Duplicate rows produce duplicate records. Other columns are
        ignored, and an empty DataFrame produces an empty archive.
        """
        spark = pages.sparkSession
        folder = Folder(spark, path)
        if folder.has_manifest(_MANIFEST):
            raise FileExistsError(f"{path} already holds an archive")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
        pages = pages.select(
            F.col(id_col).cast("bigint").alias("page_id"),
            F.make_valid_utf8(F.col(url_col).cast("string")).alias("url"),
            payload.alias("payload"),
            F.length(payload).alias("payload_bytes"),
            F.sha2(payload, 256).alias("payload_digest"),
        )

        with scratch_tables(spark) as materialize:
            write_partition = partial(
                _write_warc_files,
                folder_uri=folder.uri,
                date=date,
                file_bytes=file_bytes,
            )
            records_df = _with_record_types(pages, min_revisit_bytes, materialize)
            captures = files.map_partition_rows(
                records_df, write_partition, _CAPTURE_SCHEMA
            )
            entries = captures.select(url_key(F.col("url")), F.to_json(F.struct("*")))
            index = CaptureIndex.write(
                materialize(entries.toDF("key", "json")), folder.uri, block_lines
            )
        folder.publish_manifest(_MANIFEST, {"shards": index.shards})
        return cls(spark, index)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Archive:
        """Open an existing archive."""
        folder = Folder(spark, path)
        if not folder.has_manifest(_MANIFEST):
            raise FileNotFoundError(f"{path} holds no finished archive")
        return cls(
            spark, CaptureIndex(folder.uri, folder.read_manifest(_MANIFEST)["shards"])
        )

    def fetch(
        self, urls: DataFrame, url_col: str = "url", whole_host: bool = False
    ) -> DataFrame:
        """Return the records matching ``urls`` by URL key, or by host key if ``whole_host`` is set.

        The columns are ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits),
        ``payload_bytes`` and ``payload_digest`` of the full payload, and, for revisits,
        ``refers_to`` and ``refers_to_url``. Only the required blocks and records are read.
        """
        keys = urls.select(
            (host_key if whole_host else url_key)(F.col(url_col)).alias("low")
        )
        # No key character sorts before "!", and a host is followed by "/", which sorts before "0".
        upper_bound = F.concat("low", F.lit("0" if whole_host else "!"))
        return self._records(keys.distinct().withColumn("high", upper_bound))

    def scan(self) -> DataFrame:
        """Return all records, with the same schema as :meth:`fetch`."""
        last_key = max((shard["last_key"] for shard in self.index.shards), default="")
        full_range = self.spark.range(1).select(F.lit(""), F.lit(f"{last_key}!"))
        return self._records(full_range.toDF("low", "high"))

    def with_payloads(self, fetched: DataFrame) -> DataFrame:
        """Fill in the payload of each revisit in ``fetched`` from the response it refers to."""
        fetched = written(fetched)
        is_response = F.col("record_type") == "response"
        revisits = fetched.filter(~is_response).drop("payload")
        responses = self.fetch(revisits, "refers_to_url").filter(is_response)
        payloads = responses.select("payload_digest", "payload").dropDuplicates(
            ["payload_digest"]
        )
        resolved = join_lookup(
            revisits, payloads, ["payload_digest"], ["page_id"], slice_rows=200
        )
        return fetched.filter(is_response).unionByName(resolved)

    def _records(self, ranges: DataFrame) -> DataFrame:
        captures = self.index.search(ranges).select(
            F.from_json("json", _CAPTURE_SCHEMA).alias("c")
        )
        offset_bucket = F.floor(F.col("offset") / _LOCALITY_WINDOW_BYTES)
        partitioned = captures.select("c.*").repartition(
            get_shuffle_partitions(self.spark), "file", offset_bucket
        )
        read_partition = partial(_read_warc_records, folder_uri=self.index.folder_uri)
        sorted_captures = partitioned.sortWithinPartitions("file", "offset")
        return files.map_partition_rows(
            sorted_captures, read_partition, records.RECORD_SCHEMA
        )


def _with_record_types(
    pages: DataFrame, min_revisit_bytes: int, materialize: MaterializeFn
) -> DataFrame:
    eligible = pages.dropna(subset="page_id").filter(
        F.col("payload_bytes") >= min_revisit_bytes
    )
    canonical_pages = eligible.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min_by("url", "page_id").alias("refers_to_url"),
        F.count("*").alias("count"),
    )
    duplicate_digests = materialize(canonical_pages.filter(F.col("count") > 1))

    # Shuffle only pages whose payload may be a duplicate; the rest are written without a shuffle.
    join_key = "payload_digest"
    candidates = filter_possible_matches(pages, duplicate_digests, join_key)
    joined = join_lookup(
        candidates, duplicate_digests, [join_key], ["page_id"], counted_in="count"
    )
    joined = joined.unionByName(
        filter_definite_misses(pages, duplicate_digests, join_key),
        allowMissingColumns=True,
    )
    is_revisit = F.coalesce(F.col("page_id") > F.col("refers_to"), F.lit(False))
    return joined.drop("count").withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "payload": F.when(~is_revisit, F.col("payload")),
            "refers_to_url": F.when(is_revisit, F.col("refers_to_url")),
        }
    )


def _write_warc_files(
    pages: files.RowIterator, folder_uri: str, date: str, file_bytes: int
) -> files.RowIterator:
    for first_page in pages:
        filename = files.generate_unique_filename("pages", ".warc.gz")
        with files.create(folder_uri, filename) as file:
            for page in chain([first_page], pages):
                offset = file.tell()
                length = file.write(records.serialise_record(page, date))
                urls = {"url": page["url"], "refers_to_url": page["refers_to_url"]}
                yield {**urls, "file": filename, "offset": offset, "length": length}
                if offset + length >= file_bytes:
                    break


def _read_warc_records(
    captures: files.RowIterator, folder_uri: str
) -> files.RowIterator:
    for filename, file_captures in groupby(captures, itemgetter("file")):
        with files.open_random_access(folder_uri, filename) as file:
            for capture in file_captures:
                yield capture | records.parse(
                    file.read_at(capture["length"], capture["offset"])
                )
