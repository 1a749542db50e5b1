"""Test that WARC archives round-trip pages and that index lookups read only the required blocks."""

import gzip
import hashlib
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecast.llm.warc import Archive, records, url_key
from tablecast.llm.warc.index import ShardReader
from tests.helpers import make_df

SCHEMA = "page_id long, url string, html string"

# Synthetic payload and URL that mimic the WARC record format.
TRICKY_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
TRICKY_URL = "http://é.example.org/a b\r\nWARC-Type: revisit"

PAGES = [
    *(
        (n, f"https://www.site{n % 7}.example.com/{n}", f"<p>{n}</p>" * 30)
        for n in range(100, 300)
    ),
    *((n, "http://hot.example.net/", "é" * 50) for n in range(399, 299, -1)),
    *((n, f"http://small.example.net/{n}", "x" * 99) for n in (1, 2)),
    (0, TRICKY_URL, TRICKY_PAYLOAD),
    *[(3, None, TRICKY_PAYLOAD)] * 2,
    (None, "", TRICKY_PAYLOAD),
    (4, "not a url", None),
    (5, "http://long.example.org/", "long " * 1_000_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = make_df(spark, SCHEMA, *PAGES).withColumn("payload", F.lit("clashes"))
    Archive.write(pages_df, str(path), file_bytes=4_000, block_lines=5)
    return path


@pytest.fixture(scope="module")
def archive(spark, folder):
    return Archive.open(spark, str(folder))


def test_all_pages_round_trip(archive):
    rows = archive.with_payloads(archive.scan()).collect()
    expected = Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert (
        Counter((row.page_id, row.url, row.payload.decode()) for row in rows)
        == expected
    )
    for row in rows:
        assert row.payload_bytes == len(row.payload)
        assert row.payload_digest == hashlib.sha256(row.payload).hexdigest()
        assert (row.record_type == "revisit") == (row.refers_to is not None)
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == {3: 0, **dict.fromkeys(range(301, 400), 300)}


def test_lookups_by_url_and_by_host(spark, archive):
    def fetch_page_ids(*urls, **options):
        result_df = archive.fetch(make_df(spark, "url string", *zip(urls)), **options)
        return sorted(row.page_id for row in result_df.select("page_id").collect())

    urls = [
        "HTTP://site2.example.com:80/100#top",
        "site2.example.com/10",
        "http://zzz.zz",
        "a.aa",
    ]
    assert fetch_page_ids(*urls, *["hot.example.net"] * 2) == [100, *range(300, 400)]
    assert fetch_page_ids("site3.example.com/any", whole_host=True) == list(
        range(101, 300, 7)
    )


def test_files_use_standard_warc_format(folder):
    record_count = 0
    for path in folder.glob("*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                lines = iter(file.readline, b"\r\n")
                headers = dict(line.rstrip().split(b": ", 1) for line in lines)
                assert file.read(int(headers[b"Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= set(headers)
                record_count += 1
    assert record_count == len(PAGES)


def test_sparse_index_lookup_reads_one_block(folder):
    index_path = max(
        folder.glob("*.idx"), key=lambda path: path.read_bytes().count(b"site")
    )
    sparse_index = [line.split() for line in index_path.read_bytes().splitlines()]
    shard_bytes = index_path.with_suffix(".cdxj.gz").read_bytes()
    keys = [line.split()[0] for line in gzip.decompress(shard_bytes).splitlines()]
    assert keys == sorted(keys) and [key for key, *_ in sparse_index] == keys[::5]

    reader_spy = Mock(wraps=pa.BufferReader(shard_bytes))
    assert (
        len(
            list(ShardReader(sparse_index, reader_spy).between(keys[7], keys[7] + b"!"))
        )
        == 1
    )
    assert reader_spy.read_at.call_count == 1


def test_url_key_reverses_host(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "http://blog.example.com:8080?q": "com,example,blog:8080)/?q",
        None: ")/",
    }
    urls_df = make_df(spark, "url string", *zip(expected_keys))
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_parse_rejects_corrupt_payload():
    page = {"page_id": 1, "url": "u", "record_type": "response", "payload": b"a"}
    page |= {"payload_bytes": 1, "payload_digest": "0" * 64}
    with pytest.raises(ValueError, match="damaged"):
        records.parse(records.serialise_record(page, "2024-01-01T00:00:00Z"))


def test_empty_archive_is_committed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archive.open(spark, str(tmp_path))
    assert Archive.write(make_df(spark, SCHEMA), str(tmp_path)).scan().collect() == []
    with pytest.raises(FileExistsError):
        Archive.write(make_df(spark, SCHEMA), str(tmp_path))
