"""WARC 1.1 records (ISO 28500). Each record is a separate gzip member, so it can be read by offset."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from urllib.parse import quote

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, refers_to_url string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def gzip_compress(data: bytes) -> bytes:
    """Compress ``data`` into one gzip member. Higher levels take twice as long to save about 5%."""
    return gzip.compress(data, compresslevel=3, mtime=0)


def serialise_record(page: dict, date: str) -> bytes:
    """Serialise a page with the columns of :data:`RECORD_SCHEMA` as a gzipped WARC record."""
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["payload_digest"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _header("HTTP/1.1 200 OK", http_headers)
    if page["record_type"] == "response":
        block += page["payload"]
    else:
        original = page["refers_to"], page["refers_to_url"]
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _make_record_id(
            *original, page["payload_digest"], date
        )
        warc_headers["WARC-Refers-To-Target-URI"] = _encode_uri(page["refers_to_url"])
        warc_headers["WARC-Refers-To-Date"] = date
        warc_headers["Refers-To-Page-ID"] = page["refers_to"]
    warc_headers["Content-Type"] = "application/http;msgtype=response"
    warc_headers["Content-Length"] = len(block)
    return gzip_compress(_header("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR)


def parse(member: bytes) -> dict:
    """Parse a record into its columns, excluding URLs. Raise ``ValueError`` on a digest mismatch."""
    warc_headers, body = _split_header(gzip.decompress(member))
    http_headers, payload = _split_header(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {warc_headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "record_type": warc_headers["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
    }


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_HEADER_TERMINATOR)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
