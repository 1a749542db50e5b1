"""SURT-style sort keys for URLs. Host labels are reversed so a domain's pages sort together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any string. The capture groups are host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?"
    r"([^/?#]*?)(:\d*+)?(/[^?#]*+)?(?:\?([^#]*+))?(?:#.*)?\z"
)


def host_key(url: Column) -> Column:
    """Return the host key, e.g. ``com,example,blog)`` for a URL on ``blog.example.com``.

    A leading ``www`` and the default ports 80 and 443 are stripped.
    """
    labels = F.split(F.regexp_replace(_part(url, 1), r"^www\d*\.|\.$", ""), r"\.")
    port = F.regexp_replace(_part(url, 2), "^:(80|443|)$", "")
    return F.concat(F.array_join(F.reverse(labels), ","), port, F.lit(")"))


def url_key(url: Column) -> Column:
    """Return the canonical sort key for a URL.

    For example, ``https://www.Example.com/a?c=2&b=1#top`` becomes ``com,example)/a?b=1&c=2``.
    Keys are lowercase and contain no whitespace. A null URL has the same key as an empty URL.
    """
    path = F.coalesce(F.nullif(_part(url, 3), F.lit("")), F.lit("/"))
    query = F.array_join(
        F.sort_array(F.split(F.nullif(_part(url, 4), F.lit("")), "&")), "&"
    )
    return F.concat(host_key(url), F.concat_ws("?", path, query))


def _part(url: Column, group: int) -> Column:
    normalized = F.regexp_replace(
        F.trim(F.lower(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    return F.regexp_extract(normalized, _URL_PATTERN, group)
