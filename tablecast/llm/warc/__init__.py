"""Web archives: WARC files with revisit records, and a two-level index of their captures."""

from tablecast.llm.warc.archive import Archive
from tablecast.llm.warc.keys import host_key, url_key

__all__ = ["Archive", "host_key", "url_key"]
