"""Name validation and version labels for stored objects."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecast.functions.times import format_timestamp_ntz, to_utc_ntz

# Names of tables, datasets, models and versions: up to 128 characters, starting alphanumeric.
_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,127}"


def validate_name(name: str) -> str:
    """Return ``name`` if valid, or raise ``ValueError``. Valid names rule out path traversal."""
    if not re.fullmatch(_NAME_PATTERN, name):
        raise ValueError(
            f"invalid name {name!r}: use 1 to 128 letters, digits, '_', '-' or '.', "
            "starting with a letter or digit"
        )
    return name


def is_valid_name(name: Column) -> Column:
    """Return whether :func:`validate_name` would accept ``name``."""
    return name.rlike(rf"\A{_NAME_PATTERN}\z")


def version_label(created_on: Column, version_name: Column) -> Column:
    """Format a version label as ``<UTC creation time> - <version name>``."""
    return F.concat(
        format_timestamp_ntz(to_utc_ntz(created_on)), F.lit(" - "), version_name
    )
