"""Null-check predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all ``columns`` are non-null.

    Unlike ``dropna``, this predicate can be pushed down to a Parquet scan.
    """
    return reduce(and_, [F.col(name).isNotNull() for name in columns], F.lit(True))
