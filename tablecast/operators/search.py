"""Case-insensitive search of a text column for many patterns in one scan."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def search_patterns(df: DataFrame, text_col: str, patterns: Sequence[str]) -> DataFrame:
    """Return one row per input row and ``pattern`` found in its text.

    ``_`` matches one character and ``%`` matches zero or more; everything else is literal. Patterns
    are passed as bound parameters and never interpolated into the SQL.
    """
    params, match_exprs = {}, []
    for index, pattern in enumerate(dict.fromkeys(patterns)):
        params[f"given{index}"] = pattern
        params[f"regex{index}"] = _like_to_regex(_casefold_pattern(pattern))
        match_exprs.append(f"if(_folded RLIKE :regex{index}, :given{index}, NULL)")
    matches_sql = (
        f"array_compact(CAST(array({', '.join(match_exprs)}) AS array<string>))"
    )
    return df.sparkSession.sql(
        f"SELECT * EXCEPT (_folded), explode({matches_sql}) AS pattern FROM {{rows}}",
        args=params,
        rows=df.withColumn("_folded", _casefold_text(F.col(text_col))),
    )


def _like_to_regex(pattern: str) -> str:
    """Convert a ``LIKE`` pattern to a regex, using atomic groups to avoid backtracking.

    ``LIKE`` would try every match of each ``%``-separated segment, which is quadratic on long text.
    """
    *leading, last = (
        ".".join(map(re.escape, segment.split("_"))) for segment in pattern.split("%")
    )
    if not leading:
        return f"(?s){last}"
    return (
        r"(?s)\A" + "".join(f"(?>.*?{segment})" for segment in leading) + f".*?{last}"
    )


# Plain lowercasing turns İ into two characters and gives Σ two forms; both would break matching.
def _casefold_text(text: Column) -> Column:
    return F.replace(
        F.lower(F.replace(text, F.lit("İ"), F.lit("i"))), F.lit("ς"), F.lit("σ")
    )


def _casefold_pattern(pattern: str) -> str:
    return pattern.replace("İ", "i").lower().replace("ς", "σ")
