"""Strict parsing of delimited text lines into typed columns, by position.

Spark's CSV reader accepts looser formats (``1e2``, ``2024-1-5``) and does not report which field is
malformed. This parser assigns every line a status, and malformed lines never fail the job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType

STATUS_OK = "ok"
STATUS_SKIPPED = "skipped"
STATUS_BAD_FIELDS = "bad_fields"

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Field:
    """A positional field definition, with the status to report when its value is invalid."""

    name: str
    data_type: DataType
    status_if_bad: str
    required: bool = False


def parse_lines(
    df: DataFrame, line_col: str, fields: Sequence[Field], separator: str = ","
) -> DataFrame:
    """Add ``status`` and one typed column per field, null unless the status is ``ok``.

    Fields are trimmed of spaces, and empty values become null. Blank and header lines are marked
    ``skipped``, and lines with the wrong field count ``bad_fields``. Otherwise, the first field
    that is required but empty, or present but unparseable, determines the status.
    """
    raw_values = [
        F.nullif(F.trim(F.get("_parts", index)), F.lit(""))
        for index in range(len(fields))
    ]
    parsed = df.withColumn(
        "_parts", F.split(line_col, re.escape(separator), len(fields) + 1)
    )
    parsed = parsed.withColumns(
        {
            field.name: _parse_value(raw_value, field.data_type)
            for field, raw_value in zip(fields, raw_values)
        }
    )

    is_blank = F.coalesce(F.trim(line_col), F.lit("")) == ""
    status = F.when(is_blank | (raw_values[0] == fields[0].name), STATUS_SKIPPED)
    status = status.when(F.size("_parts") != len(fields), STATUS_BAD_FIELDS)
    for field, raw_value in zip(fields, raw_values):
        expects_value = raw_value.isNotNull() | F.lit(field.required)
        status = status.when(
            expects_value & F.col(field.name).isNull(), field.status_if_bad
        )

    is_valid = F.col("status") == STATUS_OK
    return (
        parsed.withColumn("status", status.otherwise(STATUS_OK))
        .withColumns(
            {field.name: F.when(is_valid, F.col(field.name)) for field in fields}
        )
        .drop("_parts")
    )


def _parse_value(raw_value: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, or null if malformed or out of range; round half away from zero."""
    if isinstance(data_type, StringType):
        return raw_value
    if isinstance(data_type, DateType):
        return F.when(raw_value.rlike(_DATE_PATTERN), raw_value.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        return F.when(
            raw_value.rlike(_NUMBER_PATTERN),
            raw_value.try_cast("decimal(20,0)").try_cast(data_type),
        )
    if isinstance(data_type, NumericType):
        return F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value.try_cast(data_type))
    raise TypeError(f"cannot parse fields of type {data_type.simpleString()}")
