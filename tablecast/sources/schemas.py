"""Declared table schemas: types, NOT NULL constraints and column defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

_DEFAULT_METADATA_KEY = "default"


def build_schema(ddl: str, defaults: Mapping[str, str] | None = None) -> StructType:
    """Build a schema from DDL such as ``id bigint not null, at timestamp``, with SQL defaults."""
    schema = StructType.fromDDL(ddl)
    for name, expression in (defaults or {}).items():
        schema[name].metadata = {_DEFAULT_METADATA_KEY: expression}
    return schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema`` by column name, following SQL insert semantics.

    Omitted columns get their default or null. Values are cast, and fractional values are rounded
    rather than truncated for integer columns. Undeclared columns raise ``ValueError``, and a null
    in a NOT NULL column fails the write. To match by position, pass ``df.toDF(*schema.names)``.
    """
    extra_columns = [name for name in df.columns if name not in schema.names]
    if extra_columns:
        raise ValueError(
            f"the table does not declare {extra_columns}; it has {schema.names}"
        )
    return df.select([_conform_column(df, field).alias(field.name) for field in schema])


def _conform_column(df: DataFrame, field: StructField) -> Column:
    if field.name in df.columns:
        value = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(source_type, FractionalType) and isinstance(
            field.dataType, IntegralType
        ):
            value = F.round(value)
    else:
        value = F.expr(field.metadata.get(_DEFAULT_METADATA_KEY, "NULL"))
    value = value.cast(field.dataType)
    if field.nullable:
        return value
    return F.coalesce(value, F.raise_error(f"column {field.name} must not be null"))
