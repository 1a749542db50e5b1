"""Helpers for building SQL literals, quoted identifiers and let bindings."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON escapes for the two characters with special meaning inside a raw SQL string.
_SQL_ESCAPES = {ord(character): f"\\u{ord(character):04x}" for character in "'$"}


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to one ``data_type`` literal, parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def typed_literal_sql(value: Any, data_type: str) -> str:
    """Return the SQL equivalent of :func:`typed_literal`.

    The value is escaped so it cannot close the literal or trigger ``${variable}`` substitution.
    """
    escaped_json = json.dumps(value).translate(_SQL_ESCAPES)
    return f"from_json(r'{escaped_json}', '{data_type}')"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let_sql(result: str, **bindings: str) -> str:
    """Build a SQL let expression that evaluates each binding once, in order.

    This is needed because Spark does not eliminate common subexpressions inside lambdas.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
