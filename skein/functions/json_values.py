"""Strict reading of JSON texts: one whole value, and fields only as the type they are written in.

Spark's own JSON parser turns any value into text where a schema asks for a string, and
it stops after the first value of a text. These functions do neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# What a JSON value may be written as to count as each SQL type.
WRITTEN_AS = {"string": "^STRING$", "bigint": "^BIGINT$", "double": r"^(BIGINT|FLOAT|DOUBLE|DECIMAL\(.*)$"}


def json_value(text: str | Column) -> Column:
    """``text`` as a VARIANT; null unless it is exactly one valid JSON value."""
    # Text after the value would end the list early or lengthen it.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == "end") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def is_object(value: str | Column) -> Column:
    """Whether a VARIANT holds a JSON object; false for null."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def json_field(value: str | Column, path: str, kind: str) -> Column:
    """The ``kind`` (string, bigint or double) at ``path`` of a VARIANT; null if absent or of another type."""
    written = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(written.rlike(WRITTEN_AS[kind]), F.try_variant_get(value, path, kind))


def texts_are_strings(value: Column, kind: DataType) -> Column:
    """Whether every non-null part of a VARIANT that ``kind`` reads as a string is a JSON string."""
    written = F.schema_of_variant(value)
    if isinstance(kind, StringType):
        right = written == "STRING"
    elif isinstance(kind, ArrayType):
        right = F.forall(F.try_variant_get(value, "$", "array<variant>"), lambda x: texts_are_strings(x, kind.elementType))
    elif isinstance(kind, StructType):
        right = F.lit(True)
        for field in kind.fields:
            right &= texts_are_strings(F.try_variant_get(value, f"$['{field.name}']", "variant"), field.dataType)
    else:
        right = F.lit(True)
    return value.isNull() | (written == "VOID") | F.coalesce(right, F.lit(False))
