"""Strict JSON reading on the JVM side, through Spark's variant type.

``try_parse_json`` gives a variant (or null for malformed text) and
``schema_of_variant`` names the JSON type of one field, which lets a decoder
tell an integer from a decimal or a string from a number without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse(text: Column) -> Column:
    """Variant of the text, or null when it is not one JSON value."""
    return F.try_parse_json(text)


def object_variant(text: Column) -> Column:
    """The parsed variant when the text is exactly one JSON object, else null.

    The text is parsed as the first element of an array that a marker ends.
    Anything after the object then breaks the array or moves the marker.
    """
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))
    first = F.variant_get(v, "$[0]", "variant")
    alone = (F.try_variant_get(v, "$[1]", "string") == "~end~") & F.variant_get(v, "$[2]", "variant").isNull()
    # The first character tells an object; naming its type would visit every value in it.
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & alone, first)


def field(v: Column, name: str) -> Column:
    """The variant at ``$.name`` (null when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when
    the value is absent."""
    return F.schema_of_variant(v)


def is_absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("BIGINT"), F.lit(False))


def is_int32(v: Column) -> Column:
    as_long = F.try_variant_get(v, "$", "bigint")
    return is_integer(v) & as_long.between(INT_MIN, INT_MAX)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_array(v: Column) -> Column:
    """array<variant> of a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")
