"""Reading JSON request bodies and envelopes with fixed field types.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (invalid JSON
gives null) and fields are then extracted with fixed types, so a truncated
body, a body that is not an object, an absent field and a field of the wrong
JSON type can all be told apart without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def json_type(v: Column, field: str) -> Column:
    """JSON type name of a field (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` for null)."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def text(v: Column, field: str) -> Column:
    """A field as text; numbers and booleans give their JSON text, objects their JSON."""
    return F.when(json_type(v, field).rlike("^(OBJECT|ARRAY)"),
                  F.to_json(F.variant_get(v, f"$.{field}", "variant"))
                  ).otherwise(F.try_variant_get(v, f"$.{field}", "string"))


def is_text(v: Column, field: str) -> Column:
    """True when the field is present and a JSON string."""
    return F.coalesce(json_type(v, field) == "STRING", F.lit(False))


def has(v: Column, field: str) -> Column:
    """True when the field is present and not JSON null."""
    return F.coalesce(~json_type(v, field).isin("VOID"), F.lit(False)) & \
        F.variant_get(v, f"$.{field}", "variant").isNotNull()


def long_value(v: Column, field: str) -> Column:
    """A field as a 64-bit integer; null when absent or not a whole number."""
    return F.try_variant_get(v, f"$.{field}", "bigint")
