"""Reading stored JSON documents by path with Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.numbers import round_half_away


_END = "end of the document"


def doc(text) -> Column:
    """Parse text as one JSON value; null when it is anything else, such as a value with text after it.

    The parser stops after the first value. So the text is read as the first of two list members, and
    the second has to be found in its place. An object that names a key twice is not valid.
    """
    text = F.col(text) if isinstance(text, str) else text
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    first = F.transform(F.array(listed), lambda both: F.when(
        F.try_variant_get(both, "$[1]", "string") == _END, F.variant_get(both, "$[0]", "variant")))
    return F.get(first, F.lit(0))


def json_kind(v: Column, path: str = "$") -> Column:
    """JSON type of the value at ``path`` (OBJECT..., ARRAY..., STRING, BIGINT, VOID for null)."""
    target = v if path == "$" else F.variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def is_array_at(v: Column, path: str) -> Column:
    return F.coalesce(json_kind(v, path).startswith("ARRAY"), F.lit(False))


def text_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def long_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "long")


def rounded_long_at(v: Column, path: str) -> Column:
    """A number (or numeric text) at ``path`` rounded half away from zero to a whole number."""
    return round_half_away(F.try_variant_get(v, path, "decimal(38,10)")).try_cast("long")


def elements(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>`` (null when absent or not an array)."""
    return F.try_variant_get(v, path, "array<variant>")
