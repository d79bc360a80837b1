"""Typed fields inside JSON text columns.

Details are kept as the stored text and parsed on demand into a VARIANT.  A
member is returned only when its JSON type fits: a string member for a string
column, an integral number for an integer column, any number for a double.
Repeated keys keep their last value (the session must allow duplicate keys,
see ``logwarden.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parsed(col: Column | str) -> Column:
    """The text as a VARIANT, NULL when it is NULL or not valid JSON."""
    text = F.col(col) if isinstance(col, str) else col
    # The parser stops after the first value. Text after it breaks one of these two wrappers.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(text))


def is_valid_json(col: Column | str) -> Column:
    """True for valid JSON text of any kind, false for invalid text, NULL for NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.isNull(), F.lit(None)).otherwise(parsed(text).isNotNull())


def is_json_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT<"), F.lit(False))


def _member(variant: Column, name: str) -> tuple[Column, Column]:
    member = F.try_variant_get(variant, f"$.{name}", "variant")
    return member, F.schema_of_variant(member)


def string_member(variant: Column, name: str) -> Column:
    member, kind = _member(variant, name)
    return F.when(kind == "STRING", F.try_variant_get(member, "$", "string"))


def integer_member(variant: Column, name: str) -> Column:
    member, kind = _member(variant, name)
    return F.when(kind.isin(*INTEGRAL_TYPES), F.try_variant_get(member, "$", "bigint"))


def number_member(variant: Column, name: str) -> Column:
    member, kind = _member(variant, name)
    numeric = kind.isin(*INTEGRAL_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(member, "$", "double"))
