"""Typed access to loosely-typed JSON documents through Spark's VARIANT type.

A document is parsed once with ``try_parse_json``; each field is then read
as a VARIANT so its JSON type (absent, null, number, text, list) stays
visible, which typed ``from_json`` would erase.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse_object(doc: Column) -> Column:
    """VARIANT of ``doc`` when it is a JSON object, else null."""
    v = F.try_parse_json(doc)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def field(v: Column, name: str) -> Column:
    """The VARIANT value of top-level key ``name`` (SQL null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT value: e.g. BIGINT, DECIMAL(4,1), STRING, ARRAY<...>, VOID."""
    return F.schema_of_variant(value)


def is_absent_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def is_number(value: Column) -> Column:
    t = json_type(value)
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_string(value: Column) -> Column:
    return json_type(value) == "STRING"


def is_array(value: Column) -> Column:
    return json_type(value).startswith("ARRAY")


def as_text(value: Column) -> Column:
    """The value as text: strings unquoted, other scalars in JSON form."""
    return F.try_variant_get(value, "$", "string")


def as_number(value: Column) -> Column:
    """A JSON number, or text that reads as a number, as DOUBLE; else null."""
    num = F.when(is_number(value), F.try_variant_get(value, "$", "double"))
    text = F.when(is_string(value), as_text(value).try_cast("double"))
    out = F.coalesce(num, text)
    return F.when(~F.isnan(out), out)


def string_or_null(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(value), as_text(value))


def genre_list(value: Column) -> Column:
    """Genres as a list of strings from a JSON list, list-like text or plain text.

    Text loses outer brackets and every quote, is split on commas, items are
    trimmed and blanks dropped. Anything else, or nothing, is an empty list.
    """
    from reelcast.functions.logparse import strip

    as_list = F.try_variant_get(value, "$", "array<string>")
    text = F.translate(F.btrim(as_text(value), F.lit("[]")), "'\"", "")
    from_text = F.filter(F.transform(F.split(text, ","), strip), lambda g: g != "")
    empty = F.array().cast("array<string>")
    return (F.when(is_array(value), F.coalesce(as_list, empty))
            .when(is_string(value), F.coalesce(from_text, empty))
            .otherwise(empty))
