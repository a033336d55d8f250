"""Field extraction from a posting payload held as a VARIANT column.

A payload is one JSON object from a board's ``jobs`` list.  Every field is
optional and may carry any JSON type, so each read checks the value's type
first: a JSON null inside a variant is not SQL NULL, and casting an object to
string would return its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardwalk.functions import text

_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def sub(v: Column, path: str) -> Column:
    """The variant at ``path`` (SQL NULL when absent)."""
    return F.try_variant_get(v, path, "variant")


def vtype(v: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID (JSON null)."""
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_json_null_or_missing(v: Column) -> Column:
    return v.isNull() | F.coalesce(vtype(v) == "VOID", F.lit(True))


def string_or_empty(v: Column) -> Column:
    """The value when it is a JSON string, else ''."""
    return F.when(vtype(v) == "STRING", as_string(v)).otherwise(F.lit(""))


def truthy_non_string(v: Column) -> Column:
    """True for a value that is not a string and is truthy in Python's sense.

    Falsy values are null, false, 0, '', [] and {}; a missing field is falsy.
    """
    t = vtype(v)
    numeric = t.isin(*_NUMERIC) | t.startswith("DECIMAL")
    return F.coalesce(
        F.when(v.isNull() | (t == "VOID") | (t == "STRING"), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(numeric, F.try_variant_get(v, "$", "double") != 0)
        .when(t.startswith("ARRAY"), F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def is_malformed(e: Column) -> Column:
    """A posting that stops its response: not an object, or a truthy non-string
    title, content, or name of an object location."""
    loc = sub(e, "$.location")
    bad_name = is_object(loc) & truthy_non_string(sub(e, "$.location.name"))
    return ~is_object(e) | truthy_non_string(sub(e, "$.title")) | truthy_non_string(sub(e, "$.content")) | bad_name


def greenhouse_id(e: Column) -> Column:
    """Posting id as text: digits for a number, the string as is, 'None' when absent."""
    idv = sub(e, "$.id")
    t = vtype(idv)
    return (
        F.when(is_json_null_or_missing(idv), F.lit("None"))
        .when(t == "BOOLEAN", F.initcap(as_string(idv)))
        .otherwise(as_string(idv))
    )


def title(e: Column) -> Column:
    return text.strip(string_or_empty(sub(e, "$.title")))


def content(e: Column) -> Column:
    return string_or_empty(sub(e, "$.content"))


def url(e: Column) -> Column:
    """absolute_url when a non-empty string, else url when present, else null."""
    absolute = sub(e, "$.absolute_url")
    usable = (vtype(absolute) == "STRING") & (as_string(absolute) != "")
    return F.when(F.coalesce(usable, F.lit(False)), as_string(absolute)).otherwise(
        F.try_variant_get(e, "$.url", "string")
    )


def primary_location(e: Column) -> Column:
    """Stripped name of an object location, a stripped string location, else ''."""
    loc = sub(e, "$.location")
    t = vtype(loc)
    return (
        F.when(is_object(loc), text.strip(string_or_empty(sub(e, "$.location.name"))))
        .when(t == "STRING", text.strip(as_string(loc)))
        .otherwise(F.lit(""))
    )


def location_raw(e: Column) -> Column:
    """The location as JSON text; SQL NULL when missing or JSON null."""
    loc = sub(e, "$.location")
    return F.when(~is_json_null_or_missing(loc), F.to_json(loc))


def posted_at(e: Column) -> Column:
    fp = sub(e, "$.first_published")
    return F.when(vtype(fp) == "STRING", text.parse_posted_at(as_string(fp)))

