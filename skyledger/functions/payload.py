"""Column expressions over weather API response bodies.

A body is decoded once (strictly) and cast once into a struct of the fields
the warehouse reads, whose leaves stay variants.  A leaf is SQL NULL when
its key is absent and a variant null when the response held an explicit
``null``: that keeps "absent" and "null" apart, which the staging defaults
need, while every field costs one struct access instead of a new walk of
the document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.timefns import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

# JSON whitespace around a document.
_LEADING_BRACE = r"^[ \t\n\r]*\{"
_TRAILING_BRACE = r"\}[ \t\n\r]*$"

# The response fields read, as a struct with variant leaves.
RESPONSE_FIELDS = (
    "struct<name: variant, dt: variant, timezone: variant, visibility: variant, "
    "coord: struct<lat: variant, lon: variant>, "
    "sys: struct<country: variant, sunrise: variant, sunset: variant>, "
    "main: struct<temp: variant, feels_like: variant, temp_min: variant, temp_max: variant, "
    "pressure: variant, sea_level: variant, grnd_level: variant, humidity: variant>, "
    "wind: struct<speed: variant, deg: variant>, clouds: struct<all: variant>, "
    "weather: array<struct<id: variant, main: variant, description: variant, icon: variant>>>")


def object_shaped(body: Column) -> Column:
    """The text starts with '{' and ends with '}' (JSON whitespace aside)."""
    return (F.regexp_like(body, F.lit(_LEADING_BRACE))
            & F.regexp_like(body, F.lit(_TRAILING_BRACE)))


def decode(body: Column) -> Column:
    """Strict decode of one document wrapped in a one-element array.

    NULL for malformed text, repeated keys in any object, and NaN or Infinity
    literals.  The document is wrapped with a seal (see ``sealed``).
    """
    return F.try_parse_json(sealed(body))


def sealed(body: Column) -> Column:
    """A JSON array of the document and its MD5 sum.

    Parsers may ignore text after a complete value; only if the sum comes back
    as the second element was the whole body read as one value.
    """
    return F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]'))


def is_single_object(body: Column, wrapped: Column) -> Column:
    """The body is exactly one JSON object (given ``wrapped = decode(body)``)."""
    return (body.isNotNull() & wrapped.isNotNull() & object_shaped(body)
            & (F.coalesce(F.try_variant_get(wrapped, "$[1]", "string"), F.lit("")) == F.md5(body)))


def response_fields(wrapped: Column) -> Column:
    """The read fields of the document as a struct with variant leaves."""
    return F.try_variant_get(wrapped, "$[0]", RESPONSE_FIELDS)


def leaf(fields: Column, path: str) -> Column:
    """A leaf of ``response_fields`` by dotted path; ``weather[0]`` is safe on
    an empty array."""
    col = fields
    for part in path.split("."):
        if part.endswith("[0]"):
            col = F.get(col.getField(part[:-3]), 0)
        else:
            col = col.getField(part)
    return col


def present(value: Column) -> Column:
    """The key exists (its value may be an explicit null)."""
    return value.isNotNull()


def explicit_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def as_type(value: Column, type_: str) -> Column:
    return F.try_variant_get(value, "$", type_)


def integer_ok(value: Column) -> Column:
    """A number (truncated toward zero) or a string holding an integer.

    Booleans, fractional strings such as "12.5", objects and out-of-range
    numbers are not integers.
    """
    as_text = F.lower(as_type(value, "string"))
    return (as_type(value, "bigint").isNotNull()
            & ~F.coalesce(as_text.isin("true", "false"), F.lit(False)))


def epoch_out_of_range(value: Column) -> Column:
    """An epoch-seconds value outside years 1-9999 (e.g. milliseconds)."""
    seconds = as_type(value, "double")
    return F.coalesce(~seconds.between(float(MIN_EPOCH_SECONDS), float(MAX_EPOCH_SECONDS)),
                      F.lit(False))


def epoch_timestamp(value: Column) -> Column:
    seconds = as_type(value, "bigint")
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
                  F.timestamp_seconds(seconds))
