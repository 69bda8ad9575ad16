"""Parsing staged envelopes: ``{"objects": [record, ...]}`` stored as text.

A value is parsed in two steps: the ``objects`` array as raw element texts,
then each element as a record of text fields.  One explode per envelope
keeps array positions, and an element that is not an object (a number, a
string, ``null``) still yields a record whose fields are all NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
NULL_VALUE = "null_value"
MALFORMED = "malformed"
NOT_ARRAY = "not_array"


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def objects_elements(value: Column) -> Column:
    """The ``objects`` array as raw JSON texts, or NULL if absent or not an array."""
    return F.from_json(value, "objects array<string>")["objects"]


def objects_raw(value: Column) -> Column:
    """The ``objects`` member as raw JSON text, whatever its type."""
    return F.from_json(value, "objects string")["objects"]


def is_complete_object(value: Column) -> Column:
    """The whole text is one strictly valid JSON object, with nothing but white space around it.

    The parser stops at the end of a value and ignores what follows.  So the
    text is parsed as the only element of an array and as a member of an
    object: whatever trails it breaks one of the two.
    """
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", STRICT)
    member = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "v string", STRICT)["v"]
    return F.coalesce((F.size(alone) == 1) & member.startswith("{"), F.lit(False))


def envelope_status(value: Column) -> Column:
    """``null_value``, ``malformed`` (not complete JSON, or not an object),
    ``not_array`` (``objects`` present, not null, not an array) or ``ok``."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~is_complete_object(value), F.lit(MALFORMED))
        .when(objects_elements(value).isNull() & objects_raw(value).isNotNull(), F.lit(NOT_ARRAY))
        .otherwise(F.lit(OK))
    )


def record_fields(element: Column, fields: tuple[str, ...]) -> Column:
    """Parse one element into a struct of text fields; numbers become their text."""
    ddl = ", ".join(f"`{f}` string" for f in fields)
    return F.from_json(element, ddl)
