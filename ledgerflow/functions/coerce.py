"""Typing the text fields of staged records, with explicit failure flags.

Every conversion is a ``try_cast`` guarded by a pattern, so a bad value
yields NULL plus a flag instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time with hours and minutes at least; 'T' separator and a trailing
# 'Z' are accepted (the zone is ignored); fractions run to six digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,6})?)?Z?$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Stored money must stay below this magnitude after rounding to cents.
MONEY_LIMIT = 10 ** 12
MAX_TEXT_CHARS = 255


def to_timestamp(text: Column) -> Column:
    cleaned = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(TIMESTAMP_PATTERN), cleaned.try_cast("timestamp_ntz"))


def to_rate(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def is_number(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def _exact(text: Column) -> Column:
    return F.trim(text).try_cast("decimal(38,18)")


def money_overflows(text: Column) -> Column:
    """A number whose value rounded to cents reaches 10^12 in magnitude."""
    exact = _exact(text)
    return is_number(text) & (exact.isNull() | (F.abs(F.round(exact, 2)) >= F.lit(MONEY_LIMIT)))


def to_money(text: Column) -> Column:
    """A number rounded to cents half away from zero, as ``decimal(14,2)``; NULL if it does not fit."""
    exact = _exact(text)
    return F.when(is_number(text) & ~money_overflows(text), F.round(exact, 2).cast("decimal(14,2)"))


def failed(text: Column, typed: Column) -> Column:
    """A present text whose conversion failed; NULL text is not a failure."""
    return text.isNotNull() & typed.isNull()


def text_width(text: Column) -> Column:
    """Characters after trailing spaces are removed, as a varchar(255) column counts them."""
    return F.char_length(F.rtrim(text))


def too_wide(text: Column) -> Column:
    return F.coalesce(text_width(text) > F.lit(MAX_TEXT_CHARS), F.lit(False))
