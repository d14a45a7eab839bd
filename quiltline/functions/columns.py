"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Largest epoch second that is still a valid timestamp (9999-12-31 23:59:59).
_MAX_EPOCH_SECONDS = 253402300799


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column, null_tokens: tuple[str, ...] = ("", "null")) -> Column:
    """Trim surrounding spaces; an empty result or a null token becomes null."""
    trimmed = F.trim(col(c))
    return F.when(~trimmed.isin(*null_tokens), trimmed)


def strict_long(c: str | Column) -> Column:
    """Integer text as bigint; null for anything that is not an integer."""
    c = col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(c: str | Column) -> Column:
    """Integer text as int; null for non-integers and out-of-range values."""
    c = col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def plain_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text (digits, optional sign and point) as a decimal,
    rounded half up to the scale; null for anything else or on overflow."""
    c = col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def whole_json_object(text: str | Column) -> Column:
    """True when the whole text is one JSON object (keys may repeat), without
    anything after it. Spark's JSON functions stop at the end of the first value,
    so the text is read as the first of two array elements, and the second, a
    number that only this text has, must follow right after it."""
    text = col(text)
    end = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), end, F.lit("]")), "array<string>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.get(both, F.lit(1)) == end), F.lit(False))


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    """Epoch-seconds integer text as a timestamp; null when not an integer or
    outside the timestamp range."""
    seconds = strict_long(c)
    return F.when(F.abs(seconds) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def micros_to_timestamp(c: str | Column) -> Column:
    """Epoch microseconds (bigint) as an exact timestamp, no floating point."""
    return F.timestamp_micros(col(c))


def month_key(ts: str | Column) -> Column:
    """yyyy-MM text of a timestamp in the session zone (UTC)."""
    return F.date_format(col(ts), "yyyy-MM")


def email_domain(c: str | Column) -> Column:
    """Text after the last @, null when there is no @."""
    c = col(c)
    return F.when(F.instr(c, "@") > 0, F.substring_index(c, "@", -1))


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, comparing null equal to null."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def normalize_name(c: str | Column) -> Column:
    """Header-name key: lower case with underscores and spaces removed."""
    return F.lower(F.regexp_replace(F.trim(col(c)), "_", ""))


def python_normalize_name(name: str) -> str:
    return name.strip().replace("_", "").lower()
