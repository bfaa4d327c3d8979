"""Type inference and type widening for string columns.

A value that is valid for a type is also valid for every type to its right, and no value is valid
for both a numeric and a temporal type::

    bigint -> double    -> string
    date   -> timestamp -> string

The narrowest type inferred for a column is therefore independent of row order.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    replace,
    rpad,
    substring,
    when,
)

BIGINT = "bigint"
DOUBLE = "double"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
STRING = "string"
FIELD_TYPES = (BIGINT, DOUBLE, DATE, TIMESTAMP, STRING)

_NEXT_WIDER_TYPE = {BIGINT: DOUBLE, DOUBLE: STRING, DATE: TIMESTAMP, TIMESTAMP: STRING}

# Dates and timestamps follow ISO 8601, with either a T or a space as the separator.
_DATE_PATTERN = r"(?:\d{4}|[+-]\d{4,5})-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d++)?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_TYPE_PATTERNS = {
    BIGINT: r"[+-]?\d++",
    DOUBLE: r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Inf(?:inity)?)|NaN",
    DATE: _DATE_PATTERN,
    TIMESTAMP: rf"{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:{_UTC_OFFSET_PATTERN})?)?",
}


def get_widening_chain(dtype: str) -> list[str]:
    """Return ``dtype`` and all wider types, from narrowest to widest."""
    return [
        dtype,
        *(
            get_widening_chain(_NEXT_WIDER_TYPE[dtype])
            if dtype in _NEXT_WIDER_TYPE
            else []
        ),
    ]


def common_type(one: str | None, other: str | None) -> str | None:
    """Return the narrowest type that both types widen to. None denotes a column with no values."""
    if one is None or other is None:
        return one or other
    return next(
        dtype for dtype in get_widening_chain(one) if dtype in get_widening_chain(other)
    )


def infer_type_index(text: Column) -> Column:
    """Return the index in ``FIELD_TYPES`` of a field's narrowest type, or null for a null field."""
    # The casts reject integer overflows and invalid calendar dates.
    is_valid = {
        BIGINT: text.try_cast(BIGINT).isNotNull(),
        DOUBLE: lit(True),
        DATE: text.try_cast(DATE).isNotNull(),
        TIMESTAMP: text.try_cast(DATE).isNotNull(),
    }
    type_index = when(text.isNull(), None)
    for dtype, pattern in _TYPE_PATTERNS.items():
        type_index = type_index.when(
            text.rlike(rf"\A(?:{pattern})\z") & is_valid[dtype],
            FIELD_TYPES.index(dtype),
        )
    return type_index.otherwise(FIELD_TYPES.index(STRING))


def parse_field(text: Column, dtype: str, utc_offset: dt.timedelta) -> Column:
    """Parse a field that is valid for ``dtype``, independently of the session time zone.

    Timestamps with an offset are converted to local time at ``utc_offset``. A date parsed as a
    timestamp becomes midnight.
    """
    if dtype != TIMESTAMP:
        return text.cast(dtype)
    local_text = regexp_extract(text, rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?", 0)
    offset_text = replace(substring(text, length(local_text) + 1, 6), lit(":"))
    offset_hhmm = when(
        offset_text != "Z", rpad(offset_text, 5, "0").cast("int")
    ).otherwise(0)
    offset_minutes = offset_hhmm - (offset_hhmm / 100).cast("int") * 40
    shift = when(
        offset_text != "", utc_offset // dt.timedelta(minutes=1) - offset_minutes
    ).otherwise(0)
    return replace(local_text, lit(","), lit(".")).cast(dtype) + shift.cast(
        "interval minute"
    )
