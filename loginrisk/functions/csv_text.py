"""Strict parsing and formatting of CSV fields.

Spark's CSV reader maps columns by position and tolerates unescaped quotes. Loading must map columns by name and
report every malformed record, so lines are split with string expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginrisk.schema import COORDINATE_TYPE, ID_TYPE, TIME

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_SIMPLE_FIELD_PATTERN = r'"[^",]*+"|[^",]*+'

# Required text format for each data type.
_PATTERNS_BY_TYPE = {
    ID_TYPE: r"-?[0-9]{1,18}",
    COORDINATE_TYPE: r"-?[0-9]{1,18}(?:\.[0-9]+)?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes; return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    can_split_on_commas = ~line.contains('"') | terminated.rlike(
        rf"\A(?:(?:{_SIMPLE_FIELD_PATTERN}),)++\z"
    )
    has_valid_quoting = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z")
    return F.when(can_split_on_commas, F.split(line, ",")).when(
        has_valid_quoting,
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones; return null for an empty field, quoted or not."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def format_field(value: Column, type_name: str) -> Column:
    """Format a value as CSV field text, truncating timestamps to seconds; return null for an empty field."""
    text = value.cast("string")
    return (
        F.substring_index(text, ".", 1)
        if type_name == TIME
        else F.when(text != "", text)
    )


def quote(text: Column) -> Column:
    """Quote and escape ``text`` only when needed. Inverse of ``unquote``."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[,"\r\n]'), quoted), text, F.lit(""))


def is_malformed(value: Column, type_name: str) -> Column:
    """Return true if ``value`` violates its type's format, or null if it is null. Always false for unchecked types."""
    if type_name not in _PATTERNS_BY_TYPE:
        return F.lit(False)
    malformed = ~value.rlike(rf"\A{_PATTERNS_BY_TYPE[type_name]}\z")
    if type_name == TIME:
        return malformed | (value.isNotNull() & value.try_cast(TIME).isNull())
    return malformed
