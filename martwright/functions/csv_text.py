"""Strict parsing of CSV headers, records and values stored in string columns.

Spark's CSV reader and casts are lenient: they repair stray quotes, trim numbers and accept many timestamp formats.
Audits and quarantines must detect exactly those errors, so strings are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. The possessive quantifiers keep
# matching linear and avoid stack overflows on long records.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
UTC_OFFSET_PATTERN = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
VALUE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": f"{TIMESTAMP_PATTERN}(?:{UTC_OFFSET_PATTERN})?",
}


def parse_header(header_line: Column) -> Column:
    """Return the trimmed, lowercase column names without a byte-order mark, or an empty array for a null header."""
    names = split(regexp_replace(header_line, r"\A\x{FEFF}", ""), ",")
    return coalesce(transform(names, lambda name: lower(trim(name))), array())


def find_column_index(header: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first match in a header, or -1 (for which ``get`` returns null)."""
    return (array_position(header, name) - 1).cast("int")


def split_record(text: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({FIELD_PATTERN}),"))
    has_valid_quoting = _matches_fully(text, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")
    return when(~text.contains('"'), split(text, ",")).when(
        has_valid_quoting, transform(fields, _unquote)
    )


def parse_value(field: Column, dtype: str) -> Column:
    """Cast a field to a Spark type, returning null if it is empty or invalid. Timestamps are converted to UTC."""
    if dtype == "string":
        return nullif(field, lit(""))
    value = (
        _parse_utc_timestamp(field)
        if dtype == "timestamp_ntz"
        else field.try_cast(dtype)
    )
    return when(_matches_fully(field, VALUE_PATTERNS[dtype]), value)


def is_type_mismatch(field: Column, dtype: str) -> Column:
    """Return whether a field fails to parse as ``dtype``. Null and empty fields are not mismatches."""
    return field.isNotNull() & (field != "") & parse_value(field, dtype).isNull()


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_utc_timestamp(field: Column) -> Column:
    has_offset = substring(field, -6, 1).isin("+", "-")
    local_timestamp = left(field, length(field) - 6).try_cast("timestamp_ntz")
    offset = substring(field, -6, 6).try_cast("interval hour to minute")
    return when(has_offset, local_timestamp - offset).otherwise(
        field.try_cast("timestamp_ntz")
    )
