"""Strict validation and parsing of individual CSV records.

Spark's CSV parser tolerates malformed quoting and empty lines, and prunes unused columns.
A load must reject every malformed record, so records are validated with regexes instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType


def _build_range_pattern(limit: int) -> str:
    """Build a regex for integers 0 to ``limit``: shorter, smaller at some digit, or equal."""
    digits = str(limit)
    smaller_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(smaller_patterns)}|{digits})"


# An RFC 4180 field. The quantifiers are possessive so that long fields need no backtracking stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_INTEGER_PATTERN = f"(?:[+-]?{_build_range_pattern(2**63 - 1)}|-0*{2**63})"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_integer(text: Column) -> Column:
    """Check whether the text is a 64-bit integer: optional sign, ASCII digits, no whitespace."""
    return _matches_fields(text, [_INTEGER_PATTERN])


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number, with optional sign, fraction and exponent."""
    return _matches_fields(text, [_NUMBER_PATTERN])


def has_valid_quoting(record: Column) -> Column:
    """Check whether each field is unquoted or fully double-quoted with inner quotes doubled."""
    return _matches_fields(record, [RECORD_PATTERN])


def has_field_count(record: Column, count: int) -> Column:
    """Check whether a record has valid quoting and exactly ``count`` fields.

    Records without quotes or line breaks only need a comma count.
    """
    has_special_chars = (
        record.contains('"') | record.contains("\r") | record.contains("\n")
    )
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    matches_pattern = _matches_fields(
        record, [f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}+"]
    )
    return when(has_special_chars, matches_pattern).otherwise(comma_count == count - 1)


def is_good(record: Column, schema: StructType) -> Column:
    """Check whether a record is valid for the schema.

    Most records have no quotes or signs, and a simpler regex validates those in half the time.
    """
    matches_schema = _matches_fields(
        record, (_build_field_pattern(column, not column.nullable) for column in schema)
    )
    return is_valid_utf8(record) & (
        _matches_fields(record, map(_build_simple_field_pattern, schema))
        | matches_schema
    )


def reject_reason(record: Column, schema: StructType) -> Column:
    """Return a record's first validation error, or null if it is valid. The order is
    ``bad_encoding``, ``bad_quoting``, ``field_count``, ``bad_integer``, ``missing_<column>``.
    """
    reason = (
        when(~is_valid_utf8(record), "bad_encoding")
        .when(~has_valid_quoting(record), "bad_quoting")
        .when(~has_field_count(record, len(schema)), "field_count")
        .when(
            ~_matches_fields(
                record, (_build_field_pattern(column, False) for column in schema)
            ),
            "bad_integer",
        )
    )
    for required_column in (column for column in schema if not column.nullable):
        is_present = _matches_fields(
            record,
            (
                _build_field_pattern(column, column is required_column)
                for column in schema
            ),
        )
        reason = reason.when(~is_present, f"missing_{required_column.name}")
    return reason


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields, preserving their quotes.

    Most records contain no quotes, and splitting those on commas takes half the time.
    """
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def parse_field(raw: Column, column: StructField) -> Column:
    """Cast a valid field to the column's type. Empty is null, but a quoted empty string is ''."""
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.startswith('"'), unquoted)
        .when(raw != "", raw)
        .try_cast(column.dataType)
    )


def _build_field_pattern(column: StructField, required: bool) -> str:
    """Build a regex for the column's field. If ``required``, null values do not match."""
    if column.dataType == LongType():
        integer_pattern = _INTEGER_PATTERN if required else f"{_INTEGER_PATTERN}?"
        return f'(?:{integer_pattern}|"{integer_pattern}")'
    return f"(?=[^,]){_FIELD_PATTERN}" if required else _FIELD_PATTERN


def _build_simple_field_pattern(column: StructField) -> str:
    """Build a fast-path regex for the most common valid values: unquoted text or up to 18 digits."""
    min_length = 0 if column.nullable else 1
    return (
        f"[0-9]{{{min_length},18}}+"
        if column.dataType == LongType()
        else rf'[^",\r\n]{{{min_length},}}+'
    )


def _matches_fields(text: Column, field_patterns: Iterable[str]) -> Column:
    return text.rlike(rf"\A{','.join(field_patterns)}\z")
