"""Column expressions for parsing raw CSV lines and records.

A field is quoted if it starts and ends with a quote and escapes inner quotes by doubling them. Any
other quote is literal. With `trim`, spaces and tabs are allowed around quoted and unquoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'(?:"[^"]*+")++'
_WITHIN_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_END = r"(?:,|\r?+\z)"
_PADDING = {False: "", True: r"[ \t]*+"}


def fields(record: Column, *, trim: bool = False) -> Column:
    """Split a record into a variable-length array of unquoted fields."""
    pattern = f"({_PADDING[trim]}{_QUOTED}{_PADDING[trim]}|[^,]*+),"

    def maybe_trim(raw_field: Column) -> Column:
        return btrim(raw_field, lit(" \t")) if trim else raw_field

    def unquote(raw_field: Column) -> Column:
        field = maybe_trim(raw_field)
        inner = substring(field, lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(pattern))
    split_fields = split(record, ",")
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        transform(split_fields, maybe_trim) if trim else split_fields
    )


def opens_quoted_field(line: Column, *, trim: bool = False) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    padding = _PADDING[trim]
    unclosed_field = rf'{padding}"{_WITHIN_QUOTES}\z'
    complete_field = (
        f"{padding}{_QUOTED}{padding}{_FIELD_END}|(?!{unclosed_field})[^,]*+,"
    )
    return line.contains('"') & line.rlike(rf"\A(?:{complete_field})*+{unclosed_field}")


def continues_quoted_field(line: Column, *, trim: bool = False) -> Column:
    """Return whether a line keeps a quoted field open or closes it at a field boundary."""
    terminator = rf'\z|"{_PADDING[trim]}{_FIELD_END}'
    return ~line.contains('"') | line.rlike(rf"\A{_WITHIN_QUOTES}(?:{terminator})")


def parse_header(record: Column) -> Column:
    """Split a header record into fields, stripping any leading byte-order mark."""
    return fields(regexp_replace(record, rf"\A{_BYTE_ORDER_MARK}", ""))


def count_fields(record: Column) -> Column:
    """Count the fields in a record as the number of unquoted commas plus one."""
    without_quoted = regexp_replace(record, f"(?<![^,]){_QUOTED}(?![^,])", "")
    return (
        count_occurrences(
            when(record.contains('"'), without_quoted).otherwise(record), ","
        )
        + 1
    )


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character), lit("")))
