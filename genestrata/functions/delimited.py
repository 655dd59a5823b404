"""Parsing of CSV and TSV lines with any number of fields.

``from_csv`` needs a fixed schema, cannot distinguish empty fields from missing ones and silently
repairs malformed quoting, so lines are split with regular expressions instead. The patterns never
backtrack, which makes them safe for fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from genestrata.functions.text import as_column

COMMA = ","
TAB = "\t"


def _field_pattern(separator: str) -> str:
    if separator not in (COMMA, TAB):
        raise ValueError(f"the separator must be a comma or a tab; got {separator!r}")
    return f'(?>"[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+)'


def is_well_quoted(line: Column | str, separator: str) -> Column:
    """Check that every quoted field closes right before a separator or the end of the line."""
    line = as_column(line)
    field = _field_pattern(separator)
    return ~line.contains('"') | line.rlike(rf"\A{field}(?:{separator}{field})*+\z")


def ends_inside_quotes(line: Column | str, separator: str) -> Column:
    """Check whether an otherwise well-formed line ends in an unterminated quoted field."""
    closed_fields = f"(?:{_field_pattern(separator)}{separator})*+"
    return as_column(line).rlike(rf'\A{closed_fields}"[^"]*+(?:""[^"]*+)*+\z')


def split_raw_fields(line: Column | str, separator: str) -> Column:
    """Split a correctly quoted line into raw fields, preserving their quotes."""
    field_pattern = lit(rf"\G({_field_pattern(separator)}){separator}")
    return regexp_extract_all(concat(line, lit(separator)), field_pattern, 1)


def join_fields(fields: Column) -> Column:
    """Serialize ``fields`` as a CSV record, inverting ``split_fields``. Nulls become empty."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n\uFEFF]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), COMMA, null_replacement="")


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))


def _unquote_field(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), _unescape_quotes(content)).otherwise(field)


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a correctly quoted line into unquoted fields, without trimming them.

    A field that starts with a double quote may contain separators and escaped (doubled) quotes.
    In any other field a quote is a literal character.
    """
    line = as_column(line)
    unquoted_fields = transform(split_raw_fields(line, separator), _unquote_field)
    return when(line.contains('"'), unquoted_fields).otherwise(
        split(line, separator, -1)
    )


def first_field(line: Column | str, separator: str) -> Column:
    """Return the first unquoted field of a correctly quoted line without splitting the rest."""
    line = as_column(line)
    quoted_content = regexp_extract(line, r'\A"([^"]*+(?:""[^"]*+)*+)', 1)
    return when(line.startswith('"'), _unescape_quotes(quoted_content)).otherwise(
        substring_index(line, separator, 1)
    )
