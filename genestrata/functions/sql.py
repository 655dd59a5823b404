"""DuckDB equivalents of the text functions, used by the reference SQL for each query.

The reference SQL is written for clarity, shares no logic with the Spark code, and only runs in
tests.
"""

from genestrata.functions.text import MISSING_VALUE_TOKENS, NULL_MARKERS
from genestrata.settings import QUERY_SETTINGS

INGESTED_AT_LITERAL = f"'{QUERY_SETTINGS.ingested_at}'"
WHITESPACE_CLASS = r"\t-\r\x{1c}-\x{20}\x{85}\pZ"


def trim_text(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$', '', 'g')"


def clean_text(text: str) -> str:
    """Return SQL that trims ``text`` and converts missing-value tokens to null."""
    return f"CASE WHEN lower({trim_text(text)}) NOT IN {MISSING_VALUE_TOKENS} THEN {trim_text(text)} END"


def null_if_marker(text: str) -> str:
    """Return SQL that converts ``text`` to null if it exactly matches a null marker."""
    return f"CASE WHEN {text} NOT IN {NULL_MARKERS} THEN {text} END"


def parse_number(text: str) -> str:
    """Return SQL that parses ``text`` as a double, yielding null if invalid."""
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    trimmed = trim_text(text)
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {trimmed}::DOUBLE END"


def parse_integer_id(text: str) -> str:
    """Return SQL that parses ``text`` as an integer ID, yielding null if invalid."""
    cast_if_integer = (
        "lambda n: CASE WHEN abs(n) < 2 ** 53 AND n = floor(n) THEN n::BIGINT END"
    )
    return f"list_transform([{parse_number(text)}], {cast_if_integer})[1]"


def _field_pattern(separator: str) -> str:
    return f'("(?:[^"]|"")*"|[^"{separator}][^{separator}]*|)'


def is_well_quoted(line: str, separator: str) -> str:
    """Return SQL that checks that every quoted field in ``line`` is properly closed."""
    return f"regexp_full_match({line}, '{_field_pattern(separator)}({separator}{_field_pattern(separator)})*')"


def fields(line: str, separator: str) -> str:
    """Return SQL that splits ``line`` into a list of unquoted fields."""
    raw_fields = f"regexp_extract_all({line} || '{separator}', '{_field_pattern(separator)}{separator}', 1)"
    unquote = (
        """lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return f"list_transform({raw_fields}, {unquote})"
