"""Parsing of numbers and gene IDs. Malformed input never fails a job, even in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, rint, when

from genestrata.functions.text import WHITESPACE_PATTERN, as_column, trimmed

# Spark's cast also accepts `NaN`, `1d` and `0x1p3`, so the format is validated first.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"\A{WHITESPACE_PATTERN}*+([+-]?(?:{_DECIMAL_PATTERN}|(?i:inf(?:inity)?))){WHITESPACE_PATTERN}*+\z"

# At or above this limit, a double cannot distinguish consecutive integers.
_EXACT_INTEGER_LIMIT = float(2**53)
# Fast path: most IDs are short digit strings that need no intermediate cast to double.
_PLAIN_ID_PATTERN = r"\A[0-9]{1,15}+\z"


def number(text: Column | str) -> Column:
    """Parse a decimal or infinity as a double, returning null for anything else."""
    return nullif(regexp_extract(text, _NUMBER_PATTERN, 1), lit("")).try_cast("double")


def parse_plain_number(text: Column | str) -> Column:
    """Parse an unpadded decimal, or return null. Cheaper than ``number``: no regex extraction."""
    text = as_column(text)
    return when(text.rlike(rf"\A[+-]?{_DECIMAL_PATTERN}\z"), text.try_cast("double"))


def number_or_zero(text: Column | str) -> Column:
    """Parse ``text`` as a double, defaulting to 0.0 if it is null or invalid."""
    return coalesce(number(text), lit(0.0))


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN. Returns null for null input."""
    return F.abs(value) < math.inf


def whole_id(text: Column | str) -> Column:
    """Parse an integer ID (``12``, ``0012``, ``12.0``, ``1.2e1``), returning null if invalid."""
    text, value = as_column(text), number(text)
    is_integer = (F.abs(value) < _EXACT_INTEGER_LIMIT) & (rint(value) == value)
    fast_path = when(text.rlike(_PLAIN_ID_PATTERN), text.try_cast("bigint"))
    return fast_path.when(is_integer, value.try_cast("bigint"))


def canonical_id(text: Column | str) -> Column:
    """Normalize an integer ID to plain digits. Any other ID is only trimmed."""
    return coalesce(whole_id(text).cast("string"), trimmed(text))
