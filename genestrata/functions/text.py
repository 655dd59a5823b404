"""Whitespace trimming, missing-value handling and key normalization."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    substring_index,
    when,
)

# Unicode whitespace and the four ASCII separators, as literal characters and as a regex.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Manually entered placeholders for missing values, matched case-insensitively after trimming.
MISSING_VALUE_TOKENS = ("", "none", "null", "nan", "na", "n/a", "not available")

# Null markers exported by spreadsheets and statistics packages, matched exactly.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def matches_glob(column: str, glob: str) -> Column:
    """Check whether the column's value matches ``glob``, where ``*`` is the only wildcard."""
    return col(column).like(re.sub(r"[\\%_]", r"\\\g<0>", glob).replace("*", "%"))


def _alternation_pattern(words: Iterable[str]) -> str:
    return "|".join(re.escape(word) for word in words)


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


def _is_unpadded(text: Column) -> Column:
    """Check that both ends are visible ASCII, reading the last byte without decoding the string."""
    return _starts_with_visible_ascii(text) & text.cast("binary").substr(-1, 1).between(
        b"!", b"~"
    )


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, unlike ``F.trim``, which only strips spaces.

    Checking for padding is much cheaper than trimming, so columns passed by name are checked
    first. Expressions skip the check because it would evaluate them several times.
    """
    stripped = btrim(text, lit(WHITESPACE_CHARS))
    if isinstance(text, str):
        return when(_is_unpadded(col(text)), col(text)).otherwise(stripped)
    return stripped


def is_filled(text: Column | str) -> Column:
    """Check whether ``text`` has a non-whitespace character. Returns null for null input."""
    text = as_column(text)
    return _starts_with_visible_ascii(text) | text.rlike(
        rf"(?s)\A{WHITESPACE_PATTERN}*+."
    )


def null_if_blank(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def null_if_marker(text: Column | str) -> Column:
    """Convert ``text`` to null if it exactly matches one of ``NULL_MARKERS``."""
    text = as_column(text)
    return when(~text.isin(*NULL_MARKERS), text)


def cleaned(
    text: Column | str,
    missing_words: Sequence[str] = MISSING_VALUE_TOKENS,
    exact_markers: Sequence[str] = (),
) -> Column:
    """Trim ``text``, returning null if the result is in ``missing_words`` (case-insensitive).

    Values that match one of ``exact_markers`` before trimming also become null.
    """
    text = as_column(text)
    is_present = text.rlike(
        rf"\A{WHITESPACE_PATTERN}*+(?!(?i:{_alternation_pattern(missing_words)}){WHITESPACE_PATTERN}*+\z)"
    )

    # Fast path: for most values, the first and last characters rule out the regex and the trim.
    is_clean = _is_unpadded(text)
    first_chars = "".join(word[:1] for word in missing_words)
    for char in sorted(set(first_chars.lower() + first_chars.upper())):
        is_clean &= ~text.startswith(char)
    value = when(is_clean, text).when(is_present, trimmed(text))
    return when(~text.isin(*exact_markers), value) if exact_markers else value


def clean_cell(text: Column | str) -> Column:
    """Trim an exported table cell, converting null markers and missing-value tokens to null."""
    return cleaned(text, exact_markers=NULL_MARKERS)


def normalize_category(text: Column | str) -> Column:
    """Clean and lowercase ``text`` for use as a categorical value."""
    return lower(cleaned(text))


def contains_any(text: Column | str, words: Iterable[str]) -> Column:
    """Check for a case-insensitive substring match of any of ``words``. Never returns null."""
    return coalesce(
        as_column(text).rlike(f"(?iu){_alternation_pattern(words)}"), lit(False)
    )


def normalized_key(text: Column | str) -> Column:
    """A free-form key as an identifier: ``Long-COVID status`` gives ``long_covid_status``."""
    underscored = regexp_replace(
        lower(trimmed(text)), rf"[{WHITESPACE_PATTERN}/\-]+", "_"
    )
    return regexp_replace(underscored, "[^a-z0-9_]", "")


def split_once(text: Column | str, separator: str) -> tuple[Column, Column]:
    """Split on the first ``separator`` and trim both parts. The second is null if there is none."""
    parts = split(text, re.escape(separator), 2)
    return trimmed(substring_index(text, separator, 1)), trimmed(get(parts, 1))
