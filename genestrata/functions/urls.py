"""Relative URL resolution as defined in RFC 3986, section 5.2."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

# Captures the scheme, authority, path, query and fragment, each with its delimiter.
_URL_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def _walk(path: Column, segment: Column) -> Column:
    return (
        when(segment == "/.", path)
        .when(segment == "/..", regexp_replace(path, r"(?:\A|/)[^/]*+\z", ""))
        .otherwise(concat(path, segment))
    )


def _remove_dot_segments(path: Column) -> Column:
    path = regexp_replace(path, r"\A(?:\.\.?(?:/|\z))++", "")
    path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(split(path, "(?=/)"), lit(""), _walk)


def _split_url(url: Column | str) -> list[Column]:
    return [regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)]


def resolve_url(url: Column | str, base_url: str) -> Column:
    """Resolve ``url`` against the absolute ``base_url``. No percent-encoding is applied."""
    if not all(re.match(_URL_PATTERN, base_url).group(1, 2)):
        raise ValueError(
            f"the base address needs a scheme and a host; got {base_url!r}"
        )
    return resolve_url_per_row(url, lit(base_url))


def resolve_url_per_row(url: Column | str, base_url: Column) -> Column:
    """Resolve ``url`` like ``resolve_url``, taking each row's base URL from a column."""
    base_scheme, base_authority, base_path, base_query, _ = _split_url(base_url)
    base_dir = regexp_extract(base_path, r"(?s)\A(.*)/", 1)

    scheme, authority, path, query, fragment = _split_url(url)
    url_origin = concat(scheme, authority)
    resolved_origin = (
        when(scheme != "", url_origin)
        .when(authority != "", concat(base_scheme, authority))
        .otherwise(concat(base_scheme, base_authority))
    )
    merged_path = (
        when((url_origin != "") | path.startswith("/"), path)
        .when(path == "", base_path)
        .otherwise(concat(base_dir, lit("/"), path))
    )
    resolved_query = when(concat(url_origin, path, query) == "", base_query).otherwise(
        query
    )
    return concat(
        resolved_origin, _remove_dot_segments(merged_path), resolved_query, fragment
    )
