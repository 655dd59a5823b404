"""The parts of URLs, and the other URLs that a page says it stands for, in built-in functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    when,
)

from genestrata.functions.urls import resolve_url_per_row

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_ORIGIN_AND_REST_PATTERN = r"(?s)\A(.*?://[^/?#]*+)([^#]*+)"
# What a browser ignores in an origin: a user, a last dot, the usual port and a missing slash.
_RAW_ORIGIN_PATTERN = (
    r"\A(https?://)(?:[^/?]*@)?+([^/?]*?)\.?(?::(?:80|443)?)?(?:/|(?=\?)|\z)"
)

# Comments, scripts and styles are matched too, so that tags inside them are passed over. Anything
# left open runs to the end, and nothing is matched twice.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)"
    r"""|((?:link|meta|base)[\s/](?:"[^"]*+"?|'[^']*+'?|[^"'>]++)*+))"""
)
_ATTRIBUTE_PATTERN = r"""([^\s"'/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
_REFRESH_TARGET_PATTERN = (
    r"""(?is)\A[0-9.]++\s*+[;,]?\s*+(?:url\s*+=\s*+)?["']?([^"']*+)"""
)


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z, and no other letters, in lower case."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; or empty text."""
    return lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty text if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def address_of(url: Column) -> Column:
    """A URL with scheme and host in lower case and no fragment; null if it has no ``://``."""
    origin, rest = (
        regexp_extract(url, _ORIGIN_AND_REST_PATTERN, group) for group in (1, 2)
    )
    return when(url.contains("://"), concat(lower_ascii(origin), rest))


def normalize_url(address: str) -> Column:
    """The address that a browser fetches in place of this one, which is mostly the same."""
    return regexp_replace(address, _RAW_ORIGIN_PATTERN, "$1$2/")


def _parse_tag(tag: Column) -> Column:
    """A tag's name, and the values of those of its attributes that can name another URL."""
    names = regexp_extract_all(lower(tag), lit(_ATTRIBUTE_PATTERN), 1)
    values = regexp_extract_all(tag, lit(_ATTRIBUTE_PATTERN), 2)

    def value_of(name: str) -> Column:
        written = get(values, (array_position(names, name) - 1).cast("int"))
        bare = btrim(written, lit("\"'" + string.whitespace))
        return replace(bare, lit("&amp;"), lit("&")).alias(name)

    wanted = map(value_of, ("rel", "href", "http-equiv", "content"))
    return struct(get(names, 0).alias("name"), *wanted)


def _first(name: str, attribute: str, pattern: str) -> Column:
    """The first of the ``tags`` that has this name, and an attribute that matches ``pattern``."""
    fitting = F.filter(
        "tags", lambda tag: (tag["name"] == name) & tag[attribute].rlike(pattern)
    )
    return get(fitting, 0)


def _resolve_http_urls(references: Column, base: Column) -> Column:
    resolved = transform(
        array_compact(references), lambda one: resolve_url_per_row(one, base)
    )
    return F.filter(
        transform(resolved, address_of), lambda one: one.rlike(r"\Ahttps?://")
    )


def extract_html_aliases(pages: DataFrame) -> DataFrame:
    """The ``address`` of each ``url``, with the ``aliases`` that its ``html`` names.

    Those are its first canonical link and the target of its first refresh, wherever they stand
    outside comments, scripts and styles. They are resolved against the page's base.
    """
    tags = array_remove(regexp_extract_all("html", lit(_TAG_PATTERN), 2), "")
    relevant = F.filter(tags, lambda tag: tag.rlike(r"(?i)\Abase|canonical|refresh"))
    parsed = pages.select(
        address_of(col("url")).alias("address"),
        transform(relevant, _parse_tag).alias("tags"),
    )
    canonical = _first("link", "rel", r"(?i)(?<!\S)canonical(?!\S)")["href"]
    refresh = _first("meta", "http-equiv", r"(?i)\Arefresh\z")["content"]
    own_base = _resolve_http_urls(
        array(_first("base", "href", "")["href"]), col("address")
    )
    named = parsed.select(
        "address",
        coalesce(get(own_base, 0), "address").alias("base"),
        array(canonical, regexp_extract(refresh, _REFRESH_TARGET_PATTERN, 1)).alias(
            "references"
        ),
    )
    aliases = _resolve_http_urls(array_remove("references", ""), col("base"))
    return named.select("address", aliases.alias("aliases"))


def extract_redirect_aliases(redirects: DataFrame) -> DataFrame:
    """The ``address`` of each ``url``, with the ``location`` that it led to as its ``aliases``."""
    placed = redirects.select(address_of(col("url")).alias("address"), "location")
    aliases = _resolve_http_urls(array("location"), col("address"))
    return placed.select("address", aliases.alias("aliases"))
