"""Divide large JSON files into splits that can be parsed independently.

The meaning of a byte depends on the parser state: whether it is inside a string and which brackets
are open. A byte range does not know its initial state, so it is summarized for both cases: starting
outside a string and starting inside one. Prefix sums over the summaries then give each range its
actual state, which is used to find a comma between two values. A split runs from one such comma to
the next. Once the open brackets are prepended to each split and closed after it, all splits are
valid JSON if and only if the whole file is.
"""

import re
from codecs import BOM_UTF8

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    last,
    lead,
    length,
    lit,
    replace,
    reverse,
    substring,
    translate,
    when,
    zeroifnull,
)

from genestrata.operators.blocks import runs_on_executors
from genestrata.sources import ranges
from genestrata.sources.manifest import Manifest
from genestrata.sources.ranges import read_range

# Parsing a split takes about ten times its size in memory.
SPLIT_BYTES = 2**21

_MAX_SPLIT_DEPTH = 8
# Bytes allowed outside JSON strings, including the common literals for non-finite numbers.
_VALID_UNQUOTED_BYTES = (
    b'[]{},:" \t\r\n0123456789+-.eE true false null NaN Infinity INF'
)
_IS_INVALID_BYTE = ~np.isin(np.arange(256), list(_VALID_UNQUOTED_BYTES))
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)

_NESTING_SUMMARY_TYPE = pa.struct(
    {
        "rise": pa.int64(),
        "dip": pa.int64(),
        "opens": pa.string(),
        "has_stray": pa.bool_(),
    }
)


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether the byte at ``offset`` is preceded by an odd number of backslashes."""
    run_start = offset
    while (
        lookbehind := file.read_at(size := min(run_start, 4096), run_start - size)
    ).endswith(b"\\"):
        run_start -= size - len(lookbehind.rstrip(b"\\"))
    return (offset - run_start) % 2 == 1


def _scan_quotes(file: pa.NativeFile, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a range's bytes with escape sequences masked, and the quote parity at each byte."""
    raw_bytes = read_range(file, part)
    if _is_escaped(file, part["start"]):
        raw_bytes = b"_" + raw_bytes[1:]
    if not part["start"]:
        raw_bytes = raw_bytes.removeprefix(BOM_UTF8).rjust(len(raw_bytes))
    data = np.frombuffer(re.sub(rb"(?s)\\.", b"__", raw_bytes), np.uint8)
    return data, np.logical_xor.accumulate(data == ord('"'))


def _summarize_nesting(unquoted: np.ndarray) -> dict:
    """Summarize the bracket nesting of the bytes outside strings.

    ``rise`` is the net depth change, ``dip`` is the minimum relative depth, and ``opens`` holds the
    outermost unclosed brackets.
    """
    brackets = unquoted[_DEPTH_DELTAS[unquoted] != 0]
    depths = np.cumsum(_DEPTH_DELTAS[brackets], dtype=np.int64)
    is_unclosed = (_DEPTH_DELTAS[brackets] > 0) & (
        np.minimum.accumulate(depths[::-1])[::-1] == depths
    )
    return {
        "rise": int(depths[-1:].sum()),
        "dip": int(depths.min(initial=0)),
        "opens": brackets[is_unclosed][:_MAX_SPLIT_DEPTH].tobytes().decode(),
    }


@runs_on_executors
def _summarize_range(file: pa.NativeFile, part: dict) -> tuple[int, list[dict]]:
    data, quote_parity = _scan_quotes(file, part)
    unquoted_by_state = data[~quote_parity], data[quote_parity]
    summaries = [
        _summarize_nesting(unquoted)
        | {"has_stray": bool(_IS_INVALID_BYTE[unquoted].any())}
        for unquoted in unquoted_by_state
    ]
    return int(quote_parity[-1]), summaries


def _with_parser_state(summaries_df: DataFrame) -> DataFrame:
    """Add each range's initial state (``in_string, depth, open``) and a per-file ``is_broken``."""
    in_string = zeroifnull(ranges.before(F.sum("flips"))) % 2
    resolved_df = summaries_df.withColumn("in_string", in_string.cast("int"))
    resolved_df = resolved_df.withColumn("own", get("summaries", "in_string"))
    depth_df = resolved_df.withColumn(
        "depth", zeroifnull(ranges.before(F.sum("own.rise")))
    )

    def get_open_bracket(level: int) -> Column:
        position = (level - col("depth") - col("own.dip")).try_cast("int")
        bracket = when(
            position.between(1, length("own.opens")),
            substring("own.opens", position, 1),
        )
        return ranges.before(last(bracket, ignorenulls=True))

    file_window = Window.partitionBy("path")
    is_unbalanced = (F.sum("flips").over(file_window) % 2 != 0) | (
        F.sum("own.rise").over(file_window) != 0
    )
    return depth_df.withColumns(
        {
            "open": concat_ws(
                "", *map(get_open_bracket, range(1, _MAX_SPLIT_DEPTH + 1))
            ),
            "is_broken": is_unbalanced | F.max("own.has_stray").over(file_window),
        }
    ).drop("flips", "summaries", "own")


def _find_split_point(file: pa.NativeFile, part: dict) -> tuple[int | None, str]:
    """Return the offset of the range's first outermost comma and the brackets open at that point.

    Elements of a top-level array are never split. Malformed files are split at any UTF-8 character
    boundary. The offset is ``None`` if the range has no split point.
    """
    if not part["start"]:
        return 0, ""
    if part["is_broken"]:
        leading_bytes = enumerate(read_range(file, part)[:4], part["start"])
        return (
            next(
                (offset for offset, byte in leading_bytes if byte & 0xC0 != 0x80), None
            ),
            "",
        )
    data, quote_parity = _scan_quotes(file, part)
    unquoted_offsets = np.flatnonzero(quote_parity == part["in_string"])
    unquoted = data[unquoted_offsets]
    depths = part["depth"] + np.cumsum(_DEPTH_DELTAS[unquoted], dtype=np.int64)
    comma_indices = np.flatnonzero(
        (unquoted == ord(",")) & (depths > 0) & (depths <= _MAX_SPLIT_DEPTH)
    )
    if not len(comma_indices):
        return None, ""
    split_index = comma_indices[depths[comma_indices].argmin()]
    prefix_summary = _summarize_nesting(unquoted[:split_index])
    open_brackets = (
        part["open"][: max(0, part["depth"] + prefix_summary["dip"])]
        + prefix_summary["opens"]
    )
    is_inside_element = len(open_brackets) > 1 and open_brackets.startswith("[")
    return (
        None
        if is_inside_element
        else part["start"] + int(unquoted_offsets[split_index])
    ), open_brackets


def split_json_files(manifest: Manifest, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Split files into ranges of about ``split_bytes``, or larger to keep an array element intact.

    ``opening`` and ``closing`` hold the brackets open at the start and end of each split.
    ``is_broken`` flags files whose range summaries alone show them to be invalid JSON. Files that
    fit in a single split are not opened.
    """
    is_large = col("size") > split_bytes
    default_columns = {"is_broken": lit(False), "opening": lit(""), "closing": lit("")}
    small_files_df = ranges.whole_file_ranges(
        manifest.files.filter(~is_large)
    ).withColumns(default_columns)
    if manifest.largest <= split_bytes:
        return small_files_df
    ranges_df = ranges.cut(manifest.files.filter(is_large), split_bytes)
    summaries_df = ranges.inspect_ranges(
        manifest,
        ranges_df,
        _summarize_range,
        flips=pa.int64(),
        summaries=pa.list_(_NESTING_SUMMARY_TYPE),
    )
    states_df = _with_parser_state(summaries_df)
    split_points_df = ranges.inspect_ranges(
        manifest, states_df, _find_split_point, comma=pa.int64(), opening=pa.string()
    )
    closing = lead("opening", default="").over(ranges.file_range_window())
    return small_files_df.union(
        ranges.realign_ranges(split_points_df, "comma").withColumn("closing", closing)[
            small_files_df.columns
        ]
    )


def _read_split_text(file: pa.NativeFile, part: dict) -> tuple[str]:
    return (
        read_range(file, part).decode(
            "utf-8" if part["start"] else "utf-8-sig", "replace"
        ),
    )


def with_text(manifest: Manifest, splits_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the raw file content of each split."""
    return ranges.inspect_ranges(
        manifest, splits_df, _read_split_text, text=pa.string()
    )


def to_standalone_json() -> Column:
    """Convert a split's ``text`` to a standalone JSON document.

    At each split boundary, a ``{}`` placeholder replaces the content outside the split.
    """
    opening = col("opening")
    closing = col("closing")
    prefix = concat(replace(opening, lit("{"), lit('{"":')), lit("{}"))
    placeholder = when(closing.endswith("["), ",{}").when(
        closing.endswith("{"), ',"":{}'
    )
    suffix = concat(placeholder, reverse(translate(closing, "[{", "]}")))
    document = concat_ws("", when(opening != "", prefix), "text", suffix)
    return when(col("is_broken"), "").otherwise(document)
