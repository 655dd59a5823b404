"""Read landed JSON responses from the experiment search and protein APIs, one per file."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_replace,
    shiftleft,
    transform,
    when,
    zeroifnull,
)

from genestrata.errors import MissingInputError
from genestrata.operators.projection import with_columns_once
from genestrata.operators.scratch import materialize_measured
from genestrata.sources import json_pieces, ranges, schemas
from genestrata.sources.manifest import Manifest

logger = logging.getLogger(__name__)

# Mappings from protein API field names to column names.
HIT_FIELDS = {
    "queryItem": "query_item",
    "stringId": "string_id",
    "preferredName": "preferred_name",
}
LINK_FIELDS = {
    "ncbiTaxonId": "ncbi_taxon_id",
    "stringId_A": "string_id_a",
    "stringId_B": "string_id_b",
    "preferredName_A": "preferred_name_a",
    "preferredName_B": "preferred_name_b",
    "escore": "escore",
    "dscore": "dscore",
    "tscore": "tscore",
    "score": "score",
}

_MAX_NAMES_IN_WARNING = 20
# Low bits of a sequence number hold the record's position in its file; high bits the file number.
_POSITION_BITS = 34
_SPLIT_COLUMNS = ("file_no", "file_name", "path", "size", "landed_at", "start", "stop")


def _file_stem() -> Column:
    return regexp_replace("file_name", r"\.json\z", "")


def _read_json_objects(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read one JSON object per file, failing on malformed or empty files.

    Skipping a corrupt search page or metadata file would silently drop experiments.
    """
    manifest = Manifest.of(spark, folder, "*.json")
    text_df = json_pieces.with_text(manifest, ranges.whole_file_ranges(manifest.files))
    content = from_json("text", schema, {"mode": "FAILFAST"}).alias("content")
    parsed_df, metrics = materialize_measured(
        text_df.select("file_name", content), empty=count_if(isnull("content"))
    )
    if metrics["empty"]:
        raise MissingInputError(f"{metrics['empty']} JSON files in {folder} are empty")
    return parsed_df.select("file_name", "content.*")


def read_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read search result pages from files named ``<offset of first hit>.json``."""
    pages_df = _read_json_objects(
        spark, folder, f"hitCount string, entries {schemas.SEARCH_ENTRIES_TYPE}"
    )
    invalid_name_error = raise_error(
        format_string("page not named by its offset: %s", _file_stem())
    )
    return pages_df.select(
        coalesce(_file_stem().try_cast("bigint"), invalid_name_error).alias(
            "page_start"
        ),
        col("hitCount").try_cast("bigint").alias("hit_count"),
        "entries",
    )


def read_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Read experiment metadata from files named ``<accession>.json``."""
    experiments_df = _read_json_objects(
        spark, folder, f"experiment {schemas.EXPERIMENT_TYPE}"
    )
    return experiments_df.select(_file_stem().alias("accession"), "experiment")


def _parse_splits(splits_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse each split's ``text`` into a ``status`` and, if the status is ``ok``, ``records``.

    Spark's JSON parser ignores trailing content after a value. To detect it, the text is wrapped in
    an array where the next element must be a sentinel. An array of records is parsed once; any
    other input needs a second pass.
    """
    sentinel = uuid.uuid4().hex
    strict_options = {"allowSingleQuotes": "false"}
    record_type = (
        f"struct<{', '.join(f'{field}: string' for field in (*fields, '_mark'))}>"
    )

    def parse_with_sentinel(sentinel_json: str, item_type: str) -> Column:
        wrapped = concat(lit("["), "text", lit(f"\n,{sentinel_json}]"))
        return from_json(wrapped, f"array<{item_type}>", strict_options)

    json_df = with_columns_once(splits_df, text=json_pieces.to_standalone_json())
    parsed_df = with_columns_once(
        json_df,
        pair=parse_with_sentinel(
            f'[{{"_mark": "{sentinel}"}}]', f"array<{record_type}>"
        ),
    )
    has_sentinel = get(get("pair", 1), 0)["_mark"].eqNullSafe(sentinel)
    is_json = has_sentinel | get(
        parse_with_sentinel(f'"{sentinel}"', "string"), 1
    ).eqNullSafe(sentinel)
    status = when(~is_json, "not_json").when(col("text").rlike(r"\A\s*\["), "ok")
    fallback_records = transform(
        from_json("text", "array<string>"), lambda item: from_json(item, record_type)
    )
    is_ok = col("status") == "ok"
    validated_df = with_columns_once(
        parsed_df, status=status.otherwise("not_list")
    ).withColumn(
        "members",
        when(is_ok & has_sentinel, get("pair", 0)).when(is_ok, fallback_records),
    )
    head_padding, tail_padding = (
        (col(col_name) != "").cast("int") for col_name in ("opening", "closing")
    )
    records = F.slice(
        "members", head_padding + 1, array_size("members") - head_padding - tail_padding
    )
    return validated_df.select(*_SPLIT_COLUMNS, "status", records.alias("records"))


def _resolve_response_status(splits_df: DataFrame) -> DataFrame:
    """Return each split's record count and offset, and the worst ``status`` in its response."""
    status = F.min("status").over(Window.partitionBy("path")).alias("status")
    counts_df = splits_df.select(
        "path", "start", status, array_size("records").alias("count")
    )
    return counts_df.withColumn(
        "records_before", zeroifnull(ranges.before(F.sum("count")))
    )


def _build_parse_metrics(condition: Column, record_count: Column) -> dict[str, Column]:
    is_ok = col("status") == "ok"
    return {
        "corrupt": count_if(condition & ~is_ok & (col("start") == 0)),
        "records": zeroifnull(F.sum(when(condition & is_ok, record_count))),
    }


@dataclass(frozen=True)
class Answers:
    """Validated and parsed API responses from every ``*.json`` file in a folder, even empty ones.

    Large responses are split and parsed in parallel. All fields are read as strings because the
    API returns both quoted and unquoted numbers.

    Attributes:
        pieces: File splits with the ``status`` of their response: ``ok``, ``not_list`` or
            ``not_json``. ``records`` is only populated if the entire response is valid, and
            ``records_before`` is the number of records in the preceding splits of the same file.
        fields: Mapping from API field names to column names.
        record_count: Total number of records in valid responses.
    """

    manifest: Manifest
    pieces: DataFrame
    fields: Mapping[str, str]
    record_count: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        fields: Mapping[str, str],
        split_bytes: int = json_pieces.SPLIT_BYTES,
    ) -> "Answers":
        """Eagerly parse the responses in ``folder`` and log a warning if any are corrupt."""
        manifest = Manifest.of(spark, folder, "*.json")
        text_df = json_pieces.with_text(
            manifest, json_pieces.split_json_files(manifest, split_bytes)
        )
        is_whole_file = expr("stop - start = size")
        is_ok = col("status") == "ok"
        parsed_df, metrics = materialize_measured(
            _parse_splits(text_df, fields),
            **_build_parse_metrics(is_whole_file, array_size("records")),
        )
        splits_df = parsed_df.filter(is_whole_file).withColumn("records_before", lit(0))
        if manifest.largest > split_bytes:
            partial_df = parsed_df.filter(~is_whole_file)
            status_df, partial_metrics = materialize_measured(
                _resolve_response_status(partial_df),
                **_build_parse_metrics(lit(True), col("count")),
            )
            partial_df = partial_df.drop("status").join(
                status_df.drop("count"), ["path", "start"]
            )
            splits_df = splits_df.unionByName(
                partial_df.withColumn("records", when(is_ok, col("records")))
            )
            metrics = {
                name: total + partial_metrics[name] for name, total in metrics.items()
            }
        if corrupt_count := metrics["corrupt"]:
            corrupt_files_df = splits_df.filter(~is_ok & (col("start") == 0)).select(
                "file_name"
            )
            file_names = ", ".join(
                row.file_name for row in corrupt_files_df.take(_MAX_NAMES_IN_WARNING)
            )
            logger.warning(
                "Skipped %d corrupt answers in %s, such as %s",
                corrupt_count,
                folder,
                file_names,
            )
        return cls(manifest, splits_df, fields, metrics["records"])

    def _flattened(self, explode_fn: Callable[[str], Column]) -> DataFrame:
        columns = (
            col(f"record.{field}").alias(name) for field, name in self.fields.items()
        )
        exploded_df = self.pieces.select(
            "*", explode_fn("records").alias("place", "record")
        )
        return exploded_df.select("*", *columns)

    def records(self, sequence_col: str) -> DataFrame:
        """Return one row per record, with its file's modification time as ``fetched_at``.

        ``sequence_col`` increases in arrival order: by natural sort of the file name (``9`` before
        ``10``), then by position in the file. It does not depend on how the files were split.
        """
        position = col("records_before") + col("place") + 1
        return self._flattened(posexplode).select(
            (shiftleft("file_no", _POSITION_BITS) + position).alias(sequence_col),
            *self.fields.values(),
            col("landed_at").alias("fetched_at"),
        )

    def accounts(self, is_usable: Column) -> DataFrame:
        """Return ``file_name, status`` and ``records, usable_records`` counts for each response."""
        by_response = self._flattened(posexplode_outer).groupBy("file_name", "status")
        usable_count = count_if(isnotnull("place") & is_usable).alias("usable_records")
        return by_response.agg(count("place").alias("records"), usable_count)

    def corrupt_texts(self) -> DataFrame:
        """Return ``file_name, status, start, text`` for corrupt responses, one row per split."""
        corrupt_df = self.pieces.filter(col("status") != "ok").select(
            *_SPLIT_COLUMNS, "status"
        )
        text_df = json_pieces.with_text(self.manifest, corrupt_df)
        return text_df.select("file_name", "status", "start", "text")


def read_id_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Read gene lookup responses. Files that are not JSON arrays are skipped and logged."""
    return Answers.read(spark, folder, HIT_FIELDS).records("hit_seq").drop("fetched_at")


def read_counted_links(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Like ``read_links``, but also return the record count collected during parsing."""
    responses = Answers.read(spark, folder, LINK_FIELDS)
    return responses.records("link_seq"), responses.record_count


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read interaction records. Files that are not JSON arrays are skipped and logged."""
    return read_counted_links(spark, folder)[0]
