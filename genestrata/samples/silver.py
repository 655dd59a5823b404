"""Transform sample records into the silver table, with one cleaned row per biological sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from genestrata.functions.text import contains_any
from genestrata.operators.cleaning import (
    clean_text_columns,
    drop_incomplete_rows,
    stack,
)
from genestrata.operators.joins import join_lookup
from genestrata.operators.reshaping import DOCUMENT_COLUMN
from genestrata.operators.scratch import materialize_measured
from genestrata.operators.selection import first_per_key
from genestrata.samples.characteristics import COLUMN_PREFIX, with_characteristics
from genestrata.samples.records import RECORD_KEYS, pivot_sample_attributes

# Attributes and characteristics included in the silver table.
ATTRIBUTES = (
    "sample_id",
    "geo_accession",
    "series_id",
    "title",
    "source_name_ch1",
    "organism_ch1",
    "molecule_ch1",
    "characteristics_ch1",
    "description",
    "data_processing",
    "platform_id",
    "instrument_model",
    "library_source",
    "library_strategy",
    "relation",
)
CHARACTERISTICS = (
    "clinical_status",
    "age",
    "gender",
    "ethnicity",
    "tissue",
    "cell_type",
    "timepoint",
    "time_of_blood_draw",
    "vaccine_product",
)

# Besides the sample ID, each of these is required for provenance unless null in every record.
PROVENANCE_ATTRIBUTES = ("geo_accession", "series_id", "source_name_ch1")
VALIDATED_ATTRIBUTES = ("sample_id", *PROVENANCE_ATTRIBUTES)

# Characteristic keys that studies use to report long COVID (PASC) status, in priority order.
STATUS_KEYS = ("pasc_status", "current_long_covid_status", "long_covid_status")

# A sample whose source, cell type or tissue contains one of these is a blood sample.
BLOOD_KEYWORDS = ("blood", "pbmc", "plasma", "serum")


def _clean_records(
    attributes: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return cleaned wide-format records and the provenance attributes populated in any of them."""
    records, non_null_counts = materialize_measured(
        pivot_sample_attributes(clean_text_columns(attributes, ["value"]), names).drop(
            DOCUMENT_COLUMN
        ),
        **{name: count(name) for name in PROVENANCE_ATTRIBUTES},
    )
    return records, [name for name in PROVENANCE_ATTRIBUTES if non_null_counts[name]]


def flag_blood_samples(
    samples: DataFrame, keywords: Sequence[str] = BLOOD_KEYWORDS
) -> DataFrame:
    """Add ``is_blood_sample``, which is never null."""
    source_text = concat_ws("\n", "source_name_ch1", "char_cell_type", "char_tissue")
    return samples.withColumn("is_blood_sample", contains_any(source_text, keywords))


def to_silver_schema(
    samples: DataFrame, ingested_at: str, lineage: Sequence[str] = ()
) -> DataFrame:
    """Add ``ingested_at`` and the blood flag, then select the ``lineage`` and silver columns."""
    return flag_blood_samples(samples).select(
        *lineage,
        *ATTRIBUTES,
        lit(ingested_at).alias("ingested_at"),
        "is_blood_sample",
        *(COLUMN_PREFIX + key for key in CHARACTERISTICS),
    )


def clean_samples(
    attributes: DataFrame,
    ingested_at: str,
    status_keys: Sequence[str] = STATUS_KEYS,
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Return one cleaned row per sample ID, keeping the first record by file name and line number.

    Deduplication runs before validation, so a sample whose first record lacks a required attribute
    is dropped even if a later record is valid. Use ``lineage`` to retain ``RECORD_KEYS`` columns.

    If any sample has one of ``status_keys``, ``char_clinical_status`` is derived from those keys
    for all samples. List ``clinical_status`` last among them to keep it as a fallback.
    """
    records, required_columns = _clean_records(attributes, ATTRIBUTES)
    deduped_df = with_characteristics(
        first_per_key(records, ["sample_id"], RECORD_KEYS),
        [*CHARACTERISTICS, *status_keys],
    )
    status = coalesce(*(COLUMN_PREFIX + key for key in status_keys))
    samples, metrics = materialize_measured(deduped_df, statuses=count(status))
    if metrics["statuses"]:
        samples = samples.withColumn("char_clinical_status", status)
    return to_silver_schema(
        drop_incomplete_rows(samples, ["sample_id", *required_columns]),
        ingested_at,
        lineage,
    )


def find_rejected_records(attributes: DataFrame) -> DataFrame:
    """Return the records that ``clean_samples`` drops, each with the first applicable reason."""
    records, required_columns = _clean_records(attributes, VALIDATED_ATTRIBUTES)
    record_key = struct(*RECORD_KEYS)
    with_id_df = records.filter(isnotnull("sample_id"))
    missing_id_df = records.filter(isnull("sample_id"))
    first_occurrences = with_id_df.groupBy("sample_id").agg(
        F.min(record_key).alias("first")
    )
    is_duplicate = record_key != col("first")
    reason = coalesce(
        when(isnull("sample_id"), "no_sample_id"),
        when(is_duplicate, "duplicate"),
        *(when(isnull(name), f"no_{name}") for name in required_columns),
    )
    return (
        stack([join_lookup(with_id_df, first_occurrences, "sample_id"), missing_id_df])
        .select(
            *RECORD_KEYS,
            "sample_id",
            reason.alias("reason"),
            when(is_duplicate, col("first.file_name")).alias("first_file_name"),
        )
        .filter(isnotnull("reason"))
    )
