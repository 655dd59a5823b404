"""Jobs that write the bronze and silver sample tables."""

from genestrata.operators.cleaning import has_rows
from genestrata.plans.context import Report, Run
from genestrata.samples import characteristics, records, silver
from genestrata.sources.schemas import SOFT_LINES

BRONZE_TABLE = "bronze_sample_attributes"
SILVER_TABLE = "silver_samples"
DOCUMENTS_TABLE = "silver_sample_documents"


def ingest_metadata(run: Run) -> Report:
    """Overwrite the bronze table with every attribute of every sample record."""
    return {
        "rows": run.lake.overwrite(
            BRONZE_TABLE, records.parse_sample_attributes(run.raw.read(SOFT_LINES))
        )
    }


def build_samples(run: Run) -> Report:
    """Overwrite the silver table with cleaned samples from the bronze table."""
    attributes = run.lake.read(
        BRONZE_TABLE, [*records.RECORD_KEYS, "attribute", "value"]
    )
    samples = silver.clean_samples(attributes, run.settings.ingested_at)
    if not has_rows(samples):
        run.report_empty(f"No rows of {BRONZE_TABLE} are left after cleaning")
    return {"rows": run.lake.overwrite(SILVER_TABLE, samples)}


def build_documents(run: Run) -> Report:
    """Overwrite the documents table with all attributes and characteristics of each record."""
    attributes = run.lake.read(
        BRONZE_TABLE, [*records.RECORD_KEYS, "attribute", "value"]
    )
    return {
        "rows": run.lake.overwrite(
            DOCUMENTS_TABLE, characteristics.build_sample_documents(attributes)
        )
    }
