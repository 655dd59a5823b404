"""The job that maintains a manifest of landed raw files and their changes."""

from pyspark.sql import Observation
from pyspark.sql.functions import col, count_if

from genestrata.plans.context import Report, Run
from genestrata.sources.files import RawFiles
from genestrata.sources.manifest import CHANGE_TYPES, diff_listings

LANDED_FILES = "bronze_landed_files"


def record_landed_files(run: Run) -> Report:
    """Overwrite the landed-file manifest, labeling each file with its change since the last run."""
    current = RawFiles(run.lake.spark, run.raw.folder).inventory()
    is_first_run = not run.lake.has(LANDED_FILES)
    previous = (
        current.limit(0)
        if is_first_run
        else run.lake.read(LANDED_FILES).filter("change != 'gone'")
    )
    observation = Observation()
    counts = (
        count_if(col("change") == change_type).alias(change_type)
        for change_type in CHANGE_TYPES
    )
    changes = diff_listings(previous, current).observe(observation, *counts)
    return {"rows": run.lake.overwrite(LANDED_FILES, changes), **observation.get}
