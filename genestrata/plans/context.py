"""The run context passed to every job and the report type that jobs return."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from genestrata.errors import EmptyResultError
from genestrata.settings import QUERY_SETTINGS, Settings
from genestrata.sources.files import DataDir, RawInputs, open_raw
from genestrata.sources.lake import Lake

logger = logging.getLogger(__name__)

# Job metrics by name. `rows` is the number of rows written.
Report = dict[str, Any]


@dataclass(frozen=True)
class Run:
    """The context shared by the jobs of a run: raw inputs, target lake and settings."""

    raw: RawInputs
    lake: Lake
    settings: Settings

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        lake_dir: str,
        settings: Settings | None = None,
    ) -> "Run":
        """Create a run that reads raw files or tables in ``data_dir`` and writes to ``lake_dir``."""
        return cls(
            open_raw(spark, data_dir),
            Lake(spark, str(lake_dir)),
            settings or Settings(),
        )

    @classmethod
    def temporary(
        cls, spark: SparkSession, data_dir: DataDir, settings: Settings = QUERY_SETTINGS
    ) -> "Run":
        """Create a run with an empty temporary lake that lasts until the application exits."""
        return cls(open_raw(spark, data_dir), Lake.temporary(spark), settings)

    def report_empty(self, message: str) -> None:
        """Warn that cleaning produced no rows, or raise ``EmptyResultError`` in strict mode."""
        if self.settings.strict:
            raise EmptyResultError(message)
        logger.warning(message)
