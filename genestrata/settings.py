"""Configuration for a pipeline run."""

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

# Default limits for a quick, capped ingestion of expression data.
DEFAULT_MAX_EXPERIMENTS = 20
DEFAULT_MAX_CELLS_PER_EXPERIMENT = 5000

ALL_CSV_FILES = "*.csv"
HUMAN_TAXON = 9606
MEDIUM_CONFIDENCE = 400


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.now(timezone.utc).isoformat()


@dataclass(frozen=True)
class Settings:
    """All settings that affect the output of a run.

    Attributes:
        ingested_at: Ingestion timestamp shared by every row of the run.
        target_species: Species to ingest experiments for (case-insensitive). Others are skipped.
        atlas_base_url: Base URL used to resolve download paths.
        max_experiments: Maximum number of search hits to ingest; ``None`` means no limit.
        max_cells_per_experiment: Maximum cells to ingest per matrix; ``None`` means no limit.
        taxon: Taxon ID used to filter interaction records.
        required_score: Minimum combined score of an interaction, from 0 to 1000.
        match_null_ids: Whether study and panel rows with null gene IDs are joined into nodes.
        include_neighbors: Whether gold edges may link to proteins of genes that were not studied.
        csv_files: Glob for the raw CSV files to ingest, with ``*`` as the wildcard. Bronze data
            for other files is left unchanged.
        multiline_csv: Whether quoted CSV fields may contain line breaks.
        multiline_matrices: Whether quoted expression matrix labels or cells may contain line breaks.
        gene_buckets: Number of buckets in the silver study and panel tables; defaults to the number
            of shuffle partitions. The node job joins them with one task per bucket.
        strict: Whether to fail instead of warn when cleaning leaves a file or table empty.
    """

    ingested_at: str = field(default_factory=utc_now)
    target_species: str = "Homo sapiens"
    atlas_base_url: str = "https://www.ebi.ac.uk/gxa/"
    max_experiments: int | None = None
    max_cells_per_experiment: int | None = None
    taxon: int = HUMAN_TAXON
    required_score: int = MEDIUM_CONFIDENCE
    match_null_ids: bool = True
    include_neighbors: bool = False
    csv_files: str = ALL_CSV_FILES
    multiline_csv: bool = False
    multiline_matrices: bool = False
    gene_buckets: int | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        for name in ("max_experiments", "max_cells_per_experiment"):
            limit = getattr(self, name)
            if limit is not None and limit < 1:
                raise ValueError(
                    f"{name} must be at least 1, or None for no limit; got {limit}"
                )
        if self.gene_buckets is not None and self.gene_buckets < 1:
            raise ValueError(
                f"gene_buckets must be at least 1; got {self.gene_buckets}"
            )
        if not 0 <= self.required_score <= 1000:
            raise ValueError(
                f"required_score must lie from 0 to 1000; got {self.required_score}"
            )
        if not self.csv_files.endswith(".csv"):
            raise ValueError(f"csv_files must end in .csv; got {self.csv_files!r}")

    def capped(
        self,
        max_experiments: int = DEFAULT_MAX_EXPERIMENTS,
        max_cells: int = DEFAULT_MAX_CELLS_PER_EXPERIMENT,
    ) -> "Settings":
        """Return a copy of these settings with both expression ingestion limits set."""
        return replace(
            self, max_experiments=max_experiments, max_cells_per_experiment=max_cells
        )


# The built-in queries use fixed settings so that their output is deterministic.
QUERY_SETTINGS = Settings(
    ingested_at="2025-07-01T00:00:00+00:00", atlas_base_url="https://atlas.example/gxa/"
)
