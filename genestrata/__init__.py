"""A bronze/silver/gold data lake and downstream analyses for gene-expression data on Spark."""

from genestrata.errors import EmptyResultError, MissingColumnsError, MissingInputError
from genestrata.session import build_session, prepare
from genestrata.settings import Settings
from genestrata.sources.files import WithLake

__version__ = "0.2.0"
__all__ = [
    "EmptyResultError",
    "MissingColumnsError",
    "MissingInputError",
    "Settings",
    "WithLake",
    "build_session",
    "prepare",
]
