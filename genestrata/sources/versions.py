"""A commit log that publishes table versions atomically.

Each version is written to a new folder and committed by creating an empty marker file with its
name, so readers never see a failed or interrupted write. Stored files are never modified or deleted.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from genestrata import filesystem

# A version is either a full snapshot of the table or a delta on top of earlier versions.
FULL = "full"
PARTIAL = "partial"


def number_of(version: str) -> int:
    """Return the 1-based sequence number of ``version``."""
    return int(version.partition("-")[0])


@dataclass(frozen=True)
class VersionLog:
    """The commit log of the table in ``folder``. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[str]:
        """List the names of the committed versions, oldest first."""
        return filesystem.list_names(
            self.spark, filesystem.join(self.folder, "commits")
        )

    def current_versions(self) -> list[str]:
        """Return the latest full version and the partial versions after it."""
        versions = self.versions()
        full_indices = [i for i, name in enumerate(versions) if name.endswith(FULL)]
        return versions[full_indices[-1] :] if full_indices else []

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def data_folder(self, version: str) -> str:
        """Return the folder that holds the data files of ``version``."""
        return filesystem.join(self.folder, "data", version)

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer use. Delete them once older readers finish.

        These belong to superseded versions and to failed writes followed by a successful commit.
        """
        current = self.current_versions()
        latest_number = number_of(current[-1]) if current else 0
        stored_versions = filesystem.list_names(
            self.spark, filesystem.join(self.folder, "data")
        )
        superseded = (
            name
            for name in stored_versions
            if name not in current and number_of(name) <= latest_number
        )
        return list(map(self.data_folder, superseded))

    def draft(self, kind: str) -> str:
        """Generate a unique name for the next version."""
        next_number = max(map(number_of, self.versions()), default=0) + 1
        return f"{next_number:010d}-{uuid.uuid4().hex}-{kind}"

    def commit(self, version: str) -> None:
        """Make a fully written version visible to readers."""
        filesystem.touch(self.spark, filesystem.join(self.folder, "commits", version))
