"""Commit log for versioning the data at a storage location.

A writer writes its files to a new directory, then commits a small JSON manifest that references them. Readers use the
latest manifest, so they never see a partially written version. Nothing is overwritten or deleted.
"""

import json
import re
import uuid
from bisect import bisect_left

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from weekcast.sources.files import HadoopDirectory


class CommitLog:
    """The commit log for one location. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = HadoopDirectory(spark, location)
        self._notes = HadoopDirectory(spark, self.folder.path("_versions"))

    def latest(self) -> int:
        """Return the latest version number (1-based), or 0 if nothing has been committed."""
        upper = 1
        while self._exists(upper):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda version: not self._exists(version),
        )

    def note(self, version: int) -> dict:
        """Read the manifest of a committed version."""
        if version < 1:
            raise FileNotFoundError(f"nothing is stored at {self.folder.location}")
        return json.loads(self._notes.read_text(_get_commit_file_name(version)))

    def commit(self, version: int, manifest: dict) -> None:
        """Make a version visible to readers. Raise ``FileExistsError`` if another writer already committed it."""
        self._notes.create_text(_get_commit_file_name(version), json.dumps(manifest))

    def data_folders(self) -> list[str]:
        """Return the names of all data directories, including uncommitted ones."""
        return [
            name
            for name in self.folder.names()
            if re.fullmatch(r"v\d{6,}-[0-9a-f]{12}", name)
        ]

    def _exists(self, version: int) -> bool:
        return self._notes.has(_get_commit_file_name(version))


def generate_data_dir_name(version: int) -> str:
    """Generate a directory name unique to this write attempt, so files left by a failed attempt are never read."""
    return f"v{version:06d}-{uuid.uuid4().hex[:12]}"


def extract_file_version() -> Column:
    """Extract the version that wrote each row from its file path. Only valid on a file scan."""
    return F.regexp_extract(
        "_metadata.file_path", r".*/v(\d{6,})-[0-9a-f]{12}/", 1
    ).cast("long")


def _get_commit_file_name(version: int) -> str:
    return f"{version:08d}.json"
