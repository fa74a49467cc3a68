"""Exports published at a fixed path, for consumers that only know the path and file format."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from revtide.sources.files import Folder

CURRENT = "current"
DRAFTS = "_drafts"
SUPERSEDED = "_superseded"


class Export(Folder):
    """An export directory whose latest complete version is always in the ``current`` subdirectory.

    Each version is written to a staging directory and then renamed into place, so a failed job leaves the previous
    version intact and readers never see a mix of versions. The replaced version is deleted only if this instance
    published it. Versions from earlier runs are kept under ``_superseded``, which Spark and Arrow readers skip.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.spark = spark
        self._own_mark = f"_publisher-{uuid.uuid4().hex}"

    @property
    def current(self) -> str:
        if not self.exists(CURRENT):
            raise FileNotFoundError(f"Nothing has been exported to {self.path}.")
        return f"{self.path}/{CURRENT}"

    def shows(self, state: str | None) -> bool:
        """Return whether the current version was exported from the given source ``state``."""
        return state is not None and self.exists(f"{CURRENT}/_state-{state}")

    @contextmanager
    def new_edition(self, state: str | None = None) -> Iterator[str]:
        """Yield a new staging path, and publish it as the current version if the block exits without an error."""
        version_id = uuid.uuid4().hex
        staging_dir = f"{DRAFTS}/{version_id}"
        superseded_dir = f"{SUPERSEDED}/{version_id}"
        try:
            yield f"{self.path}/{staging_dir}"
        except Exception:
            self._discard(staging_dir)
            raise
        for marker in (self._own_mark, *([f"_state-{state}"] if state else [])):
            self._files.createNewFile(self._locate(f"{staging_dir}/{marker}"))
        if self.exists(CURRENT):
            self.move(CURRENT, superseded_dir)
        self.move(staging_dir, CURRENT)
        if self.exists(f"{superseded_dir}/{self._own_mark}"):
            self._discard(superseded_dir)

    def unused_editions(self) -> list[str]:
        """Return the paths of superseded versions and of staged writes, either in progress or left by a killed job."""
        return [
            f"{self.path}/{subdir}/{name}"
            for subdir in (DRAFTS, SUPERSEDED)
            for name in sorted(self.names(subdir))
        ]
