"""Manifest-based versioning of a directory's contents.

Overwriting files in place exposes partial results to readers and loses data if the job fails midway. Instead, Spark
writes to a new subdirectory, and a small JSON manifest listing the current subdirectories is committed last.
Concurrent writers to the same directory are not supported.
"""

import json
import logging
import re
import uuid
from collections import deque
from collections.abc import Collection

from pyspark.sql import SparkSession

from revtide.sources.files import Folder

log = logging.getLogger(__name__)

MANIFEST_DIR = "_versions"
VERSION_DIR_PATTERN = re.compile("v[0-9]{8}-[0-9a-f]{8}")

# Number of superseded versions a job keeps readable. It deletes older files only if it wrote them itself.
RETENTION_CONF_KEY = "spark.revtide.retainedVersions"
DEFAULT_RETENTION = 2


class VersionedFolder(Folder):
    """A snapshot of a versioned directory at the latest version available when it was opened."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.version = self._newest_version()
        self.note = self._read_note() if self.version else {}
        self._retained = deque(
            maxlen=1
            + max(int(spark.conf.get(RETENTION_CONF_KEY, str(DEFAULT_RETENTION))), 1)
        )
        self._written: set[str] = set()

    def holds_plain_files(self) -> bool:
        """Return whether the path contains anything that is not managed by this class."""
        return any(
            name != MANIFEST_DIR and not VERSION_DIR_PATTERN.fullmatch(name)
            for name in self.names()
        )

    def new_subfolder(self) -> str:
        """Return a directory name for the next version that won't collide with output from an interrupted attempt."""
        return f"v{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def unused_subfolders(self) -> list[str]:
        """Return the paths of superseded and orphaned writes, which can be deleted once no reader needs them."""
        manifest_json = json.dumps(self.note)
        next_version = f"v{self.version + 1:08d}"
        version_dirs = sorted(
            name for name in self.names() if VERSION_DIR_PATTERN.fullmatch(name)
        )
        return [
            f"{self.path}/{name}"
            for name in version_dirs
            if name < next_version and name not in manifest_json
        ]

    def publish(self, manifest: dict) -> None:
        """Commit ``manifest`` as the latest version with a single rename."""
        if self._newest_version() != self.version:
            raise RuntimeError(
                f"Another job has published to {self.path} since it was opened; run this one again."
            )
        temp_path = f"{MANIFEST_DIR}/draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_path), False)
        try:
            stream.write(json.dumps(manifest, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_path, _manifest_path(self.version + 1))
        self.version, self.note = self.version + 1, manifest
        self._written.add(_manifest_path(self.version))
        self._retained.append(json.dumps([_manifest_path(self.version), manifest]))
        log.info("Published version %s of %s.", self.version, self.path)

    def expire(self, new_paths: Collection[str]) -> None:
        """Delete the paths written by this instance, including ``new_paths``, that no retained version references."""
        referenced_paths = set(re.findall(r'"([^"]+)"', "".join(self._retained)))
        referenced_paths |= {path.partition("/")[0] for path in referenced_paths}
        self._written.update(new_paths)
        for path in self._written - referenced_paths:
            self._discard(path)
        self._written &= referenced_paths

    def _newest_version(self) -> int:
        manifest_names = (
            self.names(MANIFEST_DIR)
            if self._files.isDirectory(self._locate(""))
            else ()
        )
        return max((int(name) for name in manifest_names if name.isdigit()), default=0)

    def _read_note(self) -> dict:
        stream = self._files.open(self._locate(_manifest_path(self.version)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def _manifest_path(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:08d}"
