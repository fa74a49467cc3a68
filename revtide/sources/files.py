"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """File system operations on paths relative to a base directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._locate(relative_path))

    def names(self, subdir: str = "") -> list[str]:
        statuses = (
            self._files.listStatus(self._locate(subdir)) if self.exists(subdir) else ()
        )
        return [status.getPath().getName() for status in statuses]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        self._files.mkdirs(self._locate(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._locate(source), self._locate(target)
        ):
            raise OSError(f"Could not rename {source} to {target} in {self.path}.")

    def _discard(self, relative_path: str) -> None:
        """Delete a path recursively. Use only on paths this instance wrote, never on another run's output."""
        self._files.delete(self._locate(relative_path), True)

    def _locate(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
