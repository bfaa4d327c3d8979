"""Small-file access through the Hadoop FileSystem API (HDFS, S3, local, ...)."""

import re
import uuid
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Folder:
    """A directory addressed by a Hadoop path or URL. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of directory entries that match a glob pattern."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if fnmatchcase(name, pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last match in sort order, if any, without fetching the rest from the JVM."""
        escaped = escape_glob(self.location)
        matches = self._fs.globStatus(self._path_type(f"{escaped}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. The target must not exist."""
        target_path = self._path_type(self._path, name)
        temp_path = self._path_type(self._path, f"_{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location}/{name}")


class ManagedFolder(Folder):
    """A uniquely named directory created by this run, and so the only kind safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
