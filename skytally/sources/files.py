"""A minimal Hadoop FileSystem wrapper that works on any file system Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the glob matches without fetching their names from the JVM."""
        return len(self._matches(pattern))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_if_free(self, target: Location) -> bool:
        """Rename this file or folder to `target`; return False if `target` already exists."""
        fs, path = self._resolve()
        target_path = target._resolve()[1]
        fs.mkdirs(target_path.getParent())
        return not target.exists() and fs.rename(path, target_path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and delete it on JVM exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder now, but only if `make_temporary_folder` created it in this run."""
        fs, path = self._resolve()
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)

    def _matches(self, pattern: str):
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
