"""A minimal Hadoop FileSystem wrapper for the writers. The file system is resolved from the path."""

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._locate().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return (
            self._file_system.makeQualified(self._locate())
            .toUri()
            .getPath()
            .rstrip("/")
        )

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for libraries unaware of Hadoop's default file system."""
        return (
            self._file_system.makeQualified(self._locate())
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def has(self, *parts: str) -> bool:
        return self._file_system.exists(self._locate(*parts))

    def names(self, *parts: str) -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory, or an empty list if it does not exist."""
        if not self.has(*parts):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._locate(*parts))
        )

    def touch(self, *parts: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(self._locate(*parts), False).close()

    def _locate(self, *parts: str):
        return self._path_class("/".join([self.path, *parts]))
