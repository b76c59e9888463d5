"""Directory operations for any file system that Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system, with operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def create_temporary(self) -> None:
        """Create the folder and have it removed at exit. A folder that already exists is left alone."""
        if not self.exists():
            self.create()
            self._files.deleteOnExit(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def rename(self, target: "Folder") -> None:
        """Rename the directory to ``target``, raising ``FileExistsError`` if the target already exists."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by someone else")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories that the caller created."""
        self._files.delete(self._path, True)
