"""Directory listing, renames and small-file I/O on any Hadoop-compatible file system (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._filter_class = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter"
        )
        self._files = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        statuses = (
            self._files.listStatus(self._locate(), self._filter_class(pattern))
            if self.exists()
            else []
        )
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.exists(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def remove(self, subdir: str) -> None:
        """Recursively delete a subdirectory. Use only on directories that the caller created."""
        self._files.delete(self._locate(subdir), True)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")
