"""Small-file I/O through the Hadoop FileSystem API, using Spark's credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def location(self) -> str:
        """The folder's fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString().rstrip("/")

    @property
    def is_file(self) -> bool:
        """Whether the path points to a file rather than a folder."""
        return self._files.getFileStatus(self._root).isFile()

    def has(self, name: str) -> bool:
        """Return whether a file or folder called ``name`` exists."""
        return self._files.exists(self._path(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted non-hidden names in ``subfolder``, or ``[]`` if it doesn't exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._path(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(name)
        temp_path = self._path_class(target_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _path(self, name: str):
        return self._path_class(self._root, name)


class ManagedFolder(Folder):
    """A folder owned by this instance, which must not exist yet. Only these can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._root):
            raise FileExistsError(path)

    def new_path(self) -> str:
        """Return a unique, unused path inside the folder."""
        return f"{self.location}/{uuid.uuid4().hex}"

    def remove(self, subfolder: str | None = None) -> None:
        """Recursively delete the folder, or only ``subfolder`` if given."""
        self._files.delete(self._path(subfolder) if subfolder else self._root, True)
