"""Lightweight file operations on any Hadoop file system that Spark is configured for."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)

    @property
    def uri(self) -> str:
        """The directory's absolute, percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    @property
    def location(self) -> str:
        """The directory's absolute, unescaped path, including its scheme."""
        return self._root.toString()

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory is missing."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._fs.exists(self._new_path(self._root, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of the relative path ``name``."""
        return self._fs.getContentSummary(self._new_path(self._root, name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file via a temporary file, so readers never see a partial write."""
        stream = self._fs.create(self._new_path(self._root, f"{name}.draft"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file to the relative path ``new_name``, creating parent directories as needed."""
        target = self._new_path(self._root, new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._new_path(self._root, name), target):
            raise OSError(f"Could not create {new_name} in {self.uri}")
