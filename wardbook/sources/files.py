"""File utilities for any Hadoop-compatible storage, using the Spark session's credentials."""

from uuid import uuid4

from pyspark.sql import SparkSession

# ID columns compress far better with zstd than with Spark's default, Snappy.
COMPRESSION = "zstd"


class StoragePath:
    """A file or directory accessed through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in milliseconds since the Unix epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def move_to(self, location: str) -> None:
        """Move this file or directory within the same file system. The target must not exist."""
        target = StoragePath(self._spark, location)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(location)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists."""
        temp_file = StoragePath(self._spark, f"{self.location}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self.location)
