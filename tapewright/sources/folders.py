"""Read and write small metadata files on any file system the Spark session can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def path(self, child: str) -> str:
        """Return the fully qualified location of a path relative to this folder."""
        return f"{self.location}/{child}"

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._path(self.location))

    def names(self, child: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        path = self._path(self.path(child))
        if not self._files.isDirectory(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def read_text(self, child: str) -> str | None:
        """Return a file's content, or None if it doesn't exist."""
        path = self._path(self.path(child))
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, child: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._path(self.path(f"{child}.draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(self.path(child))):
            raise OSError(f"Could not write {self.path(child)}")
