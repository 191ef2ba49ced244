"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

import time
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._created: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._files.isFile(self._at(""))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern relative to this directory."""
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or ()
        )

    def last(self, pattern: str) -> str | None:
        """Return the name of the last glob match, if any, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def date_in_order(self, pattern: str) -> None:
        """Set increasing modification times on matching files so that file streams read them in path order."""
        paths, now = self.glob(pattern), int(time.time())
        for mtime_seconds, path in enumerate(paths, now - len(paths)):
            self._files.setTimes(self._hadoop_path(path), 1000 * mtime_seconds, -1)

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, destination: str) -> None:
        """Rename a path within this directory, failing if the destination exists."""
        if self.has(destination):
            raise FileExistsError(self / destination)
        if not self._files.rename(self._at(source), self._at(destination)):
            raise OSError(f"could not move {self / source} to {self / destination}")
        if self.created(source):
            self._created.remove(source)
            self._created.add(destination)

    def create(self, name: str) -> str:
        """Create an empty subdirectory and return its path. `discard` only deletes directories created this way."""
        if self.has(name):
            raise FileExistsError(self / name)
        self._files.mkdirs(self._at(name))
        self._created.add(name)
        return self / name

    def created(self, name: str) -> bool:
        """Return whether this instance created the subdirectory."""
        return name in self._created

    def discard(self, name: str, *, on_exit: bool = False) -> None:
        """Delete a subdirectory made by `create`, either immediately or on application exit."""
        if not self.created(name):
            raise PermissionError(f"{self / name} was not created in this run")
        self._created.remove(name)
        if on_exit:
            self._files.deleteOnExit(self._at(name))
        else:
            self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self / name)
