"""File system operations that DataFrame readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on one of the session's Hadoop file systems. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._path(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return (
            self._fs.getContentSummary(self._root).getLength() if self.exists() else 0
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/*.parquet``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name among direct children matching a glob pattern, or None."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def first_data_file(self) -> str | None:
        """Search recursively for any file that Spark would read and return its name, or None if there is none."""
        if not self.exists():
            return None
        pending_dirs = [self._root]
        while pending_dirs:
            for status in self._fs.listStatus(pending_dirs.pop()):
                name = status.getPath().getName()
                if name.startswith(("_", ".")):
                    continue
                if status.isFile():
                    return name
                pending_dirs.append(status.getPath())
        return None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._path(name)} was written by another job")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a subdirectory with a name that is unique across runs."""
        path = self._path(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(path)
        return OwnFolder(self._fs, path)

    def _path(self, name: str):
        return self._path_class(self._root, name)


class OwnFolder:
    """A directory created by this run. These are the only paths that this library can delete."""

    def __init__(self, file_system, path):
        self._fs = file_system
        self._path = path
        self.path: str = path.toString()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._fs.deleteOnExit(self._path)
