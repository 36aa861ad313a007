"""Lightweight file operations on any Hadoop-compatible file system."""

import threading
import uuid
from contextlib import ExitStack

from pyspark.sql import SparkSession

# Serialize renames because, unlike HDFS, a local file system lets a rename overwrite its target.
_RENAME_LOCK = threading.Lock()


class HadoopFileSystem:
    """Wrapper for the file system containing ``root``. For metadata and marker files only; use Spark for data I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, skipping hidden entries as Spark's readers do."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(
        self, parent: str, prefix: str, cleanup: ExitStack | None = None
    ) -> str:
        """Create a uniquely named directory, deleted by ``cleanup`` or on application exit. ``parent`` is kept."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        if cleanup is None:
            self._system.deleteOnExit(self._path(path))
        else:
            cleanup.callback(self._system.delete, self._path(path), True)
        return path

    def move(self, source: str, target: str) -> None:
        """Atomically rename a file or directory without overwriting an existing target."""
        destination = self._path(target)
        if not self._system.exists(destination.getParent()):
            self._system.mkdirs(destination.getParent())
        with _RENAME_LOCK:
            if not self._system.exists(destination) and self._system.rename(
                self._path(source), destination
            ):
                return
        raise (
            FileExistsError(target)
            if self.exists(target)
            else OSError(f"could not move {source} to {target}")
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
