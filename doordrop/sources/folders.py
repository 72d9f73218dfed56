"""Basic file operations for jobs, on any Hadoop-compatible file system that Spark is configured to access."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder identified by a path or URI, such as ``/data/runs`` or ``s3a://bucket/runs``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def last_name(self) -> str | None:
        """Return the name of the last non-hidden entry in sort order, or ``None`` if there is none."""
        escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        file_system, pattern = (Folder(self.spark, escaped) / "[^.]*")._locate()
        # Glob results are sorted, so only the last one needs to be fetched from the JVM.
        entries = file_system.globStatus(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
        file_system, temp_path = (self / f".draft-{uuid4().hex}")._locate()
        _, target_path = (self / name)._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(target_path):
            raise FileExistsError(
                f"Another job has published {name} in {self.path} meanwhile."
            )
        if not file_system.rename(temp_path, target_path):
            raise OSError(f"Could not publish {name} in {self.path}.")

    def new_temporary(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder that is deleted on application exit, unless removed earlier."""
        folder = TemporaryFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)
        file_system, path = folder._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return folder

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A folder created by :meth:`Folder.new_temporary`. Only temporary folders are ever deleted."""

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
