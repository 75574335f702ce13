"""Directory access through the Hadoop FileSystem API, using the session's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. ``path`` is fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = input_path.getFileSystem(self._settings)
        self.path: str = self._fs.makeQualified(input_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry in this directory."""
        return f"{self.path.rstrip('/')}/{name}"

    def exists(self) -> bool:
        """Check whether the path exists and is a directory."""
        return self._fs.isDirectory(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._hadoop_path(self.path))
        # Fetch all paths as a single string to avoid several Py4J round trips per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        joined_paths = path_seq.mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def entries(self, subfolder: str) -> list[tuple[str, int | None]]:
        """Return (name, size) for each entry in a subdirectory. Size is None for directories."""
        statuses = self._fs.listStatus(self._hadoop_path(self.child(subfolder)))
        return [
            (s.getPath().getName(), None if s.isDirectory() else s.getLen())
            for s in statuses
        ]

    def size_of(self, name: str) -> int | None:
        """Return a file's size in bytes, or None if there is no such file."""
        file_path = self._hadoop_path(self.child(name))
        return (
            self._fs.getFileStatus(file_path).getLen()
            if self._fs.isFile(file_path)
            else None
        )

    def resolved_path(self) -> str:
        """Return the fully qualified path with mount points resolved. The directory must exist."""
        return self._fs.resolvePath(self._hadoop_path(self.path)).toString()

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the session's Hadoop properties under ``prefix``, with the prefix stripped."""
        return dict(self._settings.getPropsWithPrefix(prefix))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._hadoop_path(self.child(name)))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        target_path = self._hadoop_path(self.child(name))
        temp_path = self._hadoop_path(self.child(f".{uuid.uuid4().hex}.draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"could not create {self.child(name)}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path(self.path))
        self._fs.deleteOnExit(self._hadoop_path(self.path))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._hadoop_path(self.path), True)
        self._fs.cancelDeleteOnExit(self._hadoop_path(self.path))
