"""File operations missing from the DataFrame API, for any file system Spark can access."""

from __future__ import annotations

import uuid

from pyspark import SparkContext


class HadoopPath:
    """A file or directory path, resolved using Spark's Hadoop configuration."""

    def __init__(self, sc: SparkContext, path: str):
        jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = jvm_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        child = HadoopPath.__new__(HadoopPath)
        child._system, child._path = self._system, self._path.suffix(f"/{name}")
        return child

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def matching_names(self) -> list[str]:
        """Treat this path as a glob and return the names of matching files and directories."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory without overwriting an existing one."""
        tmp = self / f".{uuid.uuid4().hex}"
        target = self / name
        stream = self._system.create(tmp._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target._path) or not self._system.rename(
            tmp._path, target._path
        ):
            raise FileExistsError(f"{target} was written by another job")


class ManagedDirectory(HadoopPath):
    """A uniquely named directory created by this run. The library deletes no other kind of path."""

    def __init__(self, sc: SparkContext, parent: str, prefix: str):
        super().__init__(sc, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the directory, or only `child` if given."""
        self._system.delete((self / child if child else self)._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
