"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, such as ``file:///data/logs``."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def mounted_path(self) -> str | None:
        """The absolute path for Python file I/O, or None if the folder is not on a locally mounted file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the files and subfolders in this folder (non-recursive)."""
        return sorted(path.rpartition("/")[2] for path in self._paths(self._entries()))

    def file_names(self) -> list[str]:
        """Return the sorted names of the files in this folder (non-recursive)."""
        entries = self._entries()
        return sorted(
            path.rpartition("/")[2]
            for index, (path, status_text) in enumerate(
                zip(self._paths(entries), self._as_strings(entries))
            )
            if f"{path}; isDirectory=false" in status_text or entries[index].isFile()
        )

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return self._hadoop.io.IOUtils.readFullyToByteArray(stream).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target = self._child(name)
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target):
            raise OSError(f"Could not create {self.path}/{name}")

    def _entries(self):
        return self._fs.listStatus(self._path) if self.exists() else []

    def _paths(self, entries) -> list[str]:
        return (
            self._as_strings(self._hadoop.fs.FileUtil.stat2Paths(entries))
            if entries
            else []
        )

    def _as_strings(self, array) -> list[str]:
        """Fetch a Java array as strings in one Py4J round trip instead of several per element."""
        return (
            self.spark._jvm.scala.Predef.genericWrapArray(array)
            .mkString("\0")
            .split("\0")
            if array
            else []
        )

    def _child(self, name: str):
        return self._hadoop.fs.Path(f"{self.path}/{name}")


class StagingFolder(Folder):
    """A uniquely named staging folder that is owned by the current run and therefore safe to delete."""

    PREFIX = "_staged-"

    def __init__(self, parent: Folder):
        self.name = f"{self.PREFIX}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.create()

    def publish(self, name: str, path: str) -> None:
        """Move a staged file to ``path``, overwriting any existing file. Atomic where the file system supports it."""
        source = self._child(name)
        target = self._hadoop.fs.Path(path)
        if self._fs.getUri().getScheme() == "file":
            # Use the raw file system to skip Hadoop's checksum file, which any later edit would invalidate.
            if not self._fs.getRawFileSystem().rename(source, target):
                raise OSError(f"Could not write {path}")
        else:
            rename_options = self.spark.sparkContext._gateway.new_array(
                self._hadoop.fs.Options.Rename, 1
            )
            rename_options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
            context = self._hadoop.fs.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(source, target, rename_options)

    def hand_over(self, name: str) -> None:
        """Move a staged subfolder into the parent folder. Raise ``FileExistsError`` if the target exists."""
        target = self.parent() / name
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._child(name), target._path):
            raise OSError(f"Could not write {target.path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
