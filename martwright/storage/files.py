"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared cluster storage, used for listings and small marker files. Table data goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Return ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        return self.read_bytes(self._system.getFileStatus(self._path).getLen()).decode()

    def read_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of this file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a new file in this folder, so readers never see a partial write."""
        temp_file = self / f"_{uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._system.rename(temp_file._path, target._path):
            raise FileExistsError(f"{target} was written by another run")


class OwnedFolder(SharedPath):
    """A uniquely named folder created by this run. These are the only folders the library deletes."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, *, temporary: bool
    ):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._system.mkdirs(self._path)
        if temporary:
            self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
