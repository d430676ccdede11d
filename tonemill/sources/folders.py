"""Directory utilities and atomic writes for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

from tonemill.errors import TonemillError

_NUMBER_DIGITS = 10


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any process."""
        return self._files.makeQualified(self._at()).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        self._files.mkdirs(self._at())

    def _matches(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or []

    def names(self, pattern: str = "*") -> list[str]:
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's URI and size, skipping directories that Spark treats as hidden."""
        pending = list(self._matches(""))
        while pending:
            status = pending.pop()
            if status.isFile():
                yield status.getPath().toUri().toString(), status.getLen()
                continue
            for child in self._files.listStatus(status.getPath()):
                if child.isFile() or not child.getPath().getName().startswith(
                    ("_", ".")
                ):
                    pending.append(child)

    def date_in_name_order(self, pattern: str) -> None:
        """Set modification times so that a file stream reads the matching files in name order."""
        matches = self._matches(pattern)
        latest_mtime = max(
            (status.getModificationTime() for status in matches), default=0
        )
        for offset_ms, status in enumerate(matches, 1 - len(matches)):
            self._files.setTimes(status.getPath(), latest_mtime + offset_ms, -1)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._at()).getLength()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file."""

        def write_file(path: str) -> None:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

        self.move(self.stage(write_file), name)

    def stage(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new staging path hidden from Spark readers, and return the path's name."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        return staging_name

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise TonemillError(f"Could not add {new_name} to {self.path}")


class NumberedFolders:
    """Sequential ``<label>=<number>`` subdirectories, committed atomically by one writer at a time.

    Spark reads them as a regular partitioned table. The directory is listed once; later lookups only
    check whether the next number exists.
    """

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.folder = Folder(spark, path)
        self._label = label
        self._count: int | None = None

    def _name(self, number: int) -> str:
        return f"{self._label}={number:0{_NUMBER_DIGITS}d}"

    def path_of(self, number: int) -> str:
        return f"{self.folder.path}/{self._name(number)}"

    def latest(self) -> int | None:
        if self._count is None:
            latest_name = self.folder.last_name(
                f"{self._label}={'[0-9]' * _NUMBER_DIGITS}"
            )
            self._count = int(latest_name[-_NUMBER_DIGITS:]) + 1 if latest_name else 0
        while self.folder.exists(self._name(self._count)):
            self._count += 1
        return self._count - 1 if self._count else None

    def add(self, write_fn: Callable[[str], None]) -> int:
        staging_name = self.folder.stage(write_fn)
        latest = self.latest()
        number = 0 if latest is None else latest + 1
        self.folder.move(staging_name, self._name(number))
        return number
