"""Small files and listings on any file system that the Spark session can open.

Data is always read and written by Spark jobs. This module only handles what lies around it: listings of one folder
and the records that say which data files make up a finished result.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """One name in a folder."""

    name: str
    is_folder: bool
    size: int
    modified: int


class Location:
    """A file or folder, reached through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str, system=None):
        self.spark, self.uri = spark, uri.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = system or self._path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}", self._system)

    @staticmethod
    def _entry(status) -> Entry:
        return Entry(status.getPath().getName(), status.isDirectory(), status.getLen(), status.getModificationTime())

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    def entry(self) -> Entry | None:
        """What lies here; None if nothing does."""
        return self._entry(self._system.getFileStatus(self._path)) if self._system.exists(self._path) else None

    def entries(self) -> list[Entry]:
        """The names directly in this folder, sorted; none if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted((self._entry(s) for s in self._system.listStatus(self._path)), key=lambda e: e.name)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Add a new file to this folder. It appears under its name only when it is complete."""
        unfinished = (self / f".{name}.unfinished")._path
        stream = self._system.create(unfinished, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(unfinished, (self / name)._path):
            raise OSError(f"could not create {self.uri}/{name}")


class OwnFolder(Location):
    """A folder with a new random name. Since no one else can have put anything there, it may be removed again."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._path, True)


class CommitLog:
    """Numbered JSON records in a folder, each written after the data that it describes.

    A record is never changed or replaced, so readers always see whole ones, and two writers cannot undo each other's.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def _names(self) -> list[str]:
        return [e.name for e in self.folder.entries() if e.name.endswith(".json") and e.name[0].isdigit()]

    def append(self, record: dict) -> None:
        names = self._names()
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        self.folder.create(f"{number:012d}-{uuid.uuid4().hex[:8]}.json", json.dumps(record, indent=1, sort_keys=True))

    def newest_first(self):
        """The records, read one by one as they are asked for."""
        return (json.loads((self.folder / name).read_text()) for name in reversed(self._names()))
