"""A commit log of small, versioned JSON records on any file system Spark can write to."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer has already committed the same version."""


class Journal:
    """A log of job progress with versions 1, 2, 3, ...; the latest holds the current state.

    Each record is published atomically by writing a temporary file and renaming it.
    Adding a record is therefore the commit point for a unit of work.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its record, or ``(0, None)`` if the journal is empty."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._exists(n)
        )
        return version, self.read(version) if version else None

    def read(self, version: int) -> dict[str, Any]:
        """Read the record for ``version``."""
        stream = self._files.open(self._record(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, version: int, record: dict[str, Any]) -> None:
        """Commit ``record`` as ``version``, which must directly follow the latest version."""
        temp_path = self._path(f"{self._folder}/.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._exists(version) or not self._files.rename(
            temp_path, self._record(version)
        ):
            raise ConcurrentWriteError(f"{self._folder} already has a record {version}")

    def _record(self, version: int) -> Any:
        return self._path(f"{self._folder}/{version:010d}.json")

    def _exists(self, version: int) -> bool:
        return self._files.exists(self._record(version))
