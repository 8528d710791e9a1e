"""Versioned output folders with atomic commits.

Each run of a job writes a new numbered version and marks it complete as its last step::

    published/v00000001/{thresholds.json, reports/..., _COMPLETE}
    published/v00000002/{reports/...}                  incomplete, ignored by readers

Readers only see complete versions. No output is overwritten or renamed, so a job can be interrupted
at any point and rerun, even on an object store. Different jobs may share a folder, but two runs of
the same job must not write to it concurrently. A hint file records the latest version, so streaming
jobs avoid listing a growing version history in every micro-batch.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jamcast.storage import files

STARTED_MARKER = "_STARTED"
COMPLETE_MARKER = "_COMPLETE"
LATEST_VERSION_HINT = "_NEWEST"
# Number of recent versions to probe by name before falling back to a directory listing.
RECENT_VERSIONS = 4
_VERSION_NAME = re.compile(r"v\d{8}")

# Versions committed or aborted by this run. Only these are eligible for deletion.
_own_versions: set[str] = set()


class MissingOutputError(FileNotFoundError):
    """Raised when a required output is missing from a folder."""


@dataclass(frozen=True)
class Version:
    """The tables and JSON files ("parts") written by one run."""

    spark: SparkSession
    root: str

    @property
    def name(self) -> str:
        """The version's directory name. Names sort chronologically."""
        return self.root.rpartition("/")[2]

    def path(self, part: str) -> str:
        """Return the path of a part."""
        return f"{self.root}/{part}"

    def has(self, part: str) -> bool:
        """Return whether the part exists."""
        return files.exists(self.spark, self.path(part))

    def write(self, part: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(part))
        return self.read(part, df.schema)

    def read(self, part: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.require(part))

    def write_json(self, part: str, value: object) -> None:
        """Write a small JSON document."""
        files.write_json(self.spark, self.path(part), value)

    def read_json(self, part: str):
        """Read a small JSON document."""
        return files.read_json(self.spark, self.require(part))

    def require(self, part: str) -> str:
        """Return the path of a part, raising ``MissingOutputError`` if it does not exist."""
        if not self.has(part):
            raise MissingOutputError(f"output '{part}' is missing from {self.root}")
        return self.path(part)


@dataclass(frozen=True)
class OutputFolder:
    """A folder of versions. A part is replaced by writing it again in a later version."""

    spark: SparkSession
    root: str

    @contextmanager
    def commit(self) -> Iterator[Version]:
        """Open the next version and commit it if the block exits without an error."""
        number = self._newest_number() + 1
        version = self.version(_format_version_name(number))
        files.create(self.spark, version.path(STARTED_MARKER))
        try:
            files.write_hint(self.spark, f"{self.root}/{LATEST_VERSION_HINT}", number)
            yield version
            files.create(self.spark, version.path(COMPLETE_MARKER))
        finally:
            _own_versions.add(version.root)

    def version(self, name: str) -> Version:
        """Return the version with the given name."""
        return Version(self.spark, f"{self.root}/{name}")

    def versions(self, part: str) -> Iterator[Version]:
        """Yield the committed versions that contain the part, newest first."""
        for name in self._newest_first():
            version = self.version(name)
            if version.has(part) and version.has(COMPLETE_MARKER):
                yield version

    def find(self, part: str) -> Version | None:
        """Return the latest committed version that contains the part, or ``None``."""
        return next(self.versions(part), None)

    def latest(self, part: str) -> Version:
        """Return the latest committed version that contains the part, or raise ``MissingOutputError``."""
        version = self.find(part)
        if version is None:
            raise MissingOutputError(
                f"output '{part}' was never published in {self.root}"
            )
        return version

    def names(self) -> list[str]:
        """List all version names, including uncommitted ones, oldest first."""
        return list(
            filter(_VERSION_NAME.fullmatch, files.list_dir(self.spark, self.root))
        )

    def expire(self, paths: Iterable[str]) -> list[str]:
        """Delete the given versions or parts if this run wrote them, and return the skipped paths."""
        skipped_paths = []
        for path in paths:
            name, _, part = path.partition("/")
            version = self.version(name)
            if version.root not in _own_versions:
                skipped_paths.append(path)
            elif part:
                files.remove(self.spark, version.path(part))
            else:
                files.remove(self.spark, version.root)
                _own_versions.remove(version.root)
        return skipped_paths

    def _newest_number(self) -> int:
        number = files.read_hint(self.spark, f"{self.root}/{LATEST_VERSION_HINT}")
        if number is None:
            return max((int(name[1:]) for name in self.names()), default=0)
        while self.version(_format_version_name(number + 1)).has(STARTED_MARKER):
            number += 1
        return number

    def _newest_first(self) -> Iterator[str]:
        latest = self._newest_number()
        cutoff = max(latest - RECENT_VERSIONS, 0)
        yield from map(_format_version_name, range(latest, cutoff, -1))
        if cutoff:
            yield from (
                name
                for name in reversed(self.names())
                if name <= _format_version_name(cutoff)
            )


def _format_version_name(number: int) -> str:
    return f"v{number:08d}"
