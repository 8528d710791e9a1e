"""Incremental tables in an output folder: append-only logs deduplicated by key, and upsert tables.

Each commit includes a small JSON manifest of the table's Parquet directories, so a micro-batch need
not open earlier versions. Directories that hold more than one batch are *sorted runs*: their files
cover disjoint key ranges, which lets key lookups prune files.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number
from pyspark.sql.types import StructType

from jamcast.operators.joins import semi_join_keys
from jamcast.storage import files
from jamcast.storage.outputs import OutputFolder, Version
from jamcast.storage.scratch import (
    MeasuredFrame,
    checkpoint_with_metrics,
    estimate_size_bytes,
)

MANIFEST_SUFFIX = ".table.json"
RANGES_FILE = "_key_ranges.json"

# Number of same-level log segments compacted into one segment of the next level. Manifest size and
# write amplification therefore both grow logarithmically with the number of batches.
SEGMENTS_PER_MERGE = 16
MAX_CHANGE_SETS = 32
TARGET_FILE_BYTES = 256 << 20
# Target in-memory bytes per sort task. One task sorts each file, whose rows are far larger in memory than on disk.
SORTED_BYTES = 256 << 20
# Rewrite the base snapshot once the changed rows reach this fraction of the table.
REWRITE_THRESHOLD_RATIO = 0.2
# Skip file pruning above this many keys, since nearly every file would match anyway.
MAX_KEYS_FOR_PRUNING = 100_000


@dataclass(frozen=True)
class StoredTable:
    """Base class for append-only logs and upsert tables."""

    folder: OutputFolder
    name: str
    key: str

    @staticmethod
    def listed_in(folder: OutputFolder, manifest_file: str) -> Self:
        """Return the table described by a manifest file in the folder."""
        manifest = folder.latest(manifest_file).read_json(manifest_file)
        table_cls = AppendOnlyLog if "segments" in manifest else KeyedTable
        return table_cls(
            folder, manifest_file.removesuffix(MANIFEST_SUFFIX), manifest["key"]
        )

    def exists(self) -> bool:
        """Return whether the table has been committed, even if it is empty."""
        return self.folder.find(self._list_file) is not None

    @property
    def parts(self) -> tuple[str, ...]:
        """The part names under which a version may store this table's rows."""
        return self.name, f"{self.name}_changes", f"{self.name}_merged"

    @property
    def _list_file(self) -> str:
        return self.name + MANIFEST_SUFFIX

    def _contents(self) -> dict:
        return self.folder.latest(self._list_file).read_json(self._list_file)

    def _record(self, version: Version, schema: StructType, **manifest: object) -> None:
        version.write_json(
            self._list_file, {"schema": schema.jsonValue(), "key": self.key, **manifest}
        )

    def _scan(self, manifest: dict, paths: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*[f"{self.folder.root}/{path}" for path in paths])

    def _write_run(
        self,
        version: Version,
        part: str,
        rows: DataFrame,
        sources: Sequence[str] = (),
        size_bytes: int = 0,
    ) -> DataFrame:
        """Write rows as a sorted run and record the key range of each file.

        If ``sources`` paths are given, their on-disk and in-memory sizes determine the file count.
        A measured ``size_bytes`` takes precedence if it exceeds ``SORTED_BYTES``.
        """
        file_count = [self._file_count(rows.schema, sources)] if sources else []
        if size_bytes > SORTED_BYTES:
            file_count = [
                max(
                    size_bytes // SORTED_BYTES + 1,
                    self.folder.spark.sparkContext.defaultParallelism,
                )
            ]
        stored_df = version.write(
            part,
            rows.repartitionByRange(*file_count, self.key).sortWithinPartitions(
                self.key
            ),
        )
        by_file = stored_df.where(isnotnull(self.key)).groupBy("_metadata.file_name")
        version.write_json(
            f"{part}/{RANGES_FILE}",
            by_file.agg(F.min(self.key), F.max(self.key)).collect(),
        )
        return stored_df

    def _file_count(self, schema: StructType, sources: Sequence[str]) -> int:
        spark = self.folder.spark
        paths = [f"{self.folder.root}/{path}" for path in sources]
        disk_bytes = sum(files.total_size(spark, path) for path in paths)
        memory_bytes = estimate_size_bytes(spark.read.schema(schema).parquet(*paths))
        return max(disk_bytes // TARGET_FILE_BYTES, memory_bytes // SORTED_BYTES) + 1

    def _sorted_keys(self, keys: MeasuredFrame) -> list | None:
        if keys.rows > MAX_KEYS_FOR_PRUNING:
            return None
        return sorted(
            keys.frame.select(self.key).dropna().toArrow()[self.key].to_pylist()
        )

    def _files_with(self, run_path: str, keys: list | None) -> list[str]:
        """Return the run's files that may contain any of the sorted ``keys``, or the whole run for ``None``."""
        if keys is None:
            return [run_path]
        key_ranges = files.read_json(
            self.folder.spark, f"{self.folder.root}/{run_path}/{RANGES_FILE}"
        )
        candidates = [
            (name, bisect_left(keys, low), high) for name, low, high in key_ranges
        ]
        return [
            f"{run_path}/{name}"
            for name, index, high in candidates
            if index < len(keys) and keys[index] <= high
        ]


class AppendOnlyLog(StoredTable):
    """An append-only table in which each integer key belongs to a single batch.

    The log itself is the deduplication state, so duplicates are detected however late they arrive.
    Checking a batch reads only the segments and files that overlap its key range.
    """

    def read(self) -> DataFrame:
        """Read all committed rows."""
        manifest = self._contents()
        return self._scan(
            manifest, [segment["path"] for segment in manifest["segments"]]
        )

    def paths(self) -> list[str]:
        """Return the directories that contain the committed rows."""
        return [segment["path"] for segment in self._contents()["segments"]]

    def sharing_keys(self, batch: MeasuredFrame) -> DataFrame:
        """Return the committed rows whose key occurs in a batch from ``prepare_log_batch``."""
        manifest = self._contents()
        low = batch.figures["low"]
        high = batch.figures["high"]
        segments = self._overlapping(manifest, batch)
        keys = (
            self._sorted_keys(batch)
            if any(segment["level"] for segment in segments)
            else None
        )
        paths = [
            path
            for seg in segments
            for path in self._files_with(seg["path"], keys if seg["level"] else None)
        ]
        return semi_join_keys(
            self._scan(manifest, paths).where(col(self.key).between(low, high)),
            batch,
            self.key,
        )

    def unseen(self, batch: MeasuredFrame) -> MeasuredFrame:
        """Filter a batch from ``prepare_log_batch`` to the rows whose key is not yet in the log."""
        if not self.exists() or not self._overlapping(self._contents(), batch):
            return batch
        new_df = batch.frame.join(self.sharing_keys(batch), self.key, "left_anti")
        return _checkpoint_with_key_range(new_df.select(batch.frame.columns), self.key)

    def append(
        self, version: Version, rows: DataFrame, *source_batches: MeasuredFrame
    ) -> None:
        """Append rows when ``version`` commits. Their keys must come from ``source_batches``."""
        manifest = self._contents() if self.exists() else {"segments": []}
        segments = manifest["segments"]
        if bounds := [
            batch.figures[bound]
            for batch in source_batches
            if batch.rows
            for bound in ("low", "high")
        ]:
            version.write(self.name, rows)
            segments.append(
                {
                    "path": f"{version.name}/{self.name}",
                    "low": min(bounds),
                    "high": max(bounds),
                    "level": 0,
                }
            )
        levels = [segment["level"] for segment in segments]
        if full_levels := [
            level for level in levels if levels.count(level) >= SEGMENTS_PER_MERGE
        ]:
            merged = self._merge(
                version,
                manifest,
                [seg for seg in segments if seg["level"] == max(full_levels)],
            )
            segments = [
                *[seg for seg in segments if seg["level"] != max(full_levels)],
                merged,
            ]
        self._record(version, rows.schema, segments=segments)

    def restart(self, version: Version, schema: StructType) -> None:
        """Truncate the log when ``version`` commits."""
        self._record(version, schema, segments=[])

    def compact(self, version: Version) -> None:
        """Compact all segments into one sorted run when ``version`` commits."""
        manifest = self._contents()
        segments = manifest["segments"]
        if len(segments) > 1:
            segments = [self._merge(version, manifest, segments)]
        self._record(
            version, StructType.fromJson(manifest["schema"]), segments=segments
        )

    def _merge(self, version: Version, manifest: dict, segments: list[dict]) -> dict:
        part = f"{self.name}_merged"
        paths = [segment["path"] for segment in segments]
        self._write_run(version, part, self._scan(manifest, paths), paths)
        return {
            "path": f"{version.name}/{part}",
            "low": min(segment["low"] for segment in segments),
            "high": max(segment["high"] for segment in segments),
            "level": max(segment["level"] for segment in segments) + 1,
        }

    @staticmethod
    def _overlapping(manifest: dict, batch: MeasuredFrame) -> list[dict]:
        low = batch.figures["low"]
        high = batch.figures["high"]
        return [
            seg
            for seg in manifest["segments"]
            if batch.rows and seg["low"] <= high and low <= seg["high"]
        ]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, stored as a sorted base snapshot plus change sets.

    An upsert writes only the changed rows. Change sets are periodically compacted into a sorted
    run, and the snapshot is rewritten only once that run has grown large.
    """

    def read(self, keys: MeasuredFrame | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered to the given ``keys``."""
        manifest = self._contents()
        sorted_keys = self._sorted_keys(keys) if keys else None

        def scan(runs: list[str], change_sets: Sequence[str] = ()) -> DataFrame:
            paths = [
                path for run in runs for path in self._files_with(run, sorted_keys)
            ]
            rows = self._scan(manifest, [*paths, *change_sets]).withColumn(
                "_file", col("_metadata.file_path")
            )
            if sorted_keys:
                rows = rows.where(
                    col(self.key).between(sorted_keys[0], sorted_keys[-1])
                )
            return semi_join_keys(rows, keys, self.key) if keys else rows

        snapshot_df = scan([manifest["full_copy"]]).drop("_file")
        if not manifest["merged"] and not manifest["changes"]:
            return snapshot_df
        return self._overlay(
            snapshot_df, self._newest(scan(manifest["merged"], manifest["changes"]))
        )

    def paths(self) -> list[str]:
        """Return the directories that contain the committed rows."""
        manifest = self._contents()
        return [manifest["full_copy"], *manifest["merged"], *manifest["changes"]]

    def replace(
        self,
        version: Version,
        rows: DataFrame,
        sources: Sequence[str] = (),
        size_bytes: int = 0,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` when ``version`` commits. Return the stored rows."""
        stored_df = self._write_run(version, self.name, rows, sources, size_bytes)
        self._record(
            version,
            rows.schema,
            full_copy=f"{version.name}/{self.name}",
            merged=[],
            changes=[],
        )
        return stored_df

    def upsert(self, version: Version, rows: DataFrame) -> DataFrame:
        """Insert or replace ``rows`` by key when ``version`` commits. Return the stored rows."""
        manifest = self._contents()
        stored_df = version.write(f"{self.name}_changes", rows)
        merged = manifest["merged"]
        changes = [*manifest["changes"], f"{version.name}/{self.name}_changes"]
        if len(changes) > MAX_CHANGE_SETS:
            changes_df = self._scan(manifest, merged + changes).withColumn(
                "_file", col("_metadata.file_path")
            )
            latest_df = self._write_run(
                version,
                f"{self.name}_merged",
                self._newest(changes_df),
                merged + changes,
            )
            merged = [f"{version.name}/{self.name}_merged"]
            changes = []
            snapshot_df = self._scan(manifest, [manifest["full_copy"]])
            if latest_df.count() >= REWRITE_THRESHOLD_RATIO * snapshot_df.count():
                self.replace(
                    version,
                    self._overlay(snapshot_df, latest_df),
                    [manifest["full_copy"], *merged],
                )
                return stored_df
        self._record(
            version,
            rows.schema,
            full_copy=manifest["full_copy"],
            merged=merged,
            changes=changes,
        )
        return stored_df

    def compact(self, version: Version) -> None:
        """Compact all changes into a new base snapshot when ``version`` commits."""
        if len(paths := self.paths()) > 1:
            self.replace(version, self.read(), paths)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        # Version directories sort chronologically, so the greatest file path holds a key's latest row.
        recency_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_file"))
        )
        return (
            changes_df.withColumn("_age", recency_rank)
            .where("_age = 1")
            .drop("_age", "_file")
        )

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes.select(self.key), self.key, "left_anti")
        return unchanged_df.unionByName(changes).select(rows.columns)


def prepare_log_batch(rows: DataFrame, key: str) -> MeasuredFrame:
    """Deduplicate incoming rows by key and checkpoint them, recording their key range."""
    return _checkpoint_with_key_range(rows.dropDuplicates([key]), key)


def _checkpoint_with_key_range(rows: DataFrame, key: str) -> MeasuredFrame:
    return checkpoint_with_metrics(rows, low=F.min(key), high=F.max(key))
