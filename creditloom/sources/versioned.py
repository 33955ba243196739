"""Incrementally updated tables, stored as numbered Parquet directories.

Committed data is immutable: each update writes a new directory, which becomes visible only once Spark
has written its success marker. A job that fails at any point therefore leaves the previous state readable,
even on object stores. Each table supports one writer at a time.

Updates never delete data, as readers may still be using an older directory. Use each table's ``superseded``
method, rather than file age, to find the directories that are no longer needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.ownership import write_own
from creditloom.sources.parquet import read_folders, write_parquet
from creditloom.sources.storage import (
    join_path,
    exists,
    get_commit_time,
    make_empty_file,
    matching,
    size_in_bytes,
)

# Reduces rows to one per key. The result must not depend on how the rows were batched.
CombineFn = Callable[[DataFrame], DataFrame]

MAX_PUSHDOWN_KEYS = 1_000


class NumberedFolders:
    """Sequentially written directories: ``<location>/000000``, ``<location>/000001`` and so on."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema

    def folder(self, version: int) -> str:
        return join_path(self.location, f"{version:06d}")

    def finished(self) -> list[int]:
        """Return the committed version numbers. Only the last directory written can be uncommitted."""
        names = [
            path.rpartition("/")[2]
            for path in matching(self.spark, join_path(self.location, "[0-9]*"))
        ]
        versions = sorted(int(name) for name in names if name.isdigit())
        while (
            versions and get_commit_time(self.spark, self.folder(versions[-1])) is None
        ):
            versions.pop()
        return versions

    def next_number(self) -> int:
        """Return the next version number. An uncommitted directory with that number will be overwritten."""
        return max(self.finished(), default=-1) + 1

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read directories as one DataFrame. With no paths, return an empty one if the schema is declared."""
        if self.schema is not None:
            return read_folders(self.spark, paths, self.schema)
        if not paths:
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        return self.spark.read.parquet(*paths)


class VersionedTable(NumberedFolders):
    """A table that stores each version as a full snapshot. Suitable for small tables."""

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays pinned to that version after later writes."""
        return self.scan([self.folder(version) for version in self.finished()[-1:]])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and return it."""
        return write_parquet(rows, self.folder(self.next_number()))

    def superseded(self) -> list[str]:
        """Return the directories of all earlier versions."""
        return [self.folder(version) for version in self.finished()[:-1]]


class VersionEntry(NamedTuple):
    """A partition or marker file in a version directory."""

    version: int
    value: str
    path: str


class PartitionedTable(NumberedFolders):
    """A table in which each version stores only the partitions affected by its batch.

    The partition column must have low cardinality and non-null, path-safe values, such as periods.
    A named version stays readable after later writes, until :meth:`retire` expires it.
    """

    # Empty marker files in a version directory: one names the version, the other expires all earlier versions.
    NAME_PREFIX, OLDEST_KEPT = "_name-", "_oldest-kept"

    def __init__(
        self, spark: SparkSession, location: str, schema: str, partition_column: str
    ) -> None:
        super().__init__(spark, location, schema)
        self.partition_column = partition_column

    def partitions(self, version: int | None = None) -> dict[str, str]:
        """Map each partition value to its directory as of ``version``, which defaults to the current one."""
        return self._newest(self._all_partitions(), version)

    def read(self, name: str | None = None) -> DataFrame:
        """Read the current version, or a named one."""
        version = None if name is None else self.named_versions().get(name)
        if name is not None and version is None:
            raise FileNotFoundError(
                f"no version named {name} is kept at {self.location}"
            )
        return self.scan(list(self.partitions(version).values()))

    def merge(
        self, changes: DataFrame, combine: CombineFn, name: str | None = None
    ) -> None:
        """Atomically rewrite the partitions affected by ``changes``, without reading any others.

        If ``name`` is given, it is assigned to the new version, even if an earlier version already has it.
        """
        partition_paths = self.partitions()
        partition_col = F.col(self.partition_column)
        affected = (
            changes.select(partition_col)
            .distinct()
            .where(partition_col.isin(*partition_paths))
            .collect()
        )
        current_df = self.scan([partition_paths[value] for (value,) in affected])
        merged_df = combine(current_df.unionByName(changes)).withColumn(
            "part", partition_col
        )
        version_dir = self.folder(self.next_number())
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        write_own(
            merged_df.hint("rebalance", "part"), version_dir, partition_by=["part"]
        )
        if name is not None:
            make_empty_file(self.spark, join_path(version_dir, self.NAME_PREFIX + name))

    def named_versions(self) -> dict[str, int]:
        """Map the name of each unexpired named version to its number, oldest first."""
        oldest = max(
            (version for version, _, _ in self._entries(self.OLDEST_KEPT)), default=0
        )
        latest = {
            name: version
            for version, name, _ in self._entries(self.NAME_PREFIX)
            if version >= oldest
        }
        return {name: latest[name] for name in sorted(latest, key=latest.get)}

    def retire(self, keep: int) -> None:
        """Atomically expire all but the latest ``keep`` named versions."""
        if keep < 1:
            raise ValueError("at least one version has to be kept")
        versions = list(self.named_versions().values())
        if len(versions) > keep:
            make_empty_file(
                self.spark, join_path(self.folder(versions[-keep]), self.OLDEST_KEPT)
            )

    def superseded(self) -> list[str]:
        """Return the partition directories not referenced by the current version or any named version."""
        partitions = self._all_partitions()
        live_versions = [None, *self.named_versions().values()]
        referenced = {
            path
            for version in live_versions
            for path in self._newest(partitions, version).values()
        }
        return [path for _, _, path in partitions if path not in referenced]

    def emptied(self) -> list[str]:
        """Return the directories of earlier versions that contain no partitions or active markers."""
        retained = {
            version
            for version, _, _ in self._all_partitions()
            + self._entries(self.OLDEST_KEPT)[-1:]
        }
        retained.update(self.named_versions().values())
        return [
            self.folder(version)
            for version in self.finished()[:-1]
            if version not in retained
        ]

    def _all_partitions(self) -> list[VersionEntry]:
        next_version = self.next_number()
        return [
            entry for entry in self._entries("part=") if entry.version < next_version
        ]

    def _entries(self, prefix: str) -> list[VersionEntry]:
        """List the entries starting with ``prefix`` in all version directories, oldest version first."""
        paths = matching(self.spark, join_path(self.location, "[0-9]*", f"{prefix}*"))
        parsed = ((path, *path.rsplit("/", 2)[1:]) for path in paths)
        return sorted(
            VersionEntry(int(version), name.removeprefix(prefix), path)
            for path, version, name in parsed
        )

    @staticmethod
    def _newest(
        partitions: Sequence[VersionEntry], version: int | None
    ) -> dict[str, str]:
        return {
            entry.value: entry.path
            for entry in partitions
            if version is None or entry.version <= version
        }


class Segment(NamedTuple):
    """A directory containing batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return (
            f"{self.first:06d}"
            if self.first == self.last
            else f"{self.first:06d}-{self.last:06d}"
        )


class BatchLog:
    """An append-only table that commits each batch ID exactly once, at a cost proportional to the batch size.

    Each batch is a new segment. Once ``MERGE_AT`` or more of the newest segments total at least twice the size of
    the oldest of them, they are compacted into one. Write and read amplification therefore grow logarithmically
    with table size. The writer lists the location once and then tracks its own writes in memory.
    """

    MERGE_AT = 8

    def __init__(
        self, spark: SparkSession, location: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self._files = NumberedFolders(spark, location, schema)
        self._written: dict[Segment, int] = {}

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append a batch (the next by default) unless it is a replay of the last one. Return the stored batch."""
        expected = self.next_batch()
        batch = expected if batch is None else batch
        if batch >= expected:
            written_df = self._write(rows, Segment(batch, batch))
        elif batch == expected - 1:
            # A replayed micro-batch must still be computed, or the streaming state would not advance.
            rows.write.format("noop").mode("overwrite").save()
            written_df = self._scan([Segment(batch, batch)])
        else:
            raise FileExistsError(
                f"{self.location} is already past batch {batch}; was its stream's checkpoint lost?"
            )
        self._merge_newest()
        return written_df

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``, superseding all previous batches."""
        self._write(rows, Segment(0, self.next_batch()))

    def compact(self) -> None:
        """Compact all segments into one. Readers use the existing segments until it is committed."""
        segments = self.segments()
        if len(segments) > 1:
            self._write(self._combined(segments), Segment(0, segments[-1].last))

    def read(self) -> DataFrame:
        """Read a snapshot of all rows. Later batches do not affect the returned DataFrame."""
        return self._combined(self.segments())

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed one."""
        return max((segment.last for segment in self.segments()), default=-1) + 1

    def segments(self) -> list[Segment]:
        """Return the committed segments that together cover every batch exactly once, oldest first."""
        if self._written and not self._has_moved_on(max(self._written).last + 1):
            return list(self._written)
        self._written = {}
        active: list[Segment] = []
        for segment in sorted(
            self._listed(), key=lambda segment: (-segment.last, segment.first)
        ):
            is_needed = not active or segment.last < active[-1].first
            if (
                is_needed
                and get_commit_time(self.spark, self._folder(segment)) is not None
            ):
                active.append(segment)
        return active[::-1]

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, except the last batch's, which a restart may need."""
        active = set(self.segments())
        last = self.next_batch() - 1
        return [
            self._folder(segment)
            for segment in self._listed()
            if segment not in active and segment.last < last
        ]

    def _combined(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan(segments)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance")

    def _merge_newest(self) -> None:
        segments, sizes = zip(*self._sizes().items())
        for start in range(len(segments) - self.MERGE_AT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._write(
                    self._combined(segments[start:]),
                    Segment(segments[start].first, segments[-1].last),
                )
                return

    def _write(self, rows: DataFrame, segment: Segment) -> DataFrame:
        earlier_sizes = {
            other: size
            for other, size in self._sizes().items()
            if other.last < segment.first
        }
        written_df = write_own(self._laid_out(rows), self._folder(segment))
        self._written = earlier_sizes | {
            segment: size_in_bytes(self.spark, self._folder(segment))
        }
        return written_df

    def _sizes(self) -> dict[Segment, int]:
        return {
            segment: self._written.get(segment)
            or size_in_bytes(self.spark, self._folder(segment))
            for segment in self.segments()
        }

    def _has_moved_on(self, batch: int) -> bool:
        """Return whether another writer has modified the table since this instance's last write."""
        candidates = {
            Segment(batch, batch),
            Segment(0, batch),
            Segment(0, batch - 1),
        } - self._written.keys()
        is_cleaned_up = not exists(self.spark, self._folder(max(self._written)))
        return is_cleaned_up or any(
            exists(self.spark, self._folder(segment)) for segment in candidates
        )

    def _listed(self) -> list[Segment]:
        paths = matching(self.spark, join_path(self.location, "[0-9]*"))
        matches = filter(
            None, (re.fullmatch(r".*/([0-9]+)(?:-([0-9]+))?", path) for path in paths)
        )
        return sorted(
            Segment(int(match[1]), int(match[2] or match[1])) for match in matches
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        return self._files.scan([self._folder(segment) for segment in segments])

    def _folder(self, segment: Segment) -> str:
        return join_path(self.location, segment.name)


class UpsertTable(BatchLog):
    """A merge-on-read batch log that combines rows into one per key when read or compacted.

    Each batch must already be combined. If a non-null ``key`` column is given, rows that combine must share
    its value. The files are then sorted by that column, so that :meth:`lookup` skips most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None,
        combine: CombineFn,
        key: str | None = None,
    ) -> None:
        super().__init__(spark, location, schema)
        self.combine = combine
        self.key = key

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which should be materialized or cached."""
        return self.combine(
            filter_by_keys(self._scan(self.segments()), keys_df, self.key)
        )

    def _combined(self, segments: Sequence[Segment]) -> DataFrame:
        if len(segments) < 2:
            return self._scan(segments)
        if not self.key:
            return self.combine(self._scan(segments))
        # The oldest segment usually holds most of the table. Its rows need no shuffle if few have been updated.
        base = self._scan(segments[:1])
        delta = self._scan(segments[1:])
        unmatched, matched = (
            base.join(delta.select(self.key), self.key, how)
            for how in ("left_anti", "left_semi")
        )
        return unmatched.unionByName(self.combine(matched.unionByName(delta))).to(
            base.schema
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(self.key) if self.key else super()._laid_out(rows)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys_df``.

    A short key list is pushed down to the scan, which reads only the Parquet pages that may contain a match.
    A longer list would prune few pages, so a semi join is used instead.
    """
    keys = keys_df.select(key)
    collected_keys = keys.take(MAX_PUSHDOWN_KEYS + 1)
    if len(collected_keys) > MAX_PUSHDOWN_KEYS:
        return rows.join(keys, key, "left_semi")
    return rows.where(F.col(key).isin([value for (value,) in collected_keys]))


def find_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """Find superseded directories of the batch logs and partitioned tables at a location or in its subdirectories."""
    subdirs = {
        path.rpartition("/")[0]
        for path in matching(spark, join_path(location, "[a-z]*", "[0-9]*"))
    }
    # Trying both table types is safe: neither reports another type's directories as superseded.
    factories = (BatchLog, partial(PartitionedTable, schema="", partition_column=""))
    tables = [
        factory(spark, path)
        for path in [location, *sorted(subdirs)]
        for factory in factories
    ]
    return [path for table in tables for path in table.superseded()]
