"""Publish multiple Parquet tables atomically.

Spark commits one table at a time, but a load must update eleven at once. Each table's new files are therefore written
to a new directory under `data/`. They become visible only once the next numbered manifest, which lists every table's
directories, is created under `versions/`. Files are never overwritten or deleted, so failed runs are invisible
to readers and earlier versions remain readable.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillroll.operators.joins import null_safe_filter_join
from tillroll.operators.merge import prune_to_batch_keys
from tillroll.operators.reshape import union_all
from tillroll.runtime.files import Folder
from tillroll.runtime.scratch import save, scratch_path
from tillroll.runtime.session import run_concurrently
from tillroll.runtime.sizing import estimate_input_bytes, write_partitioned

# Target hash bucket size for upserted tables. A table is rebucketed when its buckets reach four times this size.
BUCKET_BYTES = 128 << 20

# The manifest lists every bucket directory, so very large tables use larger buckets rather than more of them.
MAX_BUCKETS = 16_384

_RUN_FOLDER = re.compile(r"/data/[^/]+/[0-9]{8}-[0-9a-f]{32}(/|$)")
_BUCKET_FOLDER = re.compile(r"/buckets-([0-9]+)/bucket=([0-9]+)$")


def is_external_path(path: str) -> bool:
    """Return whether the path was linked from outside any store. External tables may have partition columns."""
    return not _RUN_FOLDER.search(path)


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read and union a table's directories. Spark's partition discovery supports only one root path at a time."""
    reader = spark.read.schema(schema)
    managed_df = reader.parquet(*(path for path in paths if not is_external_path(path)))
    external_dfs = [
        reader.parquet(path).selectExpr(*managed_df.columns)
        for path in paths
        if is_external_path(path)
    ]
    return union_all(
        external_dfs
        if 0 < len(external_dfs) == len(paths)
        else [managed_df, *external_dfs]
    )


class PublishConflict(RuntimeError):
    """Raised when another writer published the version first. The run had no effect and can be retried."""


@dataclass(frozen=True)
class Change:
    """A write operation to apply to one table in the next version."""

    rows: DataFrame

    def write(self, paths: list[str], output_dir: str) -> list[str]:
        """Write any new files to the unused `output_dir` and return the table's updated list of `paths`."""
        raise NotImplementedError


@dataclass(frozen=True)
class Link(Change):
    """Point the table at the Parquet `locations` backing `rows`, without copying or modifying the data."""

    locations: Sequence[str] = ()

    def write(self, paths: list[str], output_dir: str) -> list[str]:
        return list(self.locations)


class Append(Change):
    """Append rows to a table."""

    def write(self, paths: list[str], output_dir: str) -> list[str]:
        self.rows.write.parquet(output_dir)
        return [*paths, output_dir]


class AppendIfNotEmpty(Change):
    """Append rows, omitting the directory from the manifest if there are none. Use when appends are often empty."""

    def write(self, paths: list[str], output_dir: str) -> list[str]:
        return paths if save(self.rows, output_dir).isEmpty() else [*paths, output_dir]


class Replace(Change):
    """Replace the entire table with these rows."""

    def write(self, paths: list[str], output_dir: str) -> list[str]:
        self.rows.write.parquet(output_dir)
        return [output_dir]


@dataclass(frozen=True)
class ReplaceDays(Change):
    """Replace the `sale_date` partitions present in `rows` and drop existing partitions for the `cleared` dates."""

    cleared: Sequence[date] = ()

    def write(self, paths: list[str], output_dir: str) -> list[str]:
        write_partitioned(
            self.rows.withColumn("day", col("sale_date")), "day", output_dir
        )
        new_partitions = sorted(
            name
            for name in Folder(self.rows.sparkSession, output_dir).names()
            if name.startswith("day=")
        )
        replaced_partitions = {*new_partitions, *(f"day={day}" for day in self.cleared)}
        retained_paths = [
            path for path in paths if path.rpartition("/")[2] not in replaced_partitions
        ]
        return [
            *retained_paths,
            *(f"{output_dir}/{partition}" for partition in new_partitions),
        ]


@dataclass(frozen=True)
class ReplaceKeys(Change):
    """Upsert rows by `keys`. The first key must be an id or a date.

    If all keys are new, the rows are appended. Otherwise, every bucket containing a matched row is fully rewritten.
    Linked or appended rows are moved into buckets the first time any of them is updated.
    """

    keys: Sequence[str]

    def write(self, paths: list[str], output_dir: str) -> list[str]:
        updates = save(self.rows, f"{output_dir}/rows")
        if updates.isEmpty():
            return paths

        def read_paths(directories: Sequence[str]) -> DataFrame:
            return read_folders(updates.sparkSession, updates.schema, directories)

        def compute_bucket_id(bucket_count: int) -> Column:
            return pmod(xxhash64(*self.keys), lit(bucket_count)).cast("string")

        part_by_path = {path: _get_table_part(path) for path in paths}
        n_buckets = next(
            (int(match[1]) for match in map(_BUCKET_FOLDER.search, paths) if match), 0
        )
        part_exprs = {
            "linked": lit("linked"),
            "appended": lit("appended"),
            "[0-9]+": compute_bucket_id(n_buckets),
        }
        existing_keys = union_all(
            read_paths(
                [path for path in paths if re.fullmatch(pattern, part_by_path[path])]
            ).select(*self.keys, part_expr.alias("part"))
            for pattern, part_expr in part_exprs.items()
        )
        matched_keys = null_safe_filter_join(
            prune_to_batch_keys(existing_keys, updates, self.keys[0]),
            updates,
            self.keys,
            "left_semi",
        )
        affected_parts = set(matched_keys.agg(collect_set("part")).first()[0])
        if not affected_parts:
            return [*paths, f"{output_dir}/rows"]

        n_target_buckets = min(
            estimate_input_bytes(read_paths(paths)) // BUCKET_BYTES + 1, MAX_BUCKETS
        )
        if n_target_buckets > 4 * n_buckets:
            affected_parts, n_buckets = (
                affected_parts.union(map(str, range(n_buckets))),
                n_target_buckets,
            )
        unchanged_rows = null_safe_filter_join(
            read_paths(
                [path for path in paths if part_by_path[path] in affected_parts]
            ),
            updates,
            self.keys,
            "left_anti",
        )
        buckets_dir = Folder(updates.sparkSession, f"{output_dir}/buckets-{n_buckets}")
        write_partitioned(
            unchanged_rows.unionByName(updates).withColumn(
                "bucket", compute_bucket_id(n_buckets)
            ),
            "bucket",
            buckets_dir.uri,
        )
        new_paths = (
            f"{buckets_dir.uri}/{name}"
            for name in sorted(buckets_dir.names())
            if name.startswith("bucket=")
        )
        return [
            *(path for path in paths if part_by_path[path] not in affected_parts),
            *new_paths,
        ]


def _get_table_part(path: str) -> str:
    """Return the table part (unit of rewrite) that a directory belongs to: a bucket number, `linked` or `appended`."""
    if match := _BUCKET_FOLDER.search(path):
        return match[2]
    return "linked" if is_external_path(path) else "appended"


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """One version of a store, mapping table names to DataFrames. Jobs record progress metadata in `notes`."""

    store: TableStore
    version: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    paths: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    _listed: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._listed:
            self._listed[name] = self.read(name, self.schemas[name])
        return self._listed[name]

    def __contains__(self, name: object) -> bool:
        return name in self.schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self.schemas)

    def __len__(self) -> int:
        return len(self.schemas)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table with the given schema. Missing columns are null, and an unknown table is empty."""
        return read_folders(self.store.spark, schema, self.paths.get(name, []))

    def read_day(self, name: str, day: date) -> DataFrame:
        """Read one date partition of a table written with `ReplaceDays`, without accessing other partitions."""
        partition_paths = [
            path for path in self.paths[name] if path.endswith(f"/day={day}")
        ]
        return self.store.spark.read.schema(self.schemas[name]).parquet(
            *partition_paths
        )

    def copy_of(self, name: str) -> Change:
        """Return a change that shallow-copies this table into another store."""
        return Link(self[name], self.paths[name])

    def prepare(self, changes: Mapping[str, Change], **notes: Any) -> Snapshot:
        """Write the changes and return the next version, which is invisible to readers until published."""
        run_id = f"{self.version + 1:08d}-{uuid4().hex}"

        def write_table(name: str) -> list[str]:
            return changes[name].write(
                self.paths.get(name, []), f"{self.store.root}/data/{name}/{run_id}"
            )

        paths = dict(
            zip(changes, run_concurrently(self.store.spark, write_table, changes))
        )
        schemas = {
            name: change.rows.schema.toDDL()
            for name, change in changes.items()
            if name not in self
        }
        return Snapshot(
            self.store,
            self.version + 1,
            self.schemas | schemas,
            self.paths | paths,
            self.notes | notes,
        )

    def amend(self, changes: Mapping[str, Change], **notes: Any) -> Snapshot:
        """Apply further changes derived from this prepared snapshot, keeping the same version number."""
        return replace(self, version=self.version - 1).prepare(changes, **notes)

    def commit(self, changes: Mapping[str, Change], **notes: Any) -> Snapshot:
        """Write the changes and publish them atomically."""
        return self.store.publish(self.prepare(changes, **notes))


class TableStore:
    """A directory of atomically published tables. If `location` is omitted, a new store is created in scratch space.

    Concurrent writers cannot publish the same version on file systems where rename never overwrites, such as HDFS.
    On other file systems, run one writer at a time. Concurrent reads are always safe.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._manifests = Folder(
            spark, f"{location or scratch_path(spark, 'store')}/versions"
        )
        self.root = self._manifests.uri.removesuffix("/versions")

    def _lacks(self, version: int) -> bool:
        return not self._manifests.has(f"{version:08d}.json")

    def latest(self) -> Snapshot:
        """Return the latest published snapshot, or an empty version 0 if none exists."""
        # Versions are contiguous, so binary search finds the latest without listing every manifest.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return self.at(bisect_left(range(1, upper_bound), True, key=self._lacks))

    def at(self, version: int) -> Snapshot:
        """Return the published snapshot for the given version."""
        manifest = self._manifests.read_json(f"{version:08d}.json") if version else {}
        return Snapshot(self, version, **manifest)

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Atomically make a prepared snapshot visible to readers."""
        manifest = {
            "schemas": snapshot.schemas,
            "paths": snapshot.paths,
            "notes": snapshot.notes,
        }
        try:
            self._manifests.create_json(f"{snapshot.version:08d}.json", manifest)
        except FileExistsError as error:
            raise PublishConflict(
                f"version {snapshot.version} of {self.root} already exists"
            ) from error
        return snapshot
