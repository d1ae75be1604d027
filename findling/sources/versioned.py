"""Parquet tables with atomic commits and version history.

Rows are written to immutable directories. A small numbered JSON manifest then lists the
directories in each version. Readers use the highest-numbered manifest, so partial writes
are never visible. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, isnotnull, lit
from pyspark.sql.types import StructType

from findling.errors import NotPublishedError
from findling.operators.joins import (
    materialize_and_check_broadcast,
    disable_broadcast,
    salted_join,
)
from findling.runtime import max_broadcast_bytes, task_count
from findling.sources import buckets, storage

MAX_APPENDED_FOLDERS = 256
MAX_CHANGE_FOLDERS = 24
MAX_CHANGED_FRACTION = 0.25
_BYTES_PER_JOIN_ENTRY = 32


@dataclass(frozen=True)
class DataPart:
    """A written data directory, with the row count and metrics observed during the write."""

    folder: str
    n_rows: int
    totals: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version.

    Attributes:
        base: Row counts by base directory.
        changes: Row counts by change directory. A change row supersedes all older rows with the same ``key``.
        changed_key_bytes: An upper bound on the size of the keys in ``changes``.
        added_columns: Columns introduced by ``changes``, which are null in all base rows.
        n_buckets: If set, the base is a single directory, hashed into this many buckets by ``key``.
        cluster_by: If set, rows are clustered by this column because readers filter on it.
    """

    version: int
    schema: dict[str, Any]
    base: dict[str, int]
    properties: dict[str, Any]
    key: str | None = None
    changes: dict[str, int] = field(default_factory=dict)
    changed_key_bytes: int = 0
    added_columns: list[str] = field(default_factory=list)
    n_buckets: int | None = None
    cluster_by: str | None = None
    operation: str = "overwrite"
    published_at: str | None = None

    @property
    def n_stored_rows(self) -> int:
        """The physical row count, including superseded rows and tombstones."""
        return sum(self.base.values()) + sum(self.changes.values())

    def followed_by(self, operation: str, **overrides: Any) -> "Snapshot":
        """Return the next version's snapshot with the given attributes overridden."""
        return replace(self, version=self.version + 1, operation=operation, **overrides)

    def only_adds_changes_to(self, previous: "Snapshot") -> bool:
        """Return whether this version is an upsert or delete that only adds change directories to ``previous``."""
        retains_dirs = (
            self.base == previous.base
            and self.changes.keys() >= previous.changes.keys()
        )
        return retains_dirs and self.operation in ("upsert", "delete")


class VersionedTable:
    """A versioned table in shared storage. With ``unique_keys``, the caller guarantees at most one row per key."""

    def __init__(self, spark: SparkSession, path: str, unique_keys: bool = False):
        self.spark = spark
        self.path = path
        self.unique_keys = unique_keys

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._has_version(0)

    def n_versions(self) -> int:
        """Count the versions. Version numbers are contiguous, so a binary search avoids a directory listing."""
        low, high = 0, 1
        while self._has_version(high - 1):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high) if self._has_version(middle - 1) else (low, middle)
            )
        return low

    def version(self) -> int:
        """Return the latest version number."""
        return self.snapshot().version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for a version, defaulting to the latest."""
        resolved_version = max(self.n_versions() - 1, 0) if version is None else version
        if not self._has_version(resolved_version):
            raise NotPublishedError(
                f"{self.path} has no published version {resolved_version}"
            )
        return Snapshot(
            **storage.read_json(self.spark, self._version_file(resolved_version))
        )

    def history(self, limit: int) -> list[Snapshot]:
        """Return the latest ``limit`` snapshots, oldest first. A limit below 1 is treated as 1."""
        return [
            self.snapshot(version)
            for version in range(self.n_versions())[-max(limit, 1) :]
        ]

    def stretches(self, first: int) -> list[tuple[Snapshot, Snapshot]]:
        """Split the history from version ``first`` into ``(start, end)`` ranges that only add change directories."""
        version_ranges, start = [], self.snapshot(first)
        end = start
        for snapshot in map(self.snapshot, range(first + 1, self.n_versions())):
            if not snapshot.only_adds_changes_to(end):
                version_ranges.append((start, end))
                start = snapshot
            end = snapshot
        return [*version_ranges, (start, end)]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later writes do not affect the result."""
        return self.rows_of(self.snapshot(version))

    def rows_of(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot's live rows, whether or not it has been published."""
        return (
            self._newest_rows(snapshot)
            .filter("_deleted IS NOT TRUE")
            .drop("_version", "_deleted")
        )

    def read_with_marks(self, having: str | None = None) -> DataFrame:
        """Read the latest version, including tombstones (rows where ``_deleted`` is true).

        ``having`` names a column that must be non-null. If the base predates that column, it is skipped
        explicitly, because Parquet cannot prune files on a column they do not contain.
        """
        snapshot = self.snapshot()
        if having in snapshot.added_columns:
            snapshot = replace(snapshot, base={}, n_buckets=None)
        df = self._newest_rows(snapshot).drop("_version")
        return df.filter(isnotnull(having)) if having else df

    def read_changes(self, start: Snapshot, end: Snapshot) -> DataFrame:
        """Read the rows and tombstones written after ``start`` in a :meth:`stretches` range, with their ``_version``."""
        return self._scan(
            (directory for directory in end.changes if directory not in start.changes),
            _get_storage_schema(end),
        )

    def write_part(self, df: DataFrame, **metrics: Column) -> DataPart:
        """Write an unpublished data part, computing the given aggregate metrics in the same pass."""
        directory = _generate_data_path()
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        df.observe(observation, expr("count(*) AS n_rows"), *metric_cols).write.parquet(
            f"{self.path}/{directory}"
        )
        observed_metrics = dict(observation.get)
        return DataPart(directory, observed_metrics.pop("n_rows"), observed_metrics)

    def read_part(self, part: DataPart, schema: StructType) -> DataFrame:
        """Read a data part, whether or not it has been published."""
        return self._scan([part.folder], schema)

    def publish(
        self,
        parts: Iterable[DataPart],
        schema: StructType,
        properties: Mapping[str, Any] | None = None,
        cluster_by: str | None = None,
    ) -> None:
        """Commit a version that replaces the table's contents with the given parts."""
        base = {part.folder: part.n_rows for part in parts}
        self._commit(
            Snapshot(
                self.n_versions(),
                schema.jsonValue(),
                base,
                dict(properties or {}),
                cluster_by=cluster_by,
            )
        )

    def create_if_missing(self, schema: str) -> None:
        """Publish an empty initial version if none exists, so the table is readable before the first write."""
        if not self.exists():
            self.publish([], StructType.fromDDL(schema))

    def overwrite(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> int:
        """Replace the table's contents and return the number of rows written."""
        part = self.write_part(df)
        self.publish([part], df.schema, properties)
        return part.n_rows

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch from a single stream, ignoring batches replayed after a restart.

        To bound the directory count for long-running streams, the smaller half are periodically compacted into one.
        """
        part = self.write_part(df)
        current = self._latest_or_blank(df.schema)
        if batch_id <= current.properties.get("last_batch_id", -1):
            return
        base = _add_part(current.base, part)
        if len(base) > MAX_APPENDED_FOLDERS:
            smallest_dirs = sorted(base, key=base.get)[: len(base) // 2]
            compacted_part = self.write_part(
                self._scan(smallest_dirs, StructType.fromJson(current.schema))
            )
            base = _add_part(
                {
                    directory: n_rows
                    for directory, n_rows in base.items()
                    if directory not in smallest_dirs
                },
                compacted_part,
            )
        properties = {**current.properties, "last_batch_id": batch_id}
        self._commit(
            current.followed_by(
                "append",
                base=base,
                properties=properties,
                n_buckets=None,
                added_columns=[],
            )
        )

    def write_changes(
        self, df: DataFrame, key: str, deleted: Column | bool = False, **metrics: Column
    ) -> tuple[DataPart, Snapshot]:
        """Stage rows that replace all stored rows with the same key; commit them with :meth:`publish_changes`.

        New columns are merged into the schema and are null in older rows. Rows flagged as ``deleted``
        become tombstones, which are hidden from readers and retained until their key is written again.
        """
        current = self._latest_or_blank(df.schema)
        if current.key not in (None, key):
            raise ValueError(f"{self.path} is keyed by {current.key}, not by {key}")
        changes_df = df.withColumns(
            {
                "_version": lit(current.version + 1).cast("long"),
                "_deleted": lit(deleted),
            }
        )
        key_bytes = expr(
            f"coalesce(sum(octet_length(CAST({key} AS string)) + {_BYTES_PER_JOIN_ENTRY}), 0)"
        )
        part = self.write_part(changes_df, key_bytes=key_bytes, **metrics)

        schema = StructType.fromJson(current.schema)
        added_fields = df.drop("_deleted", *schema.names).schema
        merged_schema = StructType([*schema, *added_fields])
        pending = current.followed_by(
            "delete" if deleted is True else "upsert",
            schema=merged_schema.jsonValue(),
            key=key,
        )
        if not current.n_stored_rows:
            return part, replace(
                pending, base=_add_part({}, part), n_buckets=None, added_columns=[]
            )
        n_bytes = current.changed_key_bytes + part.totals["key_bytes"]
        pending = replace(
            pending, changes=_add_part(current.changes, part), changed_key_bytes=n_bytes
        )
        return part, replace(
            pending, added_columns=[*current.added_columns, *added_fields.names]
        )

    def publish_changes(self, pending: Snapshot) -> None:
        """Commit staged changes, compacting if needed.

        Changes are merged on read, so write cost is proportional to the size of the load. Readers drop
        superseded rows with a broadcast anti join while the changed keys fit the broadcast limit. Once
        they exceed it, a base that supports bucketing is rewritten in buckets so it can be joined without
        a shuffle. After that, it is rewritten only when the changes exceed a quarter of its row count.
        """
        needs_bucketing = self._keeps_buckets(pending) and not pending.n_buckets
        exceeds_change_limit = sum(
            pending.changes.values()
        ) > MAX_CHANGED_FRACTION * sum(pending.base.values())
        if pending.changed_key_bytes > max_broadcast_bytes(self.spark) and (
            needs_bucketing or exceeds_change_limit
        ):
            pending = self._rewritten(pending)
        elif len(pending.changes) > MAX_CHANGE_FOLDERS:
            compacted_part = self.write_part(
                self._newest_rows(replace(pending, base={}, n_buckets=None))
            )
            pending = replace(pending, changes=_add_part({}, compacted_part))
        self._commit(pending)

    def replace_keys(self, df: DataFrame, key: str) -> int:
        """Upsert ``df``, replacing all stored rows with the same non-null key. Return the number of rows written."""
        part, pending = self.write_changes(df, key)
        self.publish_changes(pending)
        return part.n_rows

    def delete_keys(self, keys: DataFrame, key: str) -> None:
        """Delete the given keys in a new version. Any other columns in ``keys`` are stored with the tombstones."""
        _, pending = self.write_changes(keys, key, deleted=True)
        self.publish_changes(pending)

    def roll_back(self, version: int) -> None:
        """Republish an earlier version as the latest without copying data."""
        self._commit(
            replace(
                self.snapshot(version),
                version=self.n_versions(),
                operation=f"roll back to {version}",
            )
        )

    def compact(self) -> None:
        """Rewrite the table into a single directory to consolidate many small ones."""
        self._commit(self._rewritten(self.snapshot().followed_by("compact")))

    def retired_folders(self, keep_versions: int) -> list[str]:
        """List the data directories not referenced by any of the last ``keep_versions`` versions.

        Call this only when no write is in progress or waiting to resume. Nothing is deleted;
        leave cleanup to the storage system's retention policy.
        """
        referenced_dirs = {
            directory
            for snapshot in self.history(keep_versions)
            for directory in (*snapshot.base, *snapshot.changes)
        }
        existing_dirs = (
            f"data/{name}"
            for name in storage.list_directory(self.spark, f"{self.path}/data")
        )
        return [
            f"{self.path}/{directory}"
            for directory in existing_dirs
            if directory not in referenced_dirs
        ]

    def attach_matrix(self, matrix: np.ndarray) -> str:
        """Write a matrix as a sidecar file and return its relative path for use in a version's properties."""
        relative_path = f"matrices/{uuid.uuid4().hex}.parquet"
        storage.write_matrix(self.spark, f"{self.path}/{relative_path}", matrix)
        return relative_path

    def attached_matrix(self, name: str) -> np.ndarray:
        """Read a matrix written by :meth:`attach_matrix`."""
        return storage.read_matrix(self.spark, f"{self.path}/{name}")

    def _keeps_buckets(self, snapshot: Snapshot) -> bool:
        """Return whether the base should be bucketed when it is rewritten.

        Duplicate keys could skew a bucket, and readers of a clustered table join only a filtered subset.
        """
        return (
            self.unique_keys
            and snapshot.key is not None
            and snapshot.cluster_by is None
        )

    def _rewritten(self, snapshot: Snapshot) -> Snapshot:
        """Merge the changes into a new base and return the updated snapshot with the same version number."""
        df = self._newest_rows(snapshot).drop("_version")
        n_buckets = None
        if self._keeps_buckets(snapshot):
            directory = _generate_data_path()
            n_buckets = buckets.bucket_count(self.spark, snapshot.n_stored_rows)
            buckets.write_bucketed(
                df,
                storage.qualify_path(self.spark, f"{self.path}/{directory}"),
                snapshot.key,
                n_buckets,
            )
            part = DataPart(directory, self._scan([directory], df.schema).count())
        elif snapshot.cluster_by:
            sort_cols = [snapshot.cluster_by, snapshot.key or df.columns[0]]
            partitioned_df = df.repartitionByRange(
                task_count(self.spark, snapshot.n_stored_rows), *sort_cols
            )
            part = self.write_part(partitioned_df.sortWithinPartitions(*sort_cols))
        else:
            part = self.write_part(df)
        base = {part.folder: part.n_rows}
        return replace(
            snapshot,
            base=base,
            n_buckets=n_buckets,
            changes={},
            changed_key_bytes=0,
            added_columns=[],
        )

    def _newest_rows(self, snapshot: Snapshot) -> DataFrame:
        """Return the rows not superseded by a later change, including tombstones."""
        schema = _get_storage_schema(snapshot)
        if not snapshot.changes:
            return self._scan(snapshot.base, schema)
        changes_df = self._scan(snapshot.changes, schema)
        changed_keys_df = changes_df.groupBy(
            col(snapshot.key).alias("_changed_key")
        ).agg(F.max("_version").alias("_changed_in"))
        is_superseded = expr(
            f"{snapshot.key} = _changed_key AND coalesce(_version, -1) < _changed_in"
        )

        can_broadcast = snapshot.changed_key_bytes <= max_broadcast_bytes(self.spark)
        if not can_broadcast:
            changed_keys_df, can_broadcast = materialize_and_check_broadcast(
                changed_keys_df
            )
        if can_broadcast or not snapshot.n_buckets:
            df = self._scan([*snapshot.base, *snapshot.changes], schema)
            if can_broadcast or self.unique_keys:
                return df.join(
                    (
                        broadcast(changed_keys_df)
                        if can_broadcast
                        else disable_broadcast(changed_keys_df)
                    ),
                    is_superseded,
                    "left_anti",
                )
            hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
            lookup_df = changed_keys_df.withColumn(snapshot.key, col("_changed_key"))
            joined_df = salted_join(
                df, lookup_df, snapshot.key, spread_by=hashable_cols, how="left"
            )
            return joined_df.filter(~coalesce(is_superseded, lit(False))).select(
                df.columns
            )

        path = storage.qualify_path(
            self.spark, f"{self.path}/{next(iter(snapshot.base))}"
        )
        base_df = buckets.read_bucketed(
            self.spark, path, schema, snapshot.key, snapshot.n_buckets
        )
        # A hash join avoids sorting the base, and a bucket's changed keys are at most a quarter of its rows.
        unchanged_df = base_df.join(
            changed_keys_df.hint("shuffle_hash"), is_superseded, "left_anti"
        )
        return unchanged_df.union(
            changes_df.join(
                disable_broadcast(changed_keys_df), is_superseded, "left_anti"
            )
        )

    def _scan(self, directories: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{directory}" for directory in directories)
        )

    def _latest_or_blank(self, schema: StructType) -> Snapshot:
        return (
            self.snapshot()
            if self.exists()
            else Snapshot(-1, schema.jsonValue(), {}, {})
        )

    def _commit(self, snapshot: Snapshot) -> None:
        timestamped_snapshot = replace(
            snapshot, published_at=datetime.now(UTC).isoformat(timespec="seconds")
        )
        storage.write_json(
            self.spark,
            self._version_file(snapshot.version),
            asdict(timestamped_snapshot),
        )

    def _has_version(self, version: int) -> bool:
        return storage.exists(self.spark, self._version_file(version))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


def _get_storage_schema(snapshot: Snapshot) -> StructType:
    return (
        StructType.fromJson(snapshot.schema)
        .add("_version", "long")
        .add("_deleted", "boolean")
    )


def _generate_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _add_part(row_counts: dict[str, int], part: DataPart) -> dict[str, int]:
    return {**row_counts, part.folder: part.n_rows} if part.n_rows else row_counts
