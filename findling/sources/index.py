"""Stored vector indexes: versioned tables of records with a declared dimension, metric and encoder."""

import functools
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lead, lit, struct, when
from pyspark.sql.types import StructType

from findling.defaults import DIMENSION, METRIC
from findling.encoders.base import Encoder
from findling.errors import (
    DuplicateIdError,
    EncoderMismatchError,
    InvalidRecordsError,
    NotPublishedError,
)
from findling.operators.records import (
    RECORD_SCHEMA,
    is_valid_record,
    latest_by_key,
    split_by_validity,
)
from findling.runtime import max_broadcast_bytes, task_count
from findling.sources import storage
from findling.sources.versioned import DataPart, Snapshot, VersionedTable

log = logging.getLogger(__name__)

_INDEX_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class IndexSpec:
    """Specification of the vectors in an index.

    ``encoder`` is None for externally generated vectors. ``model`` holds any other metadata needed to
    use the vectors, such as the path to trained weights, and is versioned together with them.
    """

    dimension: int = DIMENSION
    metric: str = METRIC
    encoder: str | None = None
    model: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.dimension < 1:
            raise ValueError(f"dimension must be positive, not {self.dimension}")
        if self.metric != METRIC:
            raise ValueError(f"indexes are searched by {METRIC}, not by {self.metric}")

    @classmethod
    def of(cls, encoder: Encoder, **model: Any) -> "IndexSpec":
        """Create the spec for an index built with ``encoder``."""
        return cls(encoder.dimension, encoder=encoder.name, model=model)


class IndexDescription(NamedTuple):
    """Summary of the latest version of an index."""

    version: int
    spec: IndexSpec
    n_records: int


class VectorIndex:
    """A table of ``id``, ``embedding``, ``metadata`` and any additional columns, with one record per id.

    Writes are all-or-nothing: a single invalid record fails the write and leaves the current version
    unchanged. Use :func:`~findling.operators.records.split_by_validity` first to filter out invalid records.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = VersionedTable(spark, path, unique_keys=True)

    def exists(self) -> bool:
        """Return whether the index has a published version."""
        return self.table.exists()

    def version(self) -> int:
        """Return the latest version number."""
        return self.table.version()

    def spec(self, version: int | None = None) -> IndexSpec:
        """Return the spec of a version, by default the latest."""
        return IndexSpec(**self.table.snapshot(version).properties)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the records of a version, by default the latest."""
        return self.table.read(version)

    def read_with_last_seq(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but always include ``last_seq``, which is null before the first ordered upsert."""
        records = self.read(version)
        return (
            records
            if "last_seq" in records.columns
            else records.withColumn("last_seq", expr("bigint(NULL)"))
        )

    def read_history(
        self, start_version: int, summarise: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read all records from ``start_version`` onward, each valid from ``first_version`` to ``last_version``.

        Versions share most of their files, so each record is read once, and only reread after a rewrite
        or rollback of the index. ``summarise`` replaces each vector with a compact representation
        before any shuffle, and must preserve the other columns.
        """
        histories = [
            self._read_stretch(start, end, summarise)
            for start, end in self.table.stretches(start_version)
        ]
        return functools.reduce(
            functools.partial(DataFrame.unionByName, allowMissingColumns=True),
            histories,
        )

    def read_for(self, encoder: Encoder) -> DataFrame:
        """Read the latest records after checking that the index is compatible with ``encoder``."""
        version = self.version()
        self.require_encoder(encoder, version)
        return self.read(version)

    def require_encoder(self, encoder: Encoder, version: int | None = None) -> None:
        """Raise if ``encoder`` does not match the spec, since scores across encoders are meaningless."""
        spec = self.spec(version)
        if (spec.encoder, spec.dimension) != (encoder.name, encoder.dimension):
            raise EncoderMismatchError(
                f"{self.path} was built with encoder {spec.encoder!r}, not {encoder.name!r}"
            )

    def describe(self) -> IndexDescription:
        """Return the latest version's number, spec and record count."""
        version = self.version()
        return IndexDescription(version, self.spec(version), self.read(version).count())

    def reset(self, spec: IndexSpec) -> None:
        """Publish an empty version, creating the index if it does not exist."""
        self.publish([], StructType.fromDDL(RECORD_SCHEMA), spec)

    def rebuild(
        self,
        records: DataFrame,
        spec: IndexSpec,
        cluster_by: str | None = None,
        positional: bool = False,
    ) -> int:
        """Overwrite all records and return the number loaded.

        Duplicate ids fail the load; ``positional`` ids are unique by construction and skip that check.
        ``cluster_by`` names a column the input is already clustered by; later rewrites preserve the clustering.
        """
        part = self.stage(records, spec)
        if not positional:
            _check_unique_ids(self.table.read_part(part, records.schema))
        self.table.publish([part], records.schema, asdict(spec), cluster_by)
        log.info("loaded %d records into %s", part.n_rows, self.path)
        return part.n_rows

    def stage(self, records: DataFrame, spec: IndexSpec) -> DataPart:
        """Write and validate records in one pass, without publishing them."""
        part = self.table.write_part(records, n_invalid=_count_invalid(records, spec))
        self._refuse_invalid(part, spec)
        return part

    def publish(
        self, parts: Iterable[DataPart], schema: StructType, spec: IndexSpec
    ) -> None:
        """Publish staged parts as a new version that replaces all existing records."""
        self.table.publish(parts, schema, asdict(spec))

    def upsert(
        self, updates: DataFrame, order_by: str | None = None, oldest: int | None = None
    ) -> int:
        """Insert new ids, fully replace existing ones, and return the number of records written.

        With ``order_by``, the highest value per id wins across this and earlier loads, so loads may
        arrive late or be replayed. Without it, the load always overwrites and must have unique ids.
        ``oldest`` is the load's minimum ``order_by`` value, if known; passing it avoids an extra scan.
        """
        if order_by is not None:
            return self.put(self.winners(updates, order_by, oldest))
        _check_unique_ids(updates, "; pass order_by")
        return self.put(updates)

    def apply_writes(
        self, writes: DataFrame, order_by: str, is_delete_col: str
    ) -> None:
        """Apply upserts and deletes as one version. The boolean column ``is_delete_col`` flags the deletes.

        The highest ``order_by`` per id wins across this and all earlier loads, and deletes win ties.
        """
        self.put(
            self.winners(writes.withColumnRenamed(is_delete_col, "_deleted"), order_by)
        )

    def winners(
        self, updates: DataFrame, order_by: str, oldest: int | None = None
    ) -> DataFrame:
        """Return each id's latest update unless the index has a newer write, renaming ``order_by`` to ``last_seq``."""
        precedence = struct(col("last_seq"), _is_delete(updates).alias("deleted"))
        latest_updates = latest_by_key(
            updates.withColumnRenamed(order_by, "last_seq"), "id", precedence
        )
        if "last_seq" not in StructType.fromJson(self.table.snapshot().schema).names:
            return latest_updates
        if oldest is None:
            oldest = updates.select(F.min(order_by)).first()[0]
        # Only writes at or after the oldest update can supersede one, so the scan can skip older files.
        recent_writes = self.table.read_with_marks(having="last_seq").filter(
            col("last_seq") >= oldest
        )
        applied = recent_writes.selectExpr(
            "id AS _id", "struct(last_seq, _deleted IS TRUE AS deleted) AS _applied"
        )
        return latest_updates.join(
            applied, expr("id = _id") & (precedence < col("_applied")), "left_anti"
        )

    def put(self, records: DataFrame) -> int:
        """Upsert records unconditionally and return the number written. Ids must be unique."""
        part, pending_snapshot = self.stage_changes(records)
        self.table.publish_changes(pending_snapshot)
        log.info("upserted %d records into %s", part.n_rows, self.path)
        return part.n_rows

    def stage_changes(self, records: DataFrame) -> tuple[DataPart, Snapshot]:
        """Write and validate changes for :meth:`put`, returning the written part and the unpublished snapshot."""
        spec = self.spec()
        part, pending_snapshot = self.table.write_changes(
            records, "id", _is_delete(records), n_invalid=_count_invalid(records, spec)
        )
        self._refuse_invalid(part, spec)
        return part, pending_snapshot

    def delete(self, ids: DataFrame) -> None:
        """Delete the records with the given ids, without rewriting or renumbering the others.

        The tombstone retains the record's ``last_seq``, so an ordered upsert needs a higher value to restore it.
        """
        tombstones = ids.select("id").distinct()
        stored = self.table.read_with_marks()
        if "last_seq" in stored.columns:
            tombstones = tombstones.join(
                stored.select("id", "last_seq").dropna(), "id", "left"
            )
        self.table.delete_keys(tombstones, "id")

    def roll_back(self, version: int) -> None:
        """Restore an earlier version, including its spec, as the latest."""
        self.table.roll_back(version)

    def _read_stretch(
        self,
        start: Snapshot,
        end: Snapshot,
        summarise: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read the records at ``start`` and all changes through ``end``, each valid until its id next changes."""
        base = summarise(self.read_with_last_seq(start.version)).withColumn(
            "first_version", lit(start.version)
        )
        if end.changes == start.changes:
            return base.withColumn("last_version", lit(end.version))

        changes = summarise(self.table.read_changes(start, end)).withColumnRenamed(
            "_version", "first_version"
        )
        superseded = changes.groupBy("id").agg(
            expr("min(first_version) - 1 AS last_version")
        )
        if end.changed_key_bytes <= max_broadcast_bytes(self.spark):
            superseded = broadcast(superseded)
        else:
            # A shuffle hash join avoids sorting the records, and the partition count bounds the ids held per task.
            n_tasks = task_count(self.spark, end.n_stored_rows)
            base = base.repartition(n_tasks, "id")
            superseded = superseded.repartition(n_tasks, "id").hint("shuffle_hash")
        base = base.join(superseded, "id", "left")

        next_change = lead("first_version").over(
            Window.partitionBy("id").orderBy("first_version")
        )
        upserts = (
            changes.withColumn("last_version", next_change - 1)
            .filter("_deleted IS NOT TRUE")
            .drop("_deleted")
        )
        return base.unionByName(upserts, allowMissingColumns=True).fillna(
            end.version, "last_version"
        )

    def _refuse_invalid(self, part: DataPart, spec: IndexSpec) -> None:
        if part.totals["n_invalid"]:
            staged = self.table.read_part(
                part, StructType.fromDDL(f"{RECORD_SCHEMA}, _deleted boolean")
            )
            _, rejected = split_by_validity(
                staged.filter(~_is_delete(staged)), spec.dimension
            )
            raise InvalidRecordsError(
                part.n_rows, dict(sorted(rejected.groupBy("reason").count().collect()))
            )


class IndexStore:
    """A directory of named indexes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def names(self) -> list[str]:
        """Return the names of the published indexes."""
        candidate_names = filter(
            _INDEX_NAME_PATTERN.fullmatch, storage.list_directory(self.spark, self.path)
        )
        return [name for name in candidate_names if self.index(name).exists()]

    def index(self, name: str) -> VectorIndex:
        """Return a handle to the named index, which need not exist yet."""
        if not _INDEX_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid index name")
        return VectorIndex(self.spark, f"{self.path}/{name}")

    def open(self, name: str) -> VectorIndex:
        """Return the named index, raising if it does not exist."""
        index = self.index(name)
        if not index.exists():
            raise NotPublishedError(
                f"no index {name!r} in {self.path}; it holds {self.names()}"
            )
        return index

    def create(self, name: str, spec: IndexSpec) -> VectorIndex:
        """Create and publish an empty index, replacing any existing index with that name."""
        index = self.index(name)
        index.reset(spec)
        return index


def _is_delete(writes: DataFrame) -> Column:
    return expr("_deleted IS TRUE") if "_deleted" in writes.columns else lit(False)


def _count_invalid(writes: DataFrame, spec: IndexSpec) -> Column:
    return count(when(~(_is_delete(writes) | is_valid_record(spec.dimension)), 1))


def _check_unique_ids(records: DataFrame, error_hint: str = "") -> None:
    if (
        duplicate := records.groupBy("id")
        .count()
        .filter("count > 1 AND id IS NOT NULL")
        .first()
    ):
        raise DuplicateIdError(
            f"id {duplicate.id!r} comes {duplicate['count']} times{error_hint}"
        )
