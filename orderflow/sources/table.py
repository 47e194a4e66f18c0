"""Partitioned Parquet tables with atomic, idempotent writes.

With plain Parquet, an overwrite deletes data before writing and a retried append creates duplicates.
To avoid both, every write goes to a new directory, ``version=<n>/<partition>=<value>/``, and is
committed with a single rename. Each version includes a small manifest of the table's live directories
and committed micro-batches. The file system must support atomic directory renames, as Spark's streaming
checkpoints also require. Superseded directories may remain, so external readers must not scan the whole path.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.functions.times import to_year_month
from orderflow.sources.folder import Folder

Transform = Callable[[DataFrame], DataFrame]

# Default limit on the on-disk bytes read per micro-batch.
BATCH_BYTES = 16 * 2**30

_COMMIT_FILE = "_commit.json"
_ONLY_PARTITION = "part=all"


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing per writer."""

    writer: str
    number: int


class Partitioning(NamedTuple):
    """A table's partition column, its data type, and the expression that derives it."""

    column: str
    kind: str
    value: Callable[[], Column]


def partition_by_month(time_column: str, column: str = "event_month") -> Partitioning:
    """Partition by the year and month of a timestamp or date column."""
    return Partitioning(column, "int", lambda: to_year_month(time_column))


def partition_by_column(column: str, dtype: str) -> Partitioning:
    """Partition by an existing column, which must never be null or empty."""
    return Partitioning(column, dtype, lambda: F.col(column))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema (as DDL) and storage layout.

    Setting ``merge`` makes the table merge-on-read: appended rows are partial results that ``merge``
    combines at read time. The cost of an upsert then scales with the batch size, not the table size.
    The function must give the same result whether rows are merged all at once or incrementally.
    """

    name: str
    columns: str
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    merge: Transform | None = None

    def under(self, spark: SparkSession, root: str) -> Table:
        """Return the table at ``<root>/<name>``. It is empty until the first write."""
        return Table(spark, f"{root}/{self.name}", self)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: live directories, each writer's last batch, counters and high-water marks."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


class WriteConflict(RuntimeError):
    """Raised when a write conflicts with a concurrent commit. The write has no effect and can be retried."""


def _version_folder(version: int) -> str:
    return f"version={version:09d}"


def parse_folder_version(folder: str) -> int:
    """Return the table version that added the given data directory."""
    return int(folder.partition("/")[0].removeprefix("version="))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Table:
    """A versioned Parquet table. Appends can run concurrently with each other and with a rewrite."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(spec.columns)
        self._types = {
            column.name: column.dataType.simpleString() for column in self._schema
        }
        self._commit: Commit | None = None
        self._own_version: int | None = None
        self._own_folders: set[str] = set()

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def columns(self) -> list[str]:
        """The declared columns, in order."""
        return list(self._types)

    def current(self) -> Commit:
        """Return the latest commit."""
        if self._commit is None or self._folder.exists(
            _version_folder(self._commit.version + 1)
        ):
            latest_dir = self._folder.last_name("version=*")
            manifest = (
                json.loads(self._folder.read_text(f"{latest_dir}/{_COMMIT_FILE}"))
                if latest_dir
                else {}
            )
            self._commit = Commit(**manifest)
        return self._commit

    def counters(self) -> Counter[str]:
        """Return the totals of writer-supplied counts. Each write is counted exactly once."""
        return Counter(self.current().counters)

    def has(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` is already committed."""
        return (
            batch is not None
            and self.current().batches.get(batch.writer, -1) >= batch.number
        )

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.current().folders}
        )

    def live_folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """List live data directories relative to :attr:`path`, oldest first, optionally filtered by partition."""
        partition_values = None if partitions is None else set(map(str, partitions))
        return [
            name
            for name in self.current().folders
            if partition_values is None
            or _parse_partition_value(name) in partition_values
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions.

        Unless the table is merge-on-read, the result includes the partition column, which enables partition pruning.
        """
        return self.read_folders(self.live_folders(partitions))

    def read_folders(self, folders: list[str], merged: bool = True) -> DataFrame:
        """Read a subset of :meth:`live_folders`. With ``merged=False``, skip the merge and return rows as stored."""
        dtypes = dict(self._types)
        reader = self.spark.read
        if self.spec.partitioning:
            dtypes[self.spec.partitioning.column] = self.spec.partitioning.kind
        if self.spec.partitioning and folders:
            reader = reader.option("basePath", self.path)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
        df = reader.schema(schema).parquet(*(f"{self.path}/{name}" for name in folders))
        if not (self.spec.merge and merged):
            return df.selectExpr(*dtypes)
        df = df.selectExpr(*self.columns)
        already_merged = len({_parse_partition_value(name) for name in folders}) == len(
            folders
        )
        return df if already_merged else self._conform(self.spec.merge(df))

    def read_last_write(self) -> DataFrame:
        """Read the rows added by this instance's last commit or, after a restart, by the latest version."""
        version_dir = _version_folder(self._own_version or self.current().version)
        return self.read_folders(
            [name for name in self.current().folders if name.startswith(version_dir)]
        )

    def read_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream writes as they are committed, oldest files first. Intended for append-only tables."""
        self._folder.create()
        partition_column, partition_type = (
            self.spec.partitioning[:2] if self.spec.partitioning else ("part", "string")
        )
        data_schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in self._types.items()
            if name != partition_column
        )
        return (
            self.spark.readStream.schema(
                f"{data_schema}, version int, {partition_column} {partition_type}"
            )
            .options(basePath=self.path, maxBytesPerTrigger=batch_bytes)
            .parquet(f"{self.path}/version=*")
            .selectExpr(*self.columns)
        )

    def append(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Append rows, unless ``batch`` is already committed."""
        if not self.has(batch):
            self.commit(self.stage(rows), batch=batch, counts=counts)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        batch: BatchId | None = None,
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``rows``."""
        if not self.has(batch):
            replaced = self.live_folders(partitions)
            self.commit(self.stage(rows, clustered=True), replaced, batch, counts)

    def rewrite(
        self, transform: Transform, partitions: Iterable[object] | None = None
    ) -> None:
        """Rewrite the whole table, or the given partitions, with ``transform``. Concurrent appends are preserved."""
        replaced = self.live_folders(partitions)
        if replaced:
            self.commit(
                self.stage(transform(self.read_folders(replaced)), clustered=True),
                replaced,
            )

    def drop(self, partitions: Iterable[object]) -> None:
        """Drop the given partitions in a metadata-only commit."""
        dropped = self.live_folders(partitions)
        if dropped:
            self.commit(replaced=dropped)

    def retired_folders(self) -> list[str]:
        """Return the paths of data directories the table no longer references, for external cleanup."""
        commit = self.current()
        version_dirs = [
            name
            for name in self._folder.names("version=*")
            if name <= _version_folder(commit.version)
        ]
        data_dirs = {
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in self._folder.names(f"{version_dir}/*=*")
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(data_dirs.difference(commit.folders))
        ]

    def release(self) -> None:
        """Delete unreferenced directories written by this instance. DataFrames that still read them will fail."""
        for name in self._own_folders.difference(self.current().folders):
            self._folder.delete(name)
            self._own_folders.remove(name)

    def stage(self, rows: DataFrame, clustered: bool = False) -> str:
        """Write rows to a staging directory that stays invisible to readers until :meth:`commit`.

        Every file is sorted. Only ``clustered`` writes incur a shuffle, which produces fewer files with
        non-overlapping key ranges; appends defer clustering to the next compaction.
        """
        rows = self._conform(rows)
        if self.spec.merge:
            rows = self._conform(self.spec.merge(rows))
        staging_dir = self._new_staging_folder()
        partition_columns = []
        if self.spec.partitioning:
            rows = rows.withColumn(
                self.spec.partitioning.column, self.spec.partitioning.value()
            )
            partition_columns = [self.spec.partitioning.column]
        sort_columns = [*partition_columns, *self.spec.sort_by]
        if clustered and self.spec.sort_by:
            rows = self._cluster(rows, sort_columns)
        if sort_columns:
            rows = rows.sortWithinPartitions(*sort_columns)
        output_path = (
            f"{self.path}/{staging_dir}"
            if partition_columns
            else f"{self.path}/{staging_dir}/{_ONLY_PARTITION}"
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(output_path, partitionBy=partition_columns)
        return staging_dir

    def read_staged(self, staging_dir: str) -> DataFrame:
        """Read the uncommitted rows written by :meth:`stage`."""
        return self.spark.read.schema(self._schema).parquet(
            f"{self.path}/{staging_dir}"
        )

    def commit(
        self,
        staging_dir: str | None = None,
        replaced: Collection[str] = (),
        batch: BatchId | None = None,
        counts: Mapping[str, int] | None = None,
        marks: Mapping[str, int] | None = None,
        after_version: int | None = None,
    ) -> None:
        """Atomically commit any staged rows and remove the ``replaced`` directories from the manifest.

        ``counts`` are added to the table's counters and ``marks`` are stored as is. If ``after_version``
        is set and is no longer the current version, raise :class:`WriteConflict`.
        """
        staging_dir = staging_dir or self._new_staging_folder()
        partition_dirs = self._folder.names(f"{staging_dir}/*=*")
        while not self.has(batch):
            base_commit = self.current()
            if not set(replaced) <= set(base_commit.folders) or after_version not in (
                None,
                base_commit.version,
            ):
                raise WriteConflict(f"{self.path} was changed by another job")
            version_dir = _version_folder(base_commit.version + 1)
            added = [f"{version_dir}/{name}" for name in partition_dirs]
            counters = Counter(base_commit.counters)
            counters.update(counts or {})
            new_commit = Commit(
                base_commit.version + 1,
                sorted(set(base_commit.folders).difference(replaced).union(added)),
                base_commit.batches | dict([batch] if batch else []),
                dict(counters),
                base_commit.marks | dict(marks or {}),
            )
            self._folder.write_text(
                f"{staging_dir}/{_COMMIT_FILE}", json.dumps(asdict(new_commit))
            )
            if self._folder.rename(staging_dir, version_dir):
                self._commit, self._own_version = new_commit, new_commit.version
                self._own_folders = self._own_folders.difference([staging_dir]).union(
                    added
                )
                return

    def _new_staging_folder(self) -> str:
        name = f"staging/{uuid.uuid4().hex}"
        self._own_folders.add(name)
        return name

    @staticmethod
    def _cluster(rows: DataFrame, sort_columns: list[str]) -> DataFrame:
        """Range-partition by ``sort_columns``, using the input partition id as a tiebreaker to split skewed keys."""
        return (
            rows.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*sort_columns, "_origin")
            .drop("_origin")
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
        )
