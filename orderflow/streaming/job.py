"""Base classes for streaming jobs: checkpointing, triggers and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import duration_to_micros, to_timestamp_sql
from orderflow.session import cached, session_settings
from orderflow.sources.folder import Folder
from orderflow.sources.table import BatchId, Table, TableSpec

# Default limit on how far a row's timestamp may trail the latest one a job has seen, e.g. when a partition lags.
ALLOWED_LATENESS = timedelta(hours=1)

_QUERY_SETTINGS = {
    # A no-data batch would emit nothing, and the next batch evicts state anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Each query start clones the session, and by default each clone launches its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

# On a mounted file system, Spark's default checkpoint file manager spawns a process for every rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

# Spark disables adaptive execution for stateful queries, but batch writes run downstream of the stateful operators.
_ADAPTIVE_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored in one shared ``folder``.

    Spark commits a micro-batch only after :meth:`write` returns, and retries it after a failure.
    Each table skips batches it has already committed, which makes the outputs exactly-once.
    """

    output_mode = "append"

    # Source columns the job requires, or empty for all. A replay only needs to copy these.
    reads: Sequence[str] = ()

    # SQL aggregates computed over each batch and passed to ``write`` as ``metrics``.
    tallies: Mapping[str, str] = MappingProxyType({})

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.checkpoint = f"{folder}/checkpoint"

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec`` in the job's folder."""
        return spec.under(self.spark, self.folder)

    def has_run(self) -> bool:
        """Return whether the job has committed at least one batch."""
        return (
            Folder(self.spark, self.checkpoint).last_name("commits/[0-9]*") is not None
        )

    @abstractmethod
    def plan(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to ``source``."""

    @abstractmethod
    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        """Write one non-empty micro-batch produced by :meth:`plan`."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        writer = (
            self.plan(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        checkpoint_settings = (
            _CHECKPOINT_MANAGER_SETTINGS
            if Folder(self.spark, self.checkpoint).is_mounted()
            else {}
        )
        with session_settings(
            source.sparkSession, _QUERY_SETTINGS | checkpoint_settings
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def run(self, source: DataFrame) -> None:
        """Process all input that has arrived since the last run, blocking until done."""
        self.start(source).awaitTermination()

    def _write_batch(self, rows: DataFrame, batch_number: int) -> None:
        # The query ID is tied to the checkpoint, so it has the same lifetime as the batch numbers.
        batch = BatchId(
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_number,
        )
        with session_settings(rows.sparkSession, _ADAPTIVE_WRITE_SETTINGS), cached(
            rows
        ):
            # Collect the metrics in the same pass that computes and caches the batch.
            metric_exprs = (
                F.expr(expr).alias(name)
                for name, expr in {"rows": "count(*)", **self.tallies}.items()
            )
            observation = Observation()
            rows.observe(observation, *metric_exprs).write.save(
                format="noop", mode="append"
            )
            metrics = Row(**observation.get)
            if metrics.rows:
                self.write(rows, batch, metrics)


class WatermarkedJob(StreamJob):
    """A job that evicts state as its arrival-time watermark advances.

    The watermark trails the latest timestamp seen so far by ``lateness``, and the job retains all state needed by
    rows at or after it. Rows behind the watermark cannot be fully processed. They are never dropped, but are
    written to the ``late`` table, whose ``rows`` counter records how many there were.
    """

    clock_column = "received_at"

    # Job-specific metrics, in addition to those needed for watermarking.
    own_tallies: Mapping[str, str] = MappingProxyType({})

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta, late_schema: str
    ):
        if lateness < timedelta(0):
            raise ValueError("lateness cannot be negative")
        super().__init__(spark, folder)
        self.lateness, self.late = lateness, self.table(TableSpec("late", late_schema))

    @property
    def tallies(self) -> Mapping[str, str]:
        return {
            "clock": f"max({self.clock_column})",
            "late": f"count_if({self.is_late()})",
            **self.own_tallies,
        }

    def watermark(self) -> datetime:
        """Return the watermark as of the last completed batch."""
        return datetime.min + timedelta(
            microseconds=self.late.current().marks.get("watermark", 0)
        )

    def is_late(self) -> str:
        """Return the SQL predicate that identifies late rows in the next batch."""
        return f"{self.clock_column} < {to_timestamp_sql(self.watermark())}"

    @abstractmethod
    def advance(
        self, rows: DataFrame, batch: BatchId, metrics: Row, watermark: datetime
    ) -> None:
        """Write the results of a batch whose rows carry a ``late`` flag, and evict state expired at ``watermark``."""

    def write(self, rows: DataFrame, batch: BatchId, metrics: Row) -> None:
        if self.late.has(batch):
            return
        rows = rows.withColumn("late", F.expr(f"({self.is_late()}) IS TRUE"))
        watermark_offset = max(
            self.watermark() - datetime.min,
            metrics.clock - datetime.min - self.lateness,
        )
        self.advance(rows, batch, metrics, datetime.min + watermark_offset)
        # Commit the watermark last so that a retried batch sees the same value.
        staged = self.late.stage(rows.filter("late")) if metrics.late else None
        self.late.commit(
            staged,
            batch=batch,
            counts={"rows": metrics.late},
            marks={"watermark": duration_to_micros(watermark_offset)},
        )
