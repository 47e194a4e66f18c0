"""A Parquet-backed message log with Kafka-style topics, keys, partitions and offsets, readable as a stream."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.expressions import typed_literal, map_lookup
from orderflow.model import TOPIC_PARTITIONS
from orderflow.session import cached
from orderflow.sources.datasets import SCHEMAS
from orderflow.sources.folder import Folder
from orderflow.sources.table import (
    BATCH_BYTES,
    BatchId,
    Commit,
    Table,
    TableSpec,
    WriteConflict,
    partition_by_column,
)

# Sort columns that put a topic's messages in arrival order.
MESSAGE_ARRIVAL_ORDER = ("msg_ts", "partition_id", "msg_offset")

# Lineage of a published message: the source message's partition and offset, or the source row's id.
SOURCE_POSITION_COLUMNS = ("source_partition", "source_offset")
POSITION_TO_SOURCE_EXPRS = (
    "partition_id AS source_partition",
    "msg_offset AS source_offset",
)
SOURCE_TO_POSITION_EXPRS = (
    "source_partition AS partition_id",
    "source_offset AS msg_offset",
)
SOURCE_ARRIVAL_ORDER = ("msg_ts", *SOURCE_POSITION_COLUMNS)

MESSAGE_LOG = TableSpec(
    "topics",
    f"{SCHEMAS['topic_messages']}, source_partition bigint, source_offset bigint",
    partition_by_column("topic", "string"),
)

# Key under which a topic partition's end offset is stored in the commit metadata.
_TOPIC_PARTITION_EXPR = "concat(topic, '/', partition_id)"
_LATEST_FILE_KEY = "newest_file"


class TopicSink(Protocol):
    """Interface for sinks that jobs publish messages to."""

    def publish(
        self,
        messages: DataFrame,
        batch: BatchId | None = None,
        counts: Mapping[str, int] | None = None,
        order: Sequence[str] = SOURCE_ARRIVAL_ORDER,
    ) -> DataFrame | None:
        """Publish rows with ``topic``, ``msg_key``, ``msg_value``, ``msg_ts`` and optionally ``headers``.

        Sinks that can reject individual messages return them with an ``error`` column. Others deliver all or raise.
        """


class MessageLog:
    """Stores any number of topics in one directory. Each append is atomic across topics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: Mapping[str, int] | None = None,
        spec: TableSpec = MESSAGE_LOG,
    ):
        """``partitions`` overrides partition counts; unconfigured topics default to one. ``spec`` may add columns."""
        self.partitions = {**TOPIC_PARTITIONS, **(partitions or {})}
        if min(self.partitions.values()) < 1:
            raise ValueError("a topic needs at least one partition")
        self.table = Table(spark, path, spec)

    def read(self, *topics: str) -> DataFrame:
        """Read messages from the given topics (all by default)."""
        return self.table.read(topics or None)

    def read_stream(self, *topics: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the given topics (all by default) from the beginning, in publish order, as bounded micro-batches."""
        messages = self.table.read_stream(batch_bytes)
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages

    def counters(self) -> Counter[str]:
        """Return the delivered message count per topic, along with any publisher-supplied counters."""
        return self.table.counters()

    def publish(
        self,
        messages: DataFrame,
        batch: BatchId | None = None,
        counts: Mapping[str, int] | None = None,
        order: Sequence[str] = SOURCE_ARRIVAL_ORDER,
    ) -> None:
        """Append messages, unless ``batch`` is already committed.

        A message's partition is the CRC-32 of its key modulo the topic's partition count; messages without
        a key are distributed evenly. Contiguous offsets are assigned in ``order``, from the committed end offsets.

        A single shuffle range-partitions the messages by ``order``, which also splits skewed topic partitions. Row
        counts per range and partition determine each range's starting offsets. Each range writes one file per topic.
        """
        if self.table.has(batch):
            return
        partition_hash = F.expr(
            f"coalesce(crc32(msg_key), xxhash64({', '.join(order)}))"
        )
        sorted_df = (
            messages.withColumn(
                "partition_id",
                F.pmod(
                    partition_hash, map_lookup(self.partitions, "topic", "bigint", 1)
                ),
            )
            .repartitionByRange(*order)
            .sortWithinPartitions("topic", "partition_id", *order)
            .selectExpr(
                "*",
                "spark_partition_id() AS _range",
                "monotonically_increasing_id() AS _row",
            )
        )
        with cached(sorted_df):
            range_stats = (
                sorted_df.groupBy("_range", "topic", F.expr(_TOPIC_PARTITION_EXPR))
                .agg(F.min("_row"), F.count("*"))
                .collect()
            )
            # If a concurrent publisher commits first, retry with offsets reassigned from the new end offsets.
            while True:
                with suppress(WriteConflict):
                    return self._append_runs(
                        sorted_df, sorted(range_stats), batch, counts
                    )

    def restore(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        """Append messages, preserving their existing partitions, offsets and file order."""
        if self.table.has(batch):
            return
        base_commit = self.table.current()
        staging_dir = self._stage(messages)
        topic_counts = Counter()
        end_offsets = {}
        by_partition = self.table.read_staged(staging_dir).groupBy(
            "topic", F.expr(_TOPIC_PARTITION_EXPR)
        )
        for topic, partition, row_count, end_offset in by_partition.agg(
            F.count("*"), F.max("msg_offset") + 1
        ).collect():
            topic_counts[topic] += row_count
            end_offsets[partition] = max(
                end_offset, base_commit.marks.get(partition, end_offset)
            )
        self._commit(staging_dir, base_commit, batch, topic_counts, end_offsets)

    def _append_runs(
        self,
        sorted_df: DataFrame,
        range_stats: list,
        batch: BatchId | None,
        counts: Mapping | None,
    ) -> None:
        base_commit = self.table.current()
        counters = Counter(counts)
        end_offsets = {}
        offset_deltas = [
            {} for _ in range(range_stats[-1][0] + 1 if range_stats else 0)
        ]
        for range_id, topic, partition, first_row_id, row_count in range_stats:
            start_offset = end_offsets.get(
                partition, base_commit.marks.get(partition, 0)
            )
            offset_deltas[range_id][partition], end_offsets[partition] = (
                start_offset - first_row_id,
                start_offset + row_count,
            )
            counters[topic] += row_count
        offset_delta = typed_literal(offset_deltas, "array<map<string, bigint>>")[
            F.col("_range")
        ][F.expr(_TOPIC_PARTITION_EXPR)]
        staging_dir = self._stage(
            sorted_df.withColumn("msg_offset", F.col("_row") + offset_delta)
        )
        self._commit(staging_dir, base_commit, batch, counters, end_offsets)

    def _stage(self, messages: DataFrame) -> str:
        null_exprs = [
            f"NULL AS {name}"
            for name in ("headers", *SOURCE_POSITION_COLUMNS)
            if name not in messages.columns
        ]
        return self.table.stage(messages.selectExpr("*", *null_exprs))

    def _commit(
        self,
        staging_dir: str,
        base_commit: Commit,
        batch: BatchId | None,
        counts: Counter,
        end_offsets: dict,
    ) -> None:
        table_dir = Folder(self.table.spark, self.table.path)
        latest_mtime = table_dir.date_by_name(
            f"{staging_dir}/*/part-*", after=base_commit.marks.get(_LATEST_FILE_KEY, 0)
        )
        marks = {**end_offsets, _LATEST_FILE_KEY: latest_mtime}
        self.table.commit(
            staging_dir,
            batch=batch,
            counts=counts,
            marks=marks,
            after_version=base_commit.version,
        )
