"""Tests for table and topic storage: file layout, idempotent writes, failures and concurrent writers."""

import zlib
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderflow.operators.merges import aggregate_per_key
from orderflow.session import session_settings
from orderflow.sources.message_log import MessageLog
from orderflow.sources.table import (
    BatchId,
    TableSpec,
    WriteConflict,
    partition_by_month,
)
from orderflow.streaming.relay import Relay
from orderflow.warehouse.tables import read_between
from orderflow.warehouse.upkeep import compact
from tests.support import frame, collect_sorted

SPEC = TableSpec(
    "facts",
    "key string, at timestamp_ntz, value bigint",
    partition_by_month("at"),
    sort_by=("key", "at"),
)
JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))
ROWS = [("a", JANUARY, 1), ("b", FEBRUARY, 2), ("c", MARCH, 3)]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: SPEC.under(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return frame(spark, SPEC.columns, ROWS)


def collect_table_rows(table) -> list[tuple]:
    return collect_sorted(table.read(), *table.columns)


def test_append_is_idempotent_per_writer_and_batch(reopen, rows):
    assert collect_table_rows(reopen()) == []
    for batch_id in [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ]:
        reopen().append(rows, batch_id, {"seen": 3})
    assert collect_table_rows(reopen()) == sorted(ROWS * 3)
    assert reopen().counters()["seen"] == 9


def test_files_are_partitioned_by_month_and_sorted_by_key(spark, reopen):
    date_expr = "DATE '2025-01-01' + int(id % 59)"
    input_df = spark.range(3000).selectExpr(
        "string(hash(id) % 50) AS key", f"{date_expr} AS at", "id AS value"
    )
    reopen().replace(input_df)
    reopen().replace(input_df)
    files = [
        Path(path.removeprefix("file://")) for path in reopen().read().inputFiles()
    ]
    assert {path.parent.name for path in files} == {
        "event_month=202501",
        "event_month=202502",
    }
    keys_per_file = [
        [(row["key"], row["at"]) for row in pq.ParquetFile(path).read().to_pylist()]
        for path in files
    ]
    assert all(file_keys == sorted(file_keys) for file_keys in keys_per_file)
    assert sum(map(len, keys_per_file)) == 3000


def test_time_range_read_prunes_partitions(reopen, rows):
    reopen().append(rows)
    february_df = read_between(reopen(), "at", FEBRUARY, MARCH)
    assert all("event_month=202502" in path for path in february_df.inputFiles())
    assert collect_sorted(february_df, "key") == [("b",)]


def test_failed_write_leaves_table_unchanged(reopen, rows):
    reopen().append(rows)
    failing_df = rows.repartition(3).withColumn(
        "value", F.expr("IF(key = 'c', raise_error('made-up failure'), 0)")
    )
    for write in (reopen().append, reopen().replace):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
    assert collect_table_rows(reopen()) == ROWS


def test_rewrite_preserves_concurrently_appended_rows(reopen, rows):
    def negate_with_concurrent_append(existing_df):
        reopen().append(rows.filter("key = 'a'"))
        return existing_df.withColumn("value", -F.col("value"))

    reopen().append(rows)
    reopen().rewrite(negate_with_concurrent_append, [202501])
    assert collect_table_rows(reopen()) == [("a", JANUARY, -1), *ROWS]


def test_rewrite_raises_write_conflict_on_concurrent_partition_drop(reopen, rows):
    def drop_partition_concurrently(existing_df):
        reopen().drop([202501])
        return existing_df

    reopen().append(rows)
    with pytest.raises(WriteConflict):
        reopen().rewrite(drop_partition_concurrently, [202501])
    assert collect_table_rows(reopen()) == ROWS[1:]


def test_release_deletes_only_directories_written_by_same_instance(reopen, rows):
    reopen().append(rows)
    table = reopen()
    table.append(rows)
    table.drop([202501])
    previous_run_dir, current_run_dir = map(Path, table.retired_folders())
    table.release()
    assert previous_run_dir.exists()
    assert not current_run_dir.exists()
    assert collect_table_rows(table) == sorted(ROWS[1:] * 2)


def test_compaction_merges_grown_partitions_and_append_never_compacts(
    spark, tmp_path, rows
):
    summing_spec = replace(
        SPEC, merge=lambda df: aggregate_per_key(df, ["key", "at"], value="sum")
    )
    table = summing_spec.under(spark, str(tmp_path))
    table.append(
        spark.range(5000).selectExpr(
            "md5(string(id)) AS key", f"'{JANUARY}' AS at", "0 AS value"
        )
    )
    for _ in range(3):
        table.append(rows)
    assert len(table.live_folders()) == 1 + 3 * len(ROWS)
    assert compact(table) == ["202502", "202503"]
    assert compact(table) == []
    assert len(table.live_folders()) == 4 + 2
    assert collect_sorted(table.read().filter("value > 0")) == [
        (key, at, 3 * value) for key, at, value in ROWS
    ]


MESSAGE_SCHEMA = "topic string, msg_key binary, msg_value binary, msg_ts timestamp_ntz, source_offset bigint"


def test_log_partitions_by_key_hash_and_assigns_contiguous_offsets(spark, tmp_path):
    messages = [
        ("t", b"hot" if n % 2 else bytes([n]), b"value", JANUARY, n) for n in range(120)
    ]
    for batch_number, batch in [
        (0, messages[:70]),
        (0, messages[:70]),
        (1, messages[70:]),
    ]:
        log = MessageLog(spark, str(tmp_path), {"t": 5})
        log.publish(
            frame(spark, MESSAGE_SCHEMA, reversed(batch)),
            BatchId("test", batch_number),
            order=["source_offset"],
        )

    partitions = [zlib.crc32(key) % 5 for _, key, *_ in messages]
    expected = [
        (n, partition, partitions[:n].count(partition))
        for n, partition in enumerate(partitions)
    ]
    assert (
        collect_sorted(log.read("t"), "source_offset", "partition_id", "msg_offset")
        == expected
    )
    assert log.counters() == {"t": 120}


def test_concurrent_publishers_get_unique_offsets(spark, tmp_path, monkeypatch):
    slow_log, fast_log = (MessageLog(spark, str(tmp_path)) for _ in range(2))
    original_stage = slow_log.table.stage

    def stage_with_concurrent_publish(df):
        fast_log.publish(
            frame(spark, MESSAGE_SCHEMA, [("t", b"quick", b"", MARCH, 0)]),
            BatchId("quick", 0),
            order=["msg_ts"],
        )
        return original_stage(df)

    monkeypatch.setattr(slow_log.table, "stage", stage_with_concurrent_publish)
    slow_log.publish(
        frame(spark, MESSAGE_SCHEMA, [("t", b"slow", b"", MARCH, 0)]), order=["msg_ts"]
    )
    assert collect_sorted(fast_log.read(), "msg_offset", "msg_key") == [
        (0, b"quick"),
        (1, b"slow"),
    ]


def test_stream_can_start_before_topic_exists(spark, tmp_path):
    source = MessageLog(spark, str(tmp_path / "source"))
    sink = MessageLog(spark, str(tmp_path / "sink"))
    stream_df = source.read_stream("t")
    relay = Relay(spark, str(tmp_path / "relay"), sink)
    relay.run(stream_df)
    messages = [
        ("t", None, b"1", MARCH, 1),
        ("t", None, None, JANUARY, 2),
        ("other", b"k", b"3", MARCH, 3),
    ]
    source.publish(frame(spark, MESSAGE_SCHEMA, messages), order=["source_offset"])
    relay.run(stream_df)
    assert collect_sorted(sink.read(), "msg_offset", "msg_key", "msg_value") == [
        (0, None, b"1"),
        (1, None, None),
    ]


def test_stream_reads_large_append_in_bounded_ordered_batches(spark, tmp_path):
    log = MessageLog(spark, str(tmp_path / "log"), {"t": 3})
    batches = []
    messages_df = spark.range(400).selectExpr(
        "'t' AS topic", "binary(string(id % 7)) AS msg_key", "id AS source_offset"
    )
    messages_df = messages_df.withColumns(
        {"msg_value": F.lit(b""), "msg_ts": F.lit(None)}
    ).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for predicate in ("source_offset < 200", "source_offset >= 200"):
            log.publish(messages_df.filter(predicate), order=["source_offset"])

    writer = log.read_stream("t", batch_bytes=8000).writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted(batch_df, "source_offset"))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert max(map(len, batches)) < 200
    assert [offset for batch in batches for (offset,) in batch] == list(range(400))
