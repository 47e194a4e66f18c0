"""Test that the cost of reading a table in batches is independent of its file layout and the batch count."""

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from orderflow.operators import slicing
from orderflow.operators.slicing import BATCH_ROWS_SETTING, BatchConfig, TableSlices
from orderflow.session import session_settings
from orderflow.streaming.replay import Replay

NUM_ROWS = 4800
NUM_ROWS_LARGE = 150_000


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    """Return a table of 16 files that each span the full time range, with a third of the rows sharing one timestamp."""
    path = str(tmp_path_factory.mktemp("shuffled") / "rows")
    spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 7, hash(id)) AS clock", "id"
    ).repartition(16).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def four_cores(spark, monkeypatch):
    """Pin the default parallelism to 4, regardless of the machine's core count."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "4"}):
        yield


@pytest.mark.parametrize("count", [3, 12])
def test_slices_read_one_file_each_and_cover_every_row_once(shuffled, count):
    slices = list(TableSlices(shuffled, ["clock", "id"], BatchConfig(fewest=count)))
    file_tables = [
        pq.read_table(path) for slice_df in slices for path in slice_df.inputFiles()
    ]
    assert len(slices) == len(file_tables) == count
    assert sum(map(len, file_tables)) == NUM_ROWS
    assert max(map(len, file_tables)) < 1.5 * NUM_ROWS / count
    sort_keys = [
        key for table in file_tables for key in sorted(zip(*table.to_pydict().values()))
    ]
    assert sort_keys == sorted(set(sort_keys))


def test_batch_size_is_read_from_session_config(spark, shuffled):
    with session_settings(spark, {BATCH_ROWS_SETTING: "1000"}):
        assert len(list(TableSlices(shuffled, ["id"]))) == 5


def test_replay_batches_use_all_cores_and_preserve_order(spark, four_cores, tmp_path):
    batches = []

    def record_task_stats(batch_df, batch_id):
        aggregations = (
            F.count("*").alias("rows"),
            F.min("id").alias("first"),
            F.max("id").alias("last"),
        )
        batches.append(
            batch_df.groupBy(F.spark_partition_id()).agg(*aggregations).collect()
        )

    writer = (
        Replay(spark.range(NUM_ROWS_LARGE), ["id"])
        .stream()
        .writeStream.foreachBatch(record_task_stats)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()

    assert [len(tasks) for tasks in batches] == [4, 4, 4]
    tasks = [
        task for tasks in batches for task in sorted(tasks, key=lambda task: task.first)
    ]
    assert sum(task.rows for task in tasks) == NUM_ROWS_LARGE
    assert max(task.rows for task in tasks) < 1.5 * NUM_ROWS_LARGE / 12
    assert [task.first for task in tasks] == [
        0,
        *(task.last + 1 for task in tasks[:-1]),
    ]


def test_slice_count_is_preserved_when_ties_reduce_file_count(spark, four_cores):
    slices = TableSlices(
        spark.range(NUM_ROWS_LARGE).selectExpr("id % 3 AS clock"), ["clock"]
    )
    assert [slice_df.groupBy("clock").count().collect() for slice_df in slices] == [
        [(n, NUM_ROWS_LARGE // 3)] for n in range(3)
    ]


def test_slice_partitioning_respects_small_file_limit(spark, four_cores, monkeypatch):
    monkeypatch.setattr(slicing, "MOST_SMALL_FILES", 6)
    slices = list(TableSlices(spark.range(NUM_ROWS_LARGE), ["id"]))
    assert [len(slice_df.inputFiles()) for slice_df in slices] == [2, 2, 2]
    assert sum(slice_df.count() for slice_df in slices) == NUM_ROWS_LARGE
