"""Test that hot keys are distributed across tasks and that physical plans are suitable for large inputs."""

import json

import pytest
from pyspark.sql import functions as F

from orderflow.operators import ordered, skew
from orderflow.operators.merges import top_n_per_key
from orderflow.operators.ordered import (
    HotKeySegmenter,
    running_sum,
    with_ordered_measures,
)
from orderflow.plans import events, reports, topics, topics_sql, warehouse
from orderflow.session import session_settings
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_sorted,
    get_physical_plan,
    run_sql,
)

NUM_ROWS = 300_000
NUM_PARTITIONS = 32


@pytest.fixture
def cluster_like(spark):
    """Force shuffles into many partitions, with AQE coalescing and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key has a third of the rows, all with the same timestamp."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS key", "IF(id % 3 = 0, 0, id) AS at"
    )


def compute_max_task_share(df, required_col: str) -> float:
    task_stats_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(required_col))
    )
    return max(row[1] for row in task_stats_df.collect()) / NUM_ROWS


def test_running_sum_distributes_hot_key_across_tasks(skewed, cluster_like):
    numbered_df = with_ordered_measures(
        skewed, ["key"], ["at", "id"], number=running_sum("1")
    )
    assert compute_max_task_share(numbered_df, "number") < 0.1
    assert numbered_df.filter("key = -1 AND number != id / 3 + 1").isEmpty()


def test_salted_join_distributes_exact_duplicates_across_tasks(
    spark, skewed, cluster_like
):
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "id * 2 AS double")
    joined_df = skew.salted_join(skewed.drop("id"), lookup_df, ["key"])
    assert compute_max_task_share(joined_df, "double") < 0.2
    assert joined_df.filter("double = key * 2").count() == NUM_ROWS


def test_hot_key_sample_size_is_bounded(skewed, cluster_like):
    hot_keys = skew.find_hot_keys(skewed, ["key"], ["id"])
    assert len(hot_keys.hashes) == 1
    assert len(hot_keys.positions) <= skew.SAMPLES_PER_PARTITION * NUM_PARTITIONS


def test_hot_key_is_detected_at_any_input_size(skewed, cluster_like):
    hashes = [
        skew.find_hot_keys(skewed.filter(f"id < {num_rows}"), ["key"]).hashes
        for num_rows in (30, 3000, NUM_ROWS)
    ]
    assert len(hashes[0]) == 1
    assert hashes[0] == hashes[1] == hashes[2]


def test_optimizer_does_not_inline_segment_search_at_max_sample_size(
    skewed, monkeypatch
):
    positions = [
        json.dumps({"_key": 0, "id": row_id}) for row_id in range(skew.MAX_SAMPLES)
    ]
    monkeypatch.setattr(
        ordered, "find_hot_keys", lambda *_: skew.HotKeys([], [0], positions)
    )
    numbered_df = with_ordered_measures(
        skewed.filter("id < 100"), [], ["id"], number=running_sum("1")
    )
    assert collect_sorted(numbered_df, "id", "number") == [
        (row_id, row_id + 1) for row_id in range(100)
    ]
    assert get_physical_plan(numbered_df).count(") Generate") >= 3


def test_chained_scans_without_hot_keys_use_one_shuffle_and_no_join(
    skewed, cluster_like
):
    uniform_df = skewed.filter("key >= 0")
    segmenter = HotKeySegmenter(uniform_df, ["key"], ["id"])
    numbered_df = segmenter.scan(uniform_df, number=running_sum("1"))
    plan = get_physical_plan(
        segmenter.scan_derived(numbered_df, so_far=running_sum("number"))
    )
    assert plan.count(") Exchange") == 1
    assert "Join" not in plan


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        skew.salted_join(skewed, skewed, ["key"], "full")


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        top_n_per_key(skewed, ["key"], [F.desc("id")], 3, "rank")
    )
    top_n_df = top_n_per_key(
        skewed.filter("key = -1"), ["key"], [F.asc("id")], 1500, "rank"
    )
    assert collect_sorted(top_n_df, "rank", "id") == [
        (index + 1, 3 * index) for index in range(1500)
    ]


def test_consumer_lag_uses_shuffle_join_when_offsets_exceed_broadcast_limit(
    spark, awkward_dir, cluster_like, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10)
    lag_df = topics.consumer_lag(spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(lag_df)
    assert_same_rows(lag_df, run_sql(awkward_dir, topics_sql.CONSUMER_LAG))


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark):
    plan = get_physical_plan(reports.customer_running_total(spark, data_dir("sf0.001")))
    assert "EqualTo(event_type,OrderPaid)" in plan
    assert "payload:struct<customer_id:string,amount:double>" in plan


def test_topic_filter_is_pushed_down_and_messages_are_decoded_once(spark):
    plan = get_physical_plan(warehouse.flatten_orders_raw(spark, data_dir("sf0.001")))
    assert "EqualTo(topic,orders-transformed)" in plan
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job",
    [
        events.validate_event_documents,
        events.normalize_timestamps,
        events.build_envelope,
    ],
)
def test_row_wise_jobs_avoid_python_udfs_and_shuffles(spark, job):
    plan = get_physical_plan(job(spark, data_dir("sf0.001")))
    assert "Python" not in plan
    assert "Exchange" not in plan
