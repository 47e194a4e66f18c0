"""Tests for the database mirror, the Kafka column mapping and the shared working directory."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from orderflow.session import new_temp_path, get_shared_folder
from orderflow.sources.database import Database, OrderDatabase, get_jdbc_url
from orderflow.sources.kafka import from_kafka_rows, to_kafka_rows
from tests.support import frame, collect_sorted

KAFKA_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
    headers array<struct<key: string, value: binary>>"""


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_upsert_preserves_strings_and_keeps_one_row_per_order(spark):
    database = OrderDatabase(Database(spark, get_jdbc_url(spark), batch_size=2))
    orders = [
        ("", "", ""),
        ("A", "клиент-😀", "paid "),
        ("a", "c", "created"),
        ("a ", "c", "x" * 50_000),
    ]
    database.upsert(frame(spark, "order_state", orders), rows_per_transaction=1)
    # Simulate a task retry, which stages duplicate rows.
    database.upsert(
        frame(
            spark,
            "order_state",
            [("a", "d", "paid"), ("b" * 40_000, "c", "created")] * 2,
        ),
        2,
    )

    expected = sorted(
        [*orders[:2], orders[3], ("a", "d", "paid"), ("b" * 40_000, "c", "created")]
    )
    assert collect_sorted(database.read()) == expected

    with pytest.raises(Exception, match="NULL"):
        database.upsert(
            frame(
                spark, "order_state", [("a", "e", "cancelled"), ("z", None, "created")]
            )
        )
    assert collect_sorted(database.read()) == expected


def test_kafka_column_mapping_round_trips(spark):
    kafka_row = (
        b"k",
        b"v",
        "t",
        2,
        7,
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        [{"key": "error", "value": b"why"}],
    )
    messages_df = from_kafka_rows(frame(spark, KAFKA_SCHEMA, [kafka_row]))
    assert messages_df.dtypes == frame(spark, "topic_messages", []).dtypes
    assert collect_sorted(messages_df) == [
        ("t", 2, 7, datetime(2024, 3, 10, 2, 30), b"k", b"v", [("error", b"why")])
    ]
    assert collect_sorted(
        to_kafka_rows(messages_df, ["msg_offset"]), "*", "headers.key"
    ) == [("t", b"k", b"v", [("error", b"why")], ["error"])]
    assert (
        to_kafka_rows(messages_df.drop("headers"), ["msg_offset"]).first().headers
        is None
    )


def test_temp_paths_are_unique_and_use_configured_checkpoint_dir():
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"}
    )
    assert new_temp_path(session, "job").startswith(
        "hdfs://shared/checkpoints/orderflow/job-"
    )
    assert new_temp_path(session, "job") != new_temp_path(session, "job")


def test_local_mode_without_checkpoint_dir_reuses_one_temp_dir():
    session = make_stub_session("local[2]", {})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("needs_setting", [get_shared_folder, get_jdbc_url])
def test_cluster_does_not_fall_back_to_local_defaults(needs_setting):
    with pytest.raises(RuntimeError, match="set spark"):
        needs_setting(make_stub_session("yarn", {}))
