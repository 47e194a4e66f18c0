"""Tests for the producer, consumers, processor and loader, using sample orders with hand-computed results."""

import time
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from orderflow.model import EVENTS_TOPIC, WINDOWS_TOPIC
from orderflow.operators.retry import apply_with_retries
from orderflow.operators.slicing import BatchConfig
from orderflow.orders.state import ORDERS
from orderflow.plans import workers_sql
from orderflow.session import session_settings
from orderflow.sources.broker_client import BrokerClient
from orderflow.sources.datasets import read_dataset
from orderflow.sources.message_log import MESSAGE_ARRIVAL_ORDER, MessageLog
from orderflow.streaming.consumers import (
    ClassifyingConsumer,
    ConsumerGroupReader,
    OffsetStore,
)
from orderflow.streaming.flow import OrderFlow
from orderflow.streaming.processor import OrderStreamProcessor
from orderflow.streaming.replay import Replay
from orderflow.topics import rewrite
from orderflow.topics.groups import get_committed_offsets
from orderflow.topics.producer import (
    REJECTED_ACTIONS,
    build_delivery_report,
    publish_actions,
)
from orderflow.warehouse.views import STATUS_DAILY
from tests import wire
from tests.support import assert_same_rows, frame, collect_sorted, run_sql

MIDNIGHT = datetime(2024, 2, 1)
IMMEDIATE_BATCHING = BatchConfig(fewest=1)


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


# Payment 5 occurs exactly one minute after payment 2, in the next month. Action 7 reuses an order ID.
ACTIONS = [
    (1, "OrderCreated", 1001, 1, 55.0, at(-120)),
    (2, "OrderPaid", 1001, 1, 100.5, at(-60)),
    (3, "OrderPaid", 1002, 1, 250.25, at(-29.876544)),
    (4, "OrderPaid", 2001, 2, 400.0, at(-29.876001)),
    (5, "OrderPaid", 1003, 1, 1000.99, at(0)),
    (6, "OrderCancelled", 2002, 2, 70.0, at(5)),
    (7, "OrderCreated", 1001, 2, None, at(10)),
    (8, "OrderPaid", 2002, 2, float("nan"), at(11)),
]
STATUS_ROWS = [
    (date(2024, 1, 31), "created", "RUB", 1, 0, 0),
    (date(2024, 1, 31), "paid", "RUB", 3, 750.75, 250.25),
    (date(2024, 2, 1), "cancelled", "RUB", 1, 0, 0),
    (date(2024, 2, 1), "created", "RUB", 1, 0, 0),
    (date(2024, 2, 1), "paid", "RUB", 1, 1000.99, 1000.99),
]


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def make_messages_df(spark, *messages: tuple[str, float, bytes | None]):
    rows = [
        (topic, 0, offset, at(second), b"key", value)
        for offset, (topic, second, value) in enumerate(messages)
    ]
    return frame(spark, "topic_messages", rows)


def test_flow_resumes_after_restart_and_is_idempotent(spark, registry, tmp_path):
    reports = []
    for actions in (ACTIONS[:2], ACTIONS, ACTIONS):
        flow = OrderFlow(spark, str(tmp_path), registry)
        reports.append(
            flow.run(frame(spark, "order_actions", actions), IMMEDIATE_BATCHING)
        )

    assert reports == [(2, 0, 0), (5, 1, 0), (0, 0, 0)]
    tables = flow.loader.tables
    assert collect_sorted(tables["customer_totals"].read(), "total_amount") == [
        (100.5,),
        (350.75,),
        (400,),
        (1351.74,),
    ]
    assert collect_sorted(tables["order_windows"].read(), "window_count") == [
        (100,),
        (350,),
        (400,),
        (1251,),
    ]
    assert collect_sorted(STATUS_DAILY.read(spark, flow.warehouse)) == STATUS_ROWS
    state_dir = f"{tmp_path}/producer"
    assert collect_sorted(
        REJECTED_ACTIONS.under(spark, state_dir).read(), "action_id", "reason"
    ) == [(8, "invalid:amount")]
    assert collect_sorted(
        ORDERS.under(spark, state_dir).read(), "order_id", "customer_id", "status"
    ) == [
        ("order-1001", "customer-2", "created"),
        ("order-1002", "customer-1", "paid"),
        ("order-1003", "customer-1", "paid"),
        ("order-2001", "customer-2", "paid"),
        ("order-2002", "customer-2", "cancelled"),
    ]


def test_consumer_accepts_any_group_name_and_counts_skipped_messages(
    spark, registry, tmp_path
):
    valid_message = wire.frame_record(wire.EVENT, wire.make_order_event("OrderShipped"))
    consumer = ClassifyingConsumer(
        spark, str(tmp_path), registry, "../счета [new] 100%"
    )
    Replay(
        make_messages_df(
            spark, (EVENTS_TOPIC, 0, valid_message), (EVENTS_TOPIC, 0, None)
        ),
        MESSAGE_ARRIVAL_ORDER,
    ).through(consumer)
    assert collect_sorted(consumer.output.read(), "group_id", "outcome") == [
        (consumer.group, "created")
    ]
    assert consumer.output.counters()["skipped"] == 1
    assert consumer.has_run()


def make_payment_message(second: float, amount: float, **overrides) -> tuple:
    return (
        EVENTS_TOPIC,
        second,
        wire.frame_record(
            wire.EVENT, wire.make_order_event(amount=amount, **overrides)
        ),
    )


def test_processor_scans_and_decodes_source_once(spark, registry, tmp_path):
    processor = OrderStreamProcessor(
        spark, str(tmp_path), registry, MessageLog(spark, str(tmp_path / "out"))
    )
    query = processor.start(
        Replay(
            make_messages_df(
                spark, make_payment_message(0, 1), make_payment_message(1, 2)
            ),
            MESSAGE_ARRIVAL_ORDER,
            IMMEDIATE_BATCHING,
        ).stream()
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    assert query.lastProgress.numInputRows == 2


def test_retries_preserve_per_key_order_and_back_off_concurrently_across_keys(spark):
    def handler(row, attempt):
        if attempt <= row["failures"]:
            raise ValueError(f"attempt {attempt} at {time.time()}")

    failure_cases = [
        (key, *case) for key in range(20) for case in enumerate([2, 0, 3, 1])
    ]
    input_df = frame(spark, "key int, n int, failures int", failure_cases)
    input_df = input_df.selectExpr("*", "IF(key > 0, struct(failures), NULL) AS record")
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        "spark.sql.shuffle.partitions": "1",
    }
    start_time = time.time()
    with session_settings(spark, small_batch_conf):
        results = collect_sorted(
            apply_with_retries(
                input_df,
                handler,
                "record",
                ["key"],
                ["n"],
                attempts=3,
                pause_seconds=0.3,
            )
        )

    outcomes = {
        (failures, len(calls), error and error[:9])
        for key, _, failures, calls, error in results
        if key
    }
    assert outcomes == {(0, 1, None), (1, 2, None), (2, 3, None), (3, 3, "attempt 3")}
    for key in range(20):
        key_calls = [
            call
            for row_key, _, _, calls, _ in results
            if row_key == key
            for call in calls
        ]
        assert key_calls == sorted(key_calls)
        assert len(key_calls) == (9 if key else 0)
    last_attempt_times = [
        float(error.rpartition(" ")[2]) for *_, error in results if error
    ]
    assert min(last_attempt_times) >= start_time + 4 * 0.3
    assert max(last_attempt_times) - min(last_attempt_times) < 0.3


def test_null_records_are_not_shuffled_by_key(spark):
    input_df = spark.range(400, numPartitions=4).selectExpr(
        "0 AS key", "id", "IF(id = 0, struct(id), NULL) AS record"
    )
    result_df = apply_with_retries(
        input_df, lambda row, attempt: None, "record", ["key"], ["id"]
    )
    results = collect_sorted(result_df, "id", "calls", "error", "spark_partition_id()")
    assert [row[:3] for row in results] == [
        (n, [] if n else [0], None) for n in range(400)
    ]
    assert len({partition_id for *_, partition_id in results[1:]}) == 4


def test_second_reader_resumes_from_committed_offsets_without_redelivery(
    spark, awkward_dir, tmp_path
):
    offset_store = OffsetStore(spark, str(tmp_path))
    offset_store.commit(
        get_committed_offsets(read_dataset(spark, awkward_dir, "offset_commits"))
    )
    delivered_counts = []
    for name in ("first", "second"):
        reader = ConsumerGroupReader(spark, str(tmp_path / name), offset_store)
        Replay(
            read_dataset(spark, awkward_dir, "topic_messages"),
            MESSAGE_ARRIVAL_ORDER,
            IMMEDIATE_BATCHING,
        ).through(reader)
        delivered_counts.append(reader.delivered.read().count())
    assert delivered_counts == [
        run_sql(awkward_dir, workers_sql.RESUME_CONSUMER_GROUPS).num_rows,
        0,
    ]


def test_offset_rewind_is_not_overwritten_by_running_reader(spark, tmp_path):
    def commit(offset: int) -> None:
        offset_store.commit(
            frame(spark, "offset_commits", [(0, "group", "t", 0, offset, MIDNIGHT)])
        )

    offset_store = OffsetStore(spark, str(tmp_path))
    commit(2)
    reader = ConsumerGroupReader(spark, str(tmp_path / "reader"), offset_store)
    commit(1)
    Replay(
        make_messages_df(spark, *[("t", 0, None)] * 4),
        MESSAGE_ARRIVAL_ORDER,
        IMMEDIATE_BATCHING,
    ).through(reader)
    assert collect_sorted(reader.delivered.read(), "msg_offset") == [(2,), (3,)]
    assert collect_sorted(offset_store.read(), "next_offset") == [(1,)]


def test_producer_reports_broker_errors_and_resends_only_failed_messages(
    spark, registry, tmp_path
):
    sent_keys_path = tmp_path / "sent"

    def make_failing_broker(failing_key: bytes) -> BrokerClient:
        def send(message, attempt):
            if message["msg_key"] == failing_key:
                raise ConnectionError("made-up outage")
            with sent_keys_path.open("ab") as file:
                file.write(message["msg_key"] + b"\n")

        return BrokerClient(send, pause_seconds=0)

    actions_df = frame(spark, "order_actions", ACTIONS)
    state_dir = str(tmp_path / "producer")
    assert publish_actions(
        actions_df, registry, make_failing_broker(b"order-1001"), state_dir
    ) == (4, 1, 3)
    failed_df = build_delivery_report(spark, state_dir).filter("outcome != 'delivered'")
    assert collect_sorted(failed_df, "action_id", "reason") == [
        *((n, "made-up outage") for n in (1, 2, 7)),
        (8, "invalid:amount"),
    ]
    assert publish_actions(
        actions_df, registry, make_failing_broker(b""), state_dir
    ) == (3, 0, 0)
    assert collect_sorted(
        build_delivery_report(spark, state_dir).groupBy("outcome").count()
    ) == [("delivered", 7), ("rejected", 1)]
    assert len(sent_keys_path.read_bytes().split()) == 7


def test_schema_migration_is_idempotent(spark, registry, awkward_dir, tmp_path):
    messages_df = read_dataset(spark, awkward_dir, "topic_messages").filter(
        F.col("topic") == EVENTS_TOPIC
    )
    first_output, quarantine = rewrite.migrate_schemas(
        messages_df, registry, str(tmp_path / "once")
    )
    second_output, _ = rewrite.migrate_schemas(
        first_output.read(), registry, str(tmp_path / "twice")
    )

    assert_same_rows(
        second_output.read().select(messages_df.columns),
        first_output.read().select(messages_df.columns),
    )
    assert second_output.read().filter("changed").isEmpty()
    metadata_df = messages_df.drop("msg_value")
    migrated_df, quarantined_df = (
        df.select(metadata_df.columns)
        for df in (first_output.read(), quarantine.read())
    )
    assert_same_rows(migrated_df.union(quarantined_df), metadata_df)


def test_republish_reports_delivery_counts_and_quarantines_unencodable_rows(
    spark, registry, tmp_path
):
    windows_df = frame(
        spark,
        "order_windows",
        [("", "1min", count, MIDNIGHT, MIDNIGHT) for count in (5, 5, 2**31)],
    )
    log = MessageLog(spark, str(tmp_path / "topics"))
    quarantine = rewrite.UNENCODABLE_ROWS.under(spark, str(tmp_path))
    assert rewrite.republish(
        {WINDOWS_TOPIC: windows_df}, registry, log, quarantine
    ) == {WINDOWS_TOPIC: 2}
    assert collect_sorted(log.read(), "msg_offset", "msg_key") == [(0, b""), (1, b"")]
    assert collect_sorted(
        quarantine.read(), "get_json_object(row_json, '$.window_count')"
    ) == [(str(2**31),)]
