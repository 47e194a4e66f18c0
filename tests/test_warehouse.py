"""Tests that table maintenance and repairs are idempotent and modify only the affected data."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from orderflow.orders import state
from orderflow.sources.datasets import read_dataset
from orderflow.warehouse import erasure, repair
from orderflow.warehouse.tables import CUSTOMER_TOTALS, ORDER_WINDOWS, ORDERS_RAW
from orderflow.warehouse.upkeep import maintain_table
from orderflow.warehouse.views import CUSTOMER_DAILY, DAILY_VIEWS
from tests import wire
from tests.support import assert_same_rows, frame, collect_sorted

AS_OF = datetime(2025, 3, 10)
RETENTION_CUTOFF = datetime(2025, 1, 9)
RULES = replace(CUSTOMER_TOTALS, retention_days=60)


@pytest.fixture
def totals(spark, tmp_path):
    older_ts = datetime(2025, 1, 1)
    newer_ts = datetime(2025, 1, 2)
    timestamp_pairs = [
        (datetime(2024, 12, 31), older_ts),
        (RETENTION_CUTOFF, older_ts),
        (RETENTION_CUTOFF + timedelta(milliseconds=1), older_ts),
        (datetime(2025, 2, 1), older_ts),
        (AS_OF, newer_ts),
        (AS_OF, newer_ts),
        (AS_OF, older_ts),
    ]
    rows = [
        (insert_no, "c", 1.0, "RUB", *timestamps)
        for insert_no, timestamps in enumerate(timestamp_pairs)
    ]
    return RULES.store(frame(spark, "customer_totals", rows), str(tmp_path))


@pytest.fixture
def raw(spark, awkward_dir):
    return read_dataset(spark, awkward_dir, "orders_raw")


@pytest.fixture
def archive(spark, awkward_dir):
    return read_dataset(spark, awkward_dir, "order_events")


def test_maintenance_processes_only_affected_partitions(spark, totals, monkeypatch):
    february_files = totals.read([202502]).inputFiles()
    assert maintain_table(totals, RULES, AS_OF) == ([202412], [202501, 202503])
    assert collect_sorted(totals.read(), "insert_no") == [(2,), (3,), (5,)]
    assert totals.read([202502]).inputFiles() == february_files
    assert totals.retired_folders() == []

    version = totals.current().version
    original_read = totals.read_folders
    scanned_folders = []
    monkeypatch.setattr(
        totals,
        "read_folders",
        lambda folders: scanned_folders.extend(folders) or original_read(folders),
    )
    assert maintain_table(totals, RULES, AS_OF) == ([], [])
    assert (totals.current().version, scanned_folders) == (version, [])

    totals.append(
        frame(
            spark,
            "customer_totals",
            [(9, "c", 2.0, "RUB", datetime(2025, 2, 1), AS_OF)],
        )
    )
    assert maintain_table(totals, RULES, AS_OF) == ([], [202502])
    assert {name[-6:] for name in scanned_folders} == {"202502"}


def test_interrupted_maintenance_preserves_unexpired_rows(totals, monkeypatch):
    original_stage = totals.stage

    def stage_then_fail(df, **kwargs):
        original_stage(df, **kwargs)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(totals, "stage", stage_then_fail)
        maintain_table(totals, RULES, AS_OF)
    assert {2, 3, 4, 5, 6} <= {
        insert_no for (insert_no,) in collect_sorted(totals.read(), "insert_no")
    }
    maintain_table(totals, RULES, AS_OF)
    assert collect_sorted(totals.read(), "insert_no") == [(2,), (3,), (5,)]


def test_windows_merge_across_customers_unless_customer_is_a_merge_key(spark):
    counts = {"b": 350, "a": 400, "c": 0}
    windows_df = frame(
        spark,
        "order_windows",
        [(name, "1min", count, AS_OF, AS_OF) for name, count in counts.items()],
    )
    per_customer_spec = replace(
        ORDER_WINDOWS, merge_keys=("customer_id", *ORDER_WINDOWS.merge_keys)
    )
    assert collect_sorted(
        ORDER_WINDOWS.merged(windows_df), "customer_id", "window_count"
    ) == [("a", 750)]
    assert collect_sorted(
        per_customer_spec.merged(windows_df), "customer_id", "window_count"
    ) == [("a", 400), ("b", 350)]
    assert_same_rows(
        per_customer_spec.merged(per_customer_spec.merged(windows_df)),
        per_customer_spec.merged(windows_df),
    )


def test_backfill_preserves_existing_files_and_is_idempotent(raw, archive, tmp_path):
    table = ORDERS_RAW.store(raw, str(tmp_path))
    original_files = set(table.read().inputFiles())
    added_counts = [
        repair.backfill(table, archive, datetime(2024, 12, 10)).count()
        for _ in range(2)
    ]
    assert added_counts[0] > added_counts[1] == 0
    assert table.read().count() == raw.count() + added_counts[0]
    assert original_files <= set(table.read().inputFiles())


def test_rebuild_month_refreshes_both_views(spark, raw, archive, tmp_path):
    root = str(tmp_path)
    tables = [
        ORDERS_RAW.store(raw, root),
        *(view.under(spark, root) for view in DAILY_VIEWS),
    ]
    for view, table in zip(DAILY_VIEWS, tables[1:]):
        table.append(view.contributions(raw))

    def list_other_month_folders() -> list[list[str]]:
        return [
            [name for name in table.current().folders if not name.endswith("202501")]
            for table in tables
        ]

    folders_before = list_other_month_folders()
    repair.rebuild_month(root, archive, 202501)
    first_rebuild_df = tables[0].read().drop("ingested_at")
    repair.rebuild_month(root, archive, 202501)

    assert list_other_month_folders() == folders_before
    assert_same_rows(tables[0].read().drop("ingested_at"), first_rebuild_df)
    for view in DAILY_VIEWS:
        assert_same_rows(view.read(spark, root), view.compute(first_rebuild_df))


def test_deduplicated_and_removed_rows_reconcile_with_raw_table(raw, tmp_path):
    deduplicated_df, removed_df = (
        table.read() for table in repair.deduplicate(raw, str(tmp_path))
    )
    duplicates_df = removed_df.selectExpr("*", "explode(sequence(1, times_removed))")
    assert_same_rows(
        deduplicated_df.select(raw.columns).union(duplicates_df.select(raw.columns)),
        raw,
    )
    assert (
        repair.get_first_loaded_records(deduplicated_df.select(raw.columns))
        .filter("copies > 1")
        .isEmpty()
    )


def test_upsert_orders_handles_repeated_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    actions_df = read_dataset(spark, awkward_dir, "order_actions")
    single_batch_table, incremental_table = (
        state.ORDERS.under(spark, str(tmp_path / name))
        for name in ("at-once", "in-pieces")
    )
    state.upsert_orders(single_batch_table, actions_df)
    for predicate in ("action_id >= 300", "action_id < 300", "action_id < 300"):
        state.upsert_orders(incremental_table, actions_df.filter(predicate))
    assert_same_rows(incremental_table.read(), single_batch_table.read())


def test_erasure_removes_customer_from_all_files_and_is_idempotent(
    spark, registry, tmp_path
):
    root = str(tmp_path)
    stores = erasure.CustomerStores(spark, root, root, root, f"{root}/topics")
    payments = [
        {"customer_id": name, "event_ts": AS_OF, "amount": 1.0}
        for name in ("forgotten", "Forgotten")
    ]
    stores.facts["orders_raw"].append(frame(spark, "orders_raw", payments))
    stores.customer_view.append(
        CUSTOMER_DAILY.contributions(frame(spark, "orders_raw", payments))
    )
    # The order is reassigned to another customer, so only a superseded row references the original one.
    state.import_orders(
        stores.orders, frame(spark, "order_state", [("order-1", "forgotten", "paid")])
    )
    state.upsert_orders(
        stores.orders,
        frame(spark, "order_actions", [(1, "OrderCreated", 1, 2, None, AS_OF)]),
    )
    headers = [{"header_key": "error", "header_value": b"why"}]
    key_value_pairs = [
        (b"forgotten", None),
        (None, wire.frame_record(wire.TOTAL, {"customerId": "forgotten"})),
        (b"other", b""),
    ]
    messages = [
        ("t", 0, offset, AS_OF, *key_value, headers)
        for offset, key_value in enumerate(key_value_pairs)
    ]
    stores.log.restore(frame(spark, "topic_messages", messages))

    requests_df = frame(
        spark,
        "customer_id string",
        [("forgotten",), ("forgotten",), ("",), (None,), ("nobody",)],
    )
    for expected_erased in (3, 0):
        counts_df, superseded = erasure.erase_customers(requests_df, stores, registry)
        assert (
            collect_sorted(counts_df, "sum(kept_rows)", "sum(erased_rows)"),
            superseded,
        ) == ([(3, expected_erased)], [])
    assert not any(
        "forgotten" in str(pq.ParquetFile(path).read().to_pylist())
        for path in tmp_path.rglob("*.parquet")
    )
    assert collect_sorted(stores.log.read(), "msg_offset", "headers") == [
        (2, [("error", b"why")])
    ]
    assert collect_sorted(stores.customer_view.read(), "customer_id") == [
        ("Forgotten",)
    ]
