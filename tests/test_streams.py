"""Tests for streaming jobs: state retention and eviction, metrics, late data and configuration."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from orderflow.operators.slicing import BatchConfig
from orderflow.orders.archive import with_processed_time, flatten
from orderflow.sources.datasets import read_dataset
from orderflow.streaming import summaries
from orderflow.streaming.dedupe import Deduplicator
from orderflow.streaming.matching import PaymentMatcher, UnpaidTimeouts
from orderflow.streaming.replay import Replay
from orderflow.streaming.sessions import CustomerSessions
from orderflow.streaming.totals import EventTimeTrailingSums, RunningTotals
from tests.support import assert_same_rows, frame, collect_sorted

START = datetime(2025, 1, 1)
MINUTE = timedelta(minutes=1)
NO_LATENESS = timedelta(0)


def make_event(
    minute: float,
    kind: str = "Paid",
    happened: float | None = None,
    event_id: str = "e",
    **payload,
) -> dict:
    return {
        "received_at": START + minute * MINUTE,
        "event_id": event_id,
        "event_type": f"Order{kind}",
        "event_time": (
            START + (minute if happened is None else happened) * MINUTE
        ).isoformat(),
        "payload": {
            "order_id": "o",
            "customer_id": "customer-1",
            "amount": 1.0,
            "status": kind.lower(),
        }
        | payload,
    }


def run_batches(job, *batches: list[dict]):
    """Run the job once per batch, assigning sequence numbers to events in input order."""
    input_dir, seq = f"{job.folder}/input", 0
    for batch in batches:
        batch_df = frame(
            job.spark,
            "order_events",
            [row | {"seq": seq + index} for index, row in enumerate(batch)],
        )
        batch_df.coalesce(1).write.parquet(input_dir, mode="append")
        job.run(job.spark.readStream.schema(batch_df.schema).parquet(input_dir))
        seq += len(batch)
    return job


def read_state_store(job):
    return job.spark.read.format("statestore").load(job.checkpoint)


def test_replay_delivers_rows_exactly_once_in_order(spark, awkward_dir, tmp_path):
    events_df = read_dataset(spark, awkward_dir, "order_events")
    batch_ranges = []
    replay = Replay(events_df, ["received_at"], BatchConfig(fewest=4))

    def record_batch(batch_df, _):
        batch_df.write.parquet(str(tmp_path / "out"), mode="append")
        batch_ranges.append(
            batch_df.selectExpr("min(received_at)", "max(received_at)").first()
        )

    writer = with_processed_time(
        flatten(replay.stream()), F.col("received_at")
    ).writeStream.foreachBatch(record_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()

    assert len(batch_ranges) == 4
    assert all(
        earlier[1] < later[0] for earlier, later in zip(batch_ranges, batch_ranges[1:])
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        with_processed_time(flatten(events_df), F.col("received_at")),
    )


def test_persisted_replay_resumes_after_restart(spark, tmp_path):
    events_df = frame(
        spark,
        "order_events",
        [make_event(minute) | {"seq": minute} for minute in range(4)],
    )

    def restart() -> tuple[Replay, RunningTotals]:
        replay = Replay(
            events_df, ["received_at"], BatchConfig(fewest=2), str(tmp_path / "replay")
        )
        return replay, RunningTotals(spark, str(tmp_path / "job"))

    replay, job = restart()
    job.run(replay.stream(slices=1))
    assert job.output.read().count() == 2
    for _ in range(2):
        replay, job = restart()
        replay.through(job)
        assert collect_sorted(job.output.read(), "total_amount") == [
            (1,),
            (2,),
            (3,),
            (4,),
        ]


def test_warm_start_is_idempotent(spark, tmp_path):
    job = RunningTotals(spark, str(tmp_path))
    for _ in range(2):
        job.warm_start(
            frame(
                spark, "customer_totals", [(1, "customer-1", 10.0, "RUB", START, START)]
            )
        )
    assert collect_sorted(
        run_batches(job, [make_event(0)], [make_event(1)]).output.read(), "total_amount"
    ) == [(11,), (12,)]


def test_trailing_sums_exclude_late_payments_and_tolerate_future_timestamps(
    spark, tmp_path
):
    job = run_batches(
        EventTimeTrailingSums(
            spark, str(tmp_path), grace=10 * MINUTE, lateness=NO_LATENESS
        ),
        [
            make_event(0, happened=9999),
            make_event(0, amount=2.0),
            make_event(1, happened=0.5, amount=4.0),
        ],
        [
            make_event(10.25, happened=0.25, amount=8.0),
            make_event(11, happened=0.75, amount=16.0),
            make_event(30, amount=32.0),
        ],
    )
    assert collect_sorted(job.output.read(), "seq", "window_count") == [
        (0, 1),
        (1, 2),
        (2, 6),
        (3, 10),
        (4, None),
        (5, 32),
    ]
    assert job.output.counters()["too_late"] == 1
    assert collect_sorted(job.in_reach.read(), "seq") == [(0,), (5,)]


def test_duplicates_extend_dedup_horizon_and_expired_ids_are_evicted(spark, tmp_path):
    job = run_batches(
        Deduplicator(spark, str(tmp_path), horizon=10 * MINUTE, lateness=MINUTE),
        [
            make_event(5),
            make_event(5),
            make_event(15),
            make_event(15, event_id=""),
            make_event(15, event_id=""),
        ],
        [make_event(25), make_event(35.001), make_event(100, event_id="later")],
        [make_event(101, event_id="last")],
    )
    assert collect_sorted(job.output.read(), "seq") == [
        (0,),
        (3,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]
    assert job.output.counters()["dropped"] == 3
    assert set(collect_sorted(read_state_store(job), "key.event_id")) == {
        ("later",),
        ("last",),
    }


def test_out_of_order_events_are_deduplicated_while_their_period_is_in_state(
    spark, tmp_path
):
    job = Deduplicator(spark, str(tmp_path), lateness=MINUTE)
    out_of_order_events = [
        make_event(8),
        make_event(8),
        make_event(8, event_id="new"),
        make_event(-1, event_id="yesterday"),
    ]
    run_batches(
        job,
        [make_event(0)],
        [make_event(10, event_id="other")],
        [make_event(11, event_id="other")],
        out_of_order_events,
    )
    assert collect_sorted(job.output.read(), "event_id") == [
        ("e",),
        ("new",),
        ("other",),
    ]
    assert collect_sorted(job.late.read(), "event_id") == [("yesterday",)]
    assert (job.output.counters()["dropped"], job.late.counters()["rows"]) == (3, 1)


def test_out_of_order_event_merges_sessions_and_too_late_event_goes_to_late_table(
    spark, tmp_path
):
    job = run_batches(
        CustomerSessions(spark, str(tmp_path)),
        [make_event(0), make_event(50), make_event(66)],
        [make_event(25), make_event(5.5)],
    )
    assert collect_sorted(job.all_sessions(), "started_at", "event_count") == [
        (START, 4)
    ]
    assert collect_sorted(job.late.read(), "seq") == [(4,)]
    assert job.late.counters()["rows"] == 1


def test_out_of_order_payment_does_not_trigger_false_alert(spark, tmp_path):
    job = UnpaidTimeouts(spark, str(tmp_path), lateness=MINUTE)
    first_batch = [
        make_event(0, "Created"),
        make_event(0, "Created", order_id="silent"),
        make_event(60.2, "Shipped"),
    ]
    run_batches(job, first_batch, [make_event(59.9), make_event(62, "Shipped")])
    assert collect_sorted(job.output.read(), "order_id") == [("silent",)]


def test_trailing_window_includes_out_of_order_event_within_allowed_lateness(
    spark, tmp_path
):
    job = EventTimeTrailingSums(
        spark, str(tmp_path), grace=MINUTE, lateness=10 * MINUTE
    )
    run_batches(
        job,
        [make_event(0, amount=100.0), make_event(10, customer_id="other")],
        [make_event(0.5, amount=200.0), make_event(-0.5)],
    )
    assert collect_sorted(job.output.read(), "seq", "window_count") == [
        (0, 100),
        (1, 1),
        (2, 300),
    ]
    assert collect_sorted(job.late.read(), "seq") == [(3,)]


def test_session_gap_is_inclusive_and_closed_sessions_are_evicted(spark, tmp_path):
    job = CustomerSessions(spark, str(tmp_path), gap=5 * MINUTE, lateness=MINUTE)
    run_batches(
        job, [make_event(0, "Created"), make_event(5)], [make_event(10), make_event(20)]
    )
    assert collect_sorted(
        job.closed.read(), "ended_at", "event_count", "created", "paid"
    ) == [(START + 10 * MINUTE, 3, 1, 2)]
    assert collect_sorted(
        job.open_sessions(), "event_count", "created", "paid", "paid_amount"
    ) == [(1, 0, 1, 1.0)]


def test_cancellation_rate_includes_arbitrarily_late_events(spark, tmp_path):
    job = summaries.CancellationRate(
        spark, str(tmp_path), width=10 * MINUTE, step=10 * MINUTE
    )
    run_batches(
        job,
        [make_event(0, "Cancelled"), make_event(1)],
        [make_event(102), make_event(103, "Cancelled")],
        [make_event(2, "Cancelled")],
    )
    assert collect_sorted(
        job.rates(min_closings=2), "closings", "cancelled", "alert"
    ) == [(2, 1, False), (3, 2, True)]


def test_buffered_payment_matches_order_created_in_next_batch(spark, tmp_path):
    job = PaymentMatcher(
        spark, str(tmp_path), before=5 * MINUTE, after=2 * MINUTE, lateness=NO_LATENESS
    )
    run_batches(
        job,
        [make_event(0), make_event(2, "Cancelled")],
        [make_event(2, "Created"), make_event(60)],
    )
    assert collect_sorted(job.output.read()) == [(0, "o", 1, 2, -120_000_000)]
    assert collect_sorted(job.waiting.read(), "seq") == [(3,)]
    assert collect_sorted(job.all_payments(), "paid_seq", "matches") == [(0, 1), (3, 0)]


def test_timeout_fires_when_any_event_advances_watermark_past_deadline(spark, tmp_path):
    job = UnpaidTimeouts(spark, str(tmp_path), timeout=5 * MINUTE, lateness=NO_LATENESS)
    created_events = [
        make_event(0, "Created", order_id="silent"),
        make_event(0, "Created"),
        make_event(1, "Created", order_id="pending"),
    ]
    run_batches(job, created_events, [make_event(5), make_event(6, "Shipped")])
    assert collect_sorted(job.output.read(), "order_id", "deadline") == [
        ("silent", START + 5 * MINUTE)
    ]
    assert collect_sorted(
        job.waiting.read().filter("event_type = 'OrderCreated'"), "order_id"
    ) == [("pending",)]


def test_rejected_rows_are_quarantined_with_reason(spark, tmp_path):
    events = [
        make_event(0),
        make_event(0) | {"event_time": "soon"},
        make_event(1, order_id=""),
    ]
    events += [make_event(65, happened=0), make_event(66, happened=0)]
    tracker = run_batches(
        summaries.OrderStateTracker(spark, str(tmp_path / "orders")), events
    )
    window_job = run_batches(
        summaries.TumblingWindows(spark, str(tmp_path / "windows")), events
    )
    assert collect_sorted(tracker.set_aside.read(), "seq", "reason") == [
        (1, "invalid_time"),
        (2, "no_order"),
    ]
    assert collect_sorted(window_job.set_aside.read(), "seq", "reason") == [
        (1, "invalid_time"),
        (4, "too_late"),
    ]


def test_refund_promotes_another_customer_to_leaderboard(spark, tmp_path):
    job = summaries.TopSpenders(spark, str(tmp_path), places=1)
    run_batches(
        job,
        [make_event(0, amount=9.0), make_event(0, customer_id="modest")],
        [make_event(1, amount=-8.5)],
    )
    assert collect_sorted(job.leaders(), "customer_id", "total_amount") == [
        ("modest", 1.0)
    ]


def test_leaderboard_skips_reading_monthly_totals_when_no_leader_total_decreases(
    spark, tmp_path, monkeypatch
):
    job = summaries.TopSpenders(spark, str(tmp_path), places=2)
    monkeypatch.setattr(job.spend, "read", None)
    first_batch = [
        make_event(0, customer_id=name, amount=amount)
        for name, amount in zip("abcd", [9.0, 8.0, 7.0, 6.0])
    ]
    run_batches(
        job,
        first_batch,
        [
            make_event(1, customer_id="c", amount=3.0),
            make_event(1, customer_id="d", amount=-1.0),
        ],
    )
    assert collect_sorted(
        job.leaders(), "spend_rank", "customer_id", "total_amount"
    ) == [(1, "c", 10), (2, "a", 9)]


def test_payments_without_matching_customer_are_retained_and_counted(spark, tmp_path):
    customers_path = str(tmp_path / "customers")
    nations_df = frame(spark, "nation", [(1, "PERU")])
    frame(spark, "customer", [(1, 1, "RETAIL"), (2, 5, None)]).write.parquet(
        customers_path
    )
    job = summaries.SegmentRevenue(
        spark, str(tmp_path), spark.read.parquet(customers_path), nations_df
    )
    # The customer lookup is built once, so batches never re-read the source table.
    frame(spark, "customer", []).write.parquet(customers_path, mode="overwrite")
    payments = [
        make_event(0, customer_id=name)
        for name in ("customer-1", "customer-2", "customer-01", None)
    ]
    actual = collect_sorted(
        run_batches(job, payments).revenue(), "segment", "nation_name", "payments"
    )
    assert actual == [("RETAIL", "PERU", 1), ("unknown", "unknown", 3)]
    assert job.summary.counters()["unmatched"] == 2
