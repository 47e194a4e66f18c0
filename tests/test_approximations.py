"""Tests that approximate aggregates stay within their stated error bounds of the exact results."""

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from orderflow.analytics import reach
from orderflow.plans import reports, streams
from orderflow.plans.sql_terms import RAW_PAYMENTS_CTE, month
from orderflow.streaming.summaries import CustomerHeavyHitters
from tests.support import data_dir, collect_sorted, run_sql, to_sorted_rows
from tests.test_streams import make_event, run_batches


@pytest.fixture(params=["typical", "awkward"])
def folder(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def exact(input_dir: str, query: str) -> list[tuple]:
    return to_sorted_rows(run_sql(input_dir, query))


def is_within_tolerance(estimate: int, exact_count: int, scale: int) -> bool:
    return abs(estimate - exact_count) <= max(2, 0.05 * scale)


def test_active_customers(spark, folder):
    daily_customers_sql = "SELECT event_ts::DATE, list(customer_id) FROM orders_raw WHERE customer_id != '' GROUP BY 1"
    customers_by_day = dict(exact(folder, daily_customers_sql))
    estimates = collect_sorted(reports.approx_active_customers(spark, folder))
    assert [row[:2] for row in estimates] == [
        (day, len(customers_by_day[day])) for day in sorted(customers_by_day)
    ]
    for day, _, daily_estimate, rolling_estimate in estimates:
        rolling_customers = {
            customer_id
            for days_ago in range(30)
            for customer_id in customers_by_day.get(day - timedelta(days_ago), ())
        }
        assert is_within_tolerance(
            daily_estimate,
            len(set(customers_by_day[day])),
            len(set(customers_by_day[day])),
        )
        assert is_within_tolerance(
            rolling_estimate, len(rolling_customers), len(rolling_customers)
        )


def test_daily_sketch_has_bounded_size_and_merges_across_loads(spark, tmp_path):
    table = reach.DAILY_SKETCHES.under(spark, str(tmp_path))
    for start_id in (0, 200_000):
        ids_df = spark.range(start_id, start_id + 300_000)
        table.append(
            reach.build_daily_sketches(
                ids_df.selectExpr(
                    "string(id) AS customer_id", "DATE '2025-01-01' AS event_ts"
                )
            )
        )
    sketch_stats = collect_sorted(
        table.read(),
        "length(customers)",
        "event_count",
        "hll_sketch_estimate(customers)",
    )
    ((sketch_bytes, event_count, customer_estimate),) = sketch_stats
    assert sketch_bytes < 33_000
    assert event_count == 600_000
    assert is_within_tolerance(customer_estimate, 500_000, 500_000)


def test_returning_customers(spark, folder):
    payers_sql = f"""SELECT {month("received_at")}, list(payload.customer_id) FROM order_events
        WHERE event_type = 'OrderPaid' AND payload.customer_id != '' GROUP BY 1"""
    payers_by_month = {
        month_key: set(customer_ids)
        for month_key, customer_ids in exact(folder, payers_sql)
    }
    estimates = collect_sorted(reports.approx_returning_customers(spark, folder))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(payers_by_month), 2)
    )
    for first_month, second_month, union_estimate, intersection_estimate in estimates:
        union_size = len(payers_by_month[first_month] | payers_by_month[second_month])
        assert is_within_tolerance(union_estimate, union_size, union_size)
        assert is_within_tolerance(
            intersection_estimate,
            len(payers_by_month[first_month] & payers_by_month[second_month]),
            union_size,
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_payment_quantiles(spark, folder):
    amounts_sql = f"SELECT {month('event_ts')}, currency, list(cash::DOUBLE ORDER BY cash) FROM raw_payments GROUP BY 1, 2"
    amounts_by_group = {
        row[:2]: row[2]
        for row in exact(folder, f"WITH {RAW_PAYMENTS_CTE} {amounts_sql}")
    }
    estimates = collect_sorted(reports.approx_payment_quantiles(spark, folder))
    assert {row[:2] for row in estimates} == set(amounts_by_group)
    for month_key, currency, count, min_amount, max_amount, *quantiles in estimates:
        amounts = amounts_by_group[month_key, currency]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                quantile
                in amounts[
                    max(math.floor((probability - 0.005) * count) - 1, 0) : math.ceil(
                        (probability + 0.005) * count
                    )
                ]
            )


def test_heavy_customers(spark, folder):
    customer_rows = exact(
        folder, "SELECT coalesce(payload.customer_id, 'unknown') FROM order_events"
    )
    exact_counts = Counter(customer_id for (customer_id,) in customer_rows)
    heavy_hitters = collect_sorted(streams.approx_heavy_customers(spark, folder))
    assert (
        {customer_id for customer_id, *_ in heavy_hitters}
        >= {
            customer_id
            for customer_id in exact_counts
            if exact_counts[customer_id] >= 0.01 * exact_counts.total()
        }
        != set()
    )
    for customer_id, estimate, total_events in heavy_hitters:
        assert total_events == exact_counts.total()
        assert exact_counts[customer_id] >= 0.005 * total_events
        assert abs(estimate - exact_counts[customer_id]) <= 0.0025 * total_events


def test_detects_heavy_hitter_that_never_ranks_first_in_a_batch(spark, tmp_path):
    batches = [
        ["steady"] * 12 + [f"passing-{n}"] * 14 + [f"rare-{n}-{i}" for i in range(14)]
        for n in range(3)
    ]
    job = CustomerHeavyHitters(spark, str(tmp_path), capacity=3)
    run_batches(
        job,
        *(
            [make_event(0, customer_id=customer_id) for customer_id in batch]
            for batch in batches
        ),
    )
    assert job.summary.read().count() <= 3
    assert (
        36 - 120 / 4
        <= dict(
            collect_sorted(job.customers(share=0.3), "customer_id", "estimated_events")
        )["steady"]
        <= 36
    )
