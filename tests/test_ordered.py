"""Test ordered scans, trailing windows and temporal joins against brute force, with and without hot-key splitting."""

import random
from datetime import datetime, timedelta

import pytest

from orderflow.operators.joins import as_of_join, match_within
from orderflow.operators.ordered import (
    next_non_null,
    latest,
    previous_non_null,
    running_sum,
    with_ordered_measures,
    total,
)
from orderflow.operators.windows import (
    trailing_sums_on_arrival,
    with_trailing_counts,
    with_trailing_sum,
)
from tests.support import frame, collect_sorted

ROW_SCHEMA = "seq bigint, key string, at timestamp_ntz, value bigint, item string"
START = datetime(2024, 3, 10, 2)
MINUTE = timedelta(minutes=1)
ORDER_BY = ["at", "seq"]


def generate_random_rows(seed: int, num_rows: int = 300) -> list[dict]:
    """Generate rows with two hot keys (one null) and timestamps that tie or miss a window boundary by a microsecond."""
    rng = random.Random(seed)
    return [
        {
            "seq": seq,
            "key": rng.choice(["hot", "hot", None, f"cold-{rng.randrange(40)}"]),
            "at": START
            + timedelta(
                seconds=15 * rng.randrange(24), microseconds=rng.choice([0, 0, 1, -1])
            ),
            "value": rng.randrange(-50, 1000),
            "item": rng.choice([None, None, *"abcdefghijklmnopqrstuvwxyz"]),
        }
        for seq in range(num_rows)
    ]


def sort_key(row: dict) -> tuple:
    return row["at"], row["seq"]


def get_window_rows(row: dict, rows: list[dict]) -> list[dict]:
    return [
        r
        for r in rows
        if r["key"] == row["key"]
        and sort_key(r) <= sort_key(row)
        and r["at"] > row["at"] - MINUTE
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_measures_match_brute_force(spark, either_way, keys):
    rows, expected = generate_random_rows(1), []
    for row in rows:
        group = sorted(
            (r for r in rows if not keys or r["key"] == row["key"]), key=sort_key
        )
        index = group.index(row)
        sparse_values = [r["value"] if r["value"] % 20 == 0 else None for r in group]
        nearest_non_nulls = [
            next((value for value in candidates if value is not None), None)
            for candidates in (
                sparse_values[: index + 1][::-1],
                sparse_values[:index][::-1],
                sparse_values[index + 1 :],
            )
        ]
        sparse_running_sum = (
            sum(filter(None, sparse_values[: index + 1]))
            if nearest_non_nulls[0] is not None
            else None
        )
        expected.append(
            (
                row["seq"],
                index + 1,
                sparse_running_sum,
                sum(r["value"] for r in group),
                *nearest_non_nulls,
            )
        )

    # This expression is all null in most segments, so values must propagate across several segments.
    sparse_values = "IF(value % 20 = 0, value, NULL)"
    measures = {
        "number": running_sum("1"),
        "so_far": running_sum(sparse_values),
        "overall": total("value"),
    }
    measures |= {
        "newest": latest(sparse_values),
        "prior": previous_non_null(sparse_values),
        "upcoming": next_non_null(sparse_values),
    }
    assert (
        collect_sorted(
            with_ordered_measures(
                frame(spark, ROW_SCHEMA, rows), keys, ORDER_BY, **measures
            ),
            "seq",
            *measures,
        )
        == expected
    )


def test_trailing_window_excludes_later_ties_and_lower_bound(spark):
    timestamps = [
        START,
        START,
        START + MINUTE - timedelta(microseconds=1),
        START + MINUTE,
    ]
    df = frame(
        spark,
        ROW_SCHEMA,
        [(seq, "a", ts, 100 * 2**seq) for seq, ts in enumerate(timestamps)],
    )
    sums_df = with_trailing_sum(df, ["key"], ORDER_BY, MINUTE, "value")
    assert collect_sorted(sums_df, "seq", "window_sum") == [
        (0, 100),
        (1, 300),
        (2, 700),
        (3, 1200),
    ]


def test_trailing_window_handles_min_and_max_timestamps(spark, either_way):
    timestamps = (
        [datetime.min] * 20 + [datetime(1582, 10, 10)] * 20 + [datetime.max] * 20
    )
    df = frame(
        spark, ROW_SCHEMA, [(seq, "a", ts, 1) for seq, ts in enumerate(timestamps)]
    )
    sums_df = with_trailing_sum(df, ["key"], ORDER_BY, MINUTE, "value")
    assert collect_sorted(sums_df, "seq", "window_sum") == [
        (seq, seq % 20 + 1) for seq in range(60)
    ]


def test_trailing_window_rejects_zero_duration(spark):
    with pytest.raises(ValueError):
        with_trailing_sum(
            frame(spark, ROW_SCHEMA, []), ["key"], ORDER_BY, timedelta(0), "value"
        )


def test_trailing_sums(spark, either_way):
    rows = generate_random_rows(2)
    sums_df = with_trailing_sum(
        frame(spark, ROW_SCHEMA, rows), ["key"], ORDER_BY, MINUTE, "value"
    )
    expected = [
        (row["seq"], sum(r["value"] for r in get_window_rows(row, rows)))
        for row in rows
    ]
    assert collect_sorted(sums_df, "seq", "window_sum") == expected


def test_trailing_distinct_counts(spark, either_way):
    rows = generate_random_rows(3)
    counts_df = with_trailing_counts(
        frame(spark, ROW_SCHEMA, rows), ["key"], ORDER_BY, MINUTE, "item"
    )
    windows = [get_window_rows(row, rows) for row in rows]
    expected = [
        (seq, len(window), len({r["item"] for r in window} - {None}))
        for seq, window in enumerate(windows)
    ]
    assert collect_sorted(counts_df, "seq", "window_rows", "window_items") == expected


def test_trailing_sums_with_out_of_order_rows(spark, either_way):
    rows = generate_random_rows(4)
    sums_df = trailing_sums_on_arrival(
        frame(spark, ROW_SCHEMA, rows), ["key"], "at", ["seq"], MINUTE, "value"
    )
    expected = []
    for seq, row in enumerate(rows):
        arrived = [r for r in rows[: seq + 1] if r["key"] == row["key"]]
        expected.append(
            (
                seq,
                sum(
                    r["value"]
                    for r in arrived
                    if row["at"] - MINUTE < r["at"] <= row["at"]
                ),
            )
        )
    assert collect_sorted(sums_df, "seq", "window_sum") == expected


def test_as_of_join_matches_latest_version_and_preserves_duplicates(spark, either_way):
    rows, history = generate_random_rows(5, 100), generate_random_rows(6, 60)
    rows += rows[-1:] * 100
    joined_df = as_of_join(
        frame(spark, ROW_SCHEMA, rows),
        frame(spark, ROW_SCHEMA, history),
        ["key"],
        "at",
        ["seq"],
        "then",
    )
    candidates = (
        [
            sort_key(r)
            for r in history
            if r["key"] == row["key"] and r["at"] <= row["at"]
        ]
        for row in rows
    )
    expected = [
        (row["seq"], max(versions)[1] if versions else None)
        for row, versions in zip(rows, candidates)
    ]
    assert collect_sorted(joined_df, "seq", "then.seq AS found") == expected


def test_range_join_bounds_are_inclusive(spark, either_way):
    left_rows = generate_random_rows(7, 150)
    right_rows = generate_random_rows(8, 80)
    input_dfs = frame(spark, ROW_SCHEMA, left_rows), frame(
        spark, ROW_SCHEMA, right_rows
    )
    expected = []
    for row in left_rows:
        same_key_rows = [
            r for r in right_rows if row["key"] is not None and r["key"] == row["key"]
        ]
        matches = [
            sort_key(r)
            for r in same_key_rows
            if row["at"] - MINUTE <= r["at"] <= row["at"] + MINUTE / 4
        ]
        expected.append(
            (row["seq"], len(matches), min(matches)[1] if matches else None)
        )
    matched_df = match_within(
        *input_dfs, ["key"], ORDER_BY, before=MINUTE, after=MINUTE / 4
    )
    assert (
        collect_sorted(matched_df, "seq", "matches", "first_match.seq AS found")
        == expected
    )
