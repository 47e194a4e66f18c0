"""Test money, time and event expressions against hand-computed results."""

import uuid
from datetime import datetime, timedelta

import pytest

from orderflow.functions import times
from orderflow.functions.events import (
    event_type_to_outcome,
    deterministic_uuid,
    event_type_to_status,
)
from orderflow.functions.frames import extract_error_text, extract_schema_id
from orderflow.functions.money import fits_int32, to_money
from tests.support import frame

# This local time falls in a DST gap, so it does not exist in the session time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120000)


def evaluate_expression(spark, expression, data_type, values):
    return [
        row[0]
        for row in frame(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, data_type, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_type, cases)))
        == cases
    )


def test_to_money_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    cases = {
        2.675: "2.68",
        -1.005: "-1.01",
        0.1 + 0.2: "0.30",
        1e-9: "0.00",
        999999999999.99: "999999999999.99",
    }
    invalid_cases = dict.fromkeys(
        [None, float("nan"), float("inf"), float("-inf"), 1e12, -1e300], "0.00"
    )
    assert_expression_results(
        spark, to_money("x").cast("string"), "double", cases | invalid_cases
    )


def test_fits_int32_checks_only_integer_part(spark):
    cases = {
        2147483647.99: True,
        2147483648.0: False,
        -2147483648.99: True,
        -2147483649.0: False,
    }
    assert_expression_results(spark, fits_int32("x"), "double", cases)


def test_parse_timestamp_keeps_local_time_and_nulls_invalid_input(spark):
    valid = {
        "2024-01-01": datetime(2024, 1, 1),
        "2024-01-01 10:00": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00+03:00": datetime(2024, 1, 1, 10),
        "2024-02-29T10:00:00.123456Z": datetime(2024, 2, 29, 10, 0, 0, 123456),
        "2024-03-10T02:30:00.120": DST_GAP_TIMESTAMP,
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "junk",
        "2024",
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T10",
    ]
    invalid += [
        "2024-01-01T24:00",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00:00.1234",
        "2024-01-01T10:00+25:00",
    ]
    invalid += [" 2024-01-01", "2024-01-01\n", "2024-01-01t10:00", "２０２４-01-01"]
    assert_expression_results(
        spark, times.parse_timestamp("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_iso_timestamp_has_six_fractional_digits_or_none(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(2024, 1, 1),
        datetime(1, 1, 1, 0, 0, 10),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    assert_expression_results(
        spark,
        times.format_iso_timestamp("x"),
        "timestamp_ntz",
        {ts: ts.isoformat() for ts in timestamps},
    )


def test_truncation_floors_pre_epoch_timestamps(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    assert_expression_results(
        spark,
        times.truncate_to_millis("x"),
        "timestamp_ntz",
        {pre_epoch: pre_epoch.replace(microsecond=999000)},
    )
    assert_expression_results(
        spark, times.epoch_millis("x"), "timestamp_ntz", {pre_epoch: -1}
    )
    period_start = times.truncate_to_period("x", timedelta(minutes=5))
    assert_expression_results(
        spark,
        period_start,
        "timestamp_ntz",
        {pre_epoch: datetime(1969, 12, 31, 23, 55)},
    )


def test_ntz_round_trips_through_zoned_timestamp(spark):
    zoned_df = frame(spark, "x timestamp_ntz", [(DST_GAP_TIMESTAMP,)]).select(
        times.to_zoned_timestamp("x").alias("x")
    )
    assert zoned_df.select(times.to_utc_ntz("x")).first()[0] == DST_GAP_TIMESTAMP


@pytest.mark.parametrize(
    "seconds, label", [(60, "1min"), (300, "5min"), (45, "45s"), (0.5, "0.5s")]
)
def test_window_labels(seconds, label):
    assert times.format_window_label(timedelta(seconds=seconds)) == label


def test_unknown_event_type_maps_to_unknown_status_and_created_outcome(spark):
    known_types = {
        "OrderCreated": "created",
        "OrderPaid": "paid",
        "OrderCancelled": "cancelled",
    }
    unknown_types = ["orderpaid", "OrderPaid ", "", None]
    assert_expression_results(
        spark,
        event_type_to_status("x"),
        "string",
        known_types | dict.fromkeys(unknown_types, "unknown"),
    )
    assert_expression_results(
        spark,
        event_type_to_outcome("x"),
        "string",
        known_types | dict.fromkeys(unknown_types, "created"),
    )


def test_deterministic_uuids_are_valid_v3_and_differ_by_name(spark):
    first_id, repeated_id, other_id = evaluate_expression(
        spark, deterministic_uuid("x"), "string", ["a", "a", "b"]
    )
    assert first_id == repeated_id != other_id
    assert (
        str(uuid.UUID(first_id)),
        uuid.UUID(first_id).version,
        uuid.UUID(first_id).variant,
    ) == (first_id, 3, uuid.RFC_4122)


def test_schema_id_is_unsigned_and_requires_valid_frame(spark):
    cases = {
        b"\x00\xff\xff\xff\xff\x00": 2**32 - 1,
        b"\x00\x00\x00\x00\x01": None,
        b"\x01\x00\x00\x00\x01\x00": None,
    }
    assert_expression_results(spark, extract_schema_id("x"), "binary", cases)


def test_extract_error_text_uses_last_error_header(spark):
    first_header = ("error", b"a")
    header_lists = [
        [first_header, ("error", b"b"), ("Error", b"c")],
        [first_header, ("error", b"\xff")],
        [],
        None,
    ]
    data_type = "array<struct<header_key: string, header_value: binary>>"
    assert evaluate_expression(
        spark, extract_error_text("x"), data_type, header_lists
    ) == ["b", None, None, None]
