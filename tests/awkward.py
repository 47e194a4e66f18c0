"""Small synthetic test datasets dominated by edge cases.

Timestamps fall on a coarse grid or one tick off it, producing ties and rows exactly on window, horizon and
retention boundaries. Keys are heavily skewed, and some strings and message frames are deliberately
corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from orderflow.sources.datasets import SCHEMAS
from tests import wire
from tests.support import make_arrow_table

# Cutoffs used by the built-in jobs, plus a time in the DST gap of the test session's time zone.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 1),
    datetime(2024, 12, 10),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 2, 8),
]
_STEP_SECONDS = [
    0,
    0,
    0,
    0,
    30,
    -30,
    60,
    90,
    120,
    300,
    600,
    1800,
    3600,
    -3600,
    3900,
    86400,
    7 * 86400,
    8 * 86400,
]

_EVENT_TYPES = (
    ["OrderCreated"] * 4
    + ["OrderPaid"] * 6
    + ["OrderCancelled"] * 3
    + ["orderpaid", "OrderPaid ", ""]
)
_CUSTOMERS = ["customer-1"] * 6 + [
    "customer-2",
    "customer-3",
    "customer-1 ",
    "Customer-1",
    "unknown",
    "",
    "клиент-😀",
]
_ORDERS = (
    ["order-1"] * 8 + [f"order-{number}" for number in range(2, 14)] + ["order-1 ", ""]
)
_CURRENCIES = ["RUB"] * 6 + ["rub", " RUB", "USD", ""]
_STATUSES = ["created", "paid", "cancelled", "unknown", "Paid", ""]
_SOURCES = ["order-service"] * 5 + ["", "шлюз" * 3000]
_EDGE_CASE_AMOUNTS = [
    0.0,
    2.675,
    -1.005,
    99.995,
    5000.004,
    -900.5,
    1e-7,
    3e9,
    999999999999.999,
    1e12,
]
_NON_FINITE_AMOUNTS = [float("nan"), float("inf"), float("-inf")]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "2025",
    "2025-02-30",
    "2025-01-01T24:00",
    " 2025-01-01",
    "2025-01-01Z",
    "2025-01-01T10:00:00.12",
]
_EXTREME_TIMESTAMPS = [
    "0001-01-01",
    "1969-12-31T23:59:59.999999",
    "9999-12-31T23:59:59.999999",
    "0000-01-01",
]


class _RowGenerator(random.Random):
    def time(self, tick: timedelta = timedelta(microseconds=1)) -> datetime:
        return self.choice(_BASE_TIMESTAMPS) + self.step(tick)

    def step(self, tick: timedelta = timedelta(microseconds=1)) -> timedelta:
        return timedelta(seconds=self.choice(_STEP_SECONDS)) + tick * self.choice(
            [0, 0, 0, 1, -1]
        )

    def time_text(self, base_time: datetime) -> str:
        if self.random() < 0.1:
            return self.choice(_EDGE_CASE_TIMESTAMPS + _EXTREME_TIMESTAMPS)
        precision = self.choice(
            ["microseconds"] * 4 + ["milliseconds", "seconds", "minutes"]
        )
        return (base_time - self.step()).isoformat(
            self.choice("TT "), precision
        ) + self.choice(["", "", "Z", "-05:00"])

    def amount(self) -> float:
        return (
            self.choice(_EDGE_CASE_AMOUNTS + _NON_FINITE_AMOUNTS)
            if self.random() < 0.12
            else self.randrange(10000, 500001) / 100
        )

    def event_id(self) -> str:
        return self.choice(
            ["event-0", "", *(f"event-{self.randrange(150)}" for _ in range(4))]
        )

    def with_nulls(self, row: dict) -> dict:
        return {name: value for name, value in row.items() if self.random() > 0.04}

    def payload(self) -> dict:
        return {
            "order_id": self.choice(_ORDERS),
            "customer_id": self.choice(_CUSTOMERS),
            "amount": self.amount(),
            "currency": self.choice(_CURRENCIES),
            "status": self.choice(_STATUSES),
        }

    def envelope(self) -> dict:
        return {
            "event_id": self.event_id(),
            "event_type": self.choice(_EVENT_TYPES),
            "entity_id": self.choice(_ORDERS),
            "event_source": self.choice(_SOURCES),
            "event_version": "1.0",
        }

    def archived_event(self, seq: int) -> dict:
        received_at = self.time()
        record = self.envelope() | {
            "event_time": self.time_text(received_at),
            "payload": self.with_nulls(self.payload()),
        }
        return {"seq": seq, "received_at": received_at} | self.with_nulls(record)

    def action(self, action_id: int) -> dict:
        fields = {
            "event_type": self.choice(_EVENT_TYPES),
            "order_no": self.choice([1, self.randrange(-1, 30)]),
            "customer_no": self.choice([1, 1, 2, 3]),
            "amount": self.amount(),
            "occurred_at": self.time(),
        }
        return {"action_id": action_id} | self.with_nulls(fields)

    def record(self, base_time: datetime) -> dict:
        event = wire.make_order_event(
            self.choice(_EVENT_TYPES),
            self.choice(_CUSTOMERS),
            self.amount(),
            eventId=self.event_id(),
            source=self.choice(_SOURCES),
            timestamp=self.time_text(base_time),
            processedAt=self.time_text(base_time),
        )
        count = self.choice([0, -1, 2**31 - 1, 4200, 63, 64])
        return (
            event
            | event["payload"]
            | {"totalAmount": self.amount(), "window": "1min", "count": count}
        )

    def document(self) -> str | None:
        record = self.record(self.time())
        target = self.choice([record, record["payload"]])
        field = self.choice(list(target))
        if self.random() < 0.2:
            target[field] = self.choice([None, 7, "7", True, [], {}])
        elif self.random() < 0.1:
            del target[field]
        text = json.dumps(
            record, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed = [
            None,
            "",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            f"{text}]",
            f"{text},{text}",
            text[:-1] + ",}",
        ]
        edge_cases = [
            text[:-1] + ', "source": 1}',
            '{"source": 1, "payload": {},' + text[1:],
            f" \t{text}\r\n",
        ]
        return self.choice(malformed + edge_cases) if self.random() < 0.3 else text

    def frame(self, topic: str, base_time: datetime) -> bytes | None:
        topic_schema_ids = [
            schema_id
            for schema_id, entry in wire.SCHEMAS_BY_ID.items()
            if entry[0] == topic
        ]
        schema_id = self.choice(
            topic_schema_ids + topic_schema_ids[:1] * 3
            if topic_schema_ids and self.random() < 0.95
            else list(wire.SCHEMAS_BY_ID)
        )
        record = self.record(base_time)
        if schema_id == wire.EVENT_REORDERED:
            record["payload"]["amount"] = self.choice([-5, 300, 2**31 - 1, 2**31])
        value = wire.frame_record(schema_id, record)
        invalid_utf8 = wire.frame_record(
            schema_id, record | {"timestamp": b"\xed\xa0\x80"}
        )
        malformed = [
            None,
            b"",
            value[:5],
            b"\x01" + value[1:],
            b"\x00\xff" + value[2:],
            value[:-3],
            value + b"tail",
        ]
        return (
            self.choice([*malformed, value[:5] + b"\x01" + value[6:], invalid_utf8])
            if self.random() < 0.15
            else value
        )

    def messages(self, topic: str, partitions: list[int], count: int) -> list[dict]:
        errors = [
            b"Timeout: 5 s",
            b" Timeout ",
            b": empty",
            b"\xff",
            None,
            "ошибка: a:b".encode(),
        ]
        rows = []
        for offset in self.sample(range(5, 5 + count * 3 // 2), count):
            timestamp = self.time(timedelta(milliseconds=1))
            new_content = {
                "msg_key": self.choice([None, b"", b"a", b"\xf0", b"a"]),
                "msg_value": self.frame(topic, timestamp),
            }
            headers = [
                {
                    "header_key": self.choice(["error", "error", "Error", None]),
                    "header_value": self.choice(errors),
                }
                for _ in range(self.randrange(3))
            ]
            metadata = {
                "topic": topic,
                "partition_id": self.choice(partitions),
                "msg_offset": offset,
                "msg_ts": timestamp,
            }
            content = self.choice(rows) if rows and self.random() < 0.2 else new_content
            rows.append(
                content | metadata | {"headers": self.choice([headers, headers, None])}
            )
        return rows

    def raw_event(self) -> dict:
        tick = timedelta(milliseconds=1)
        event_ts = datetime(1970, 1, 1) if self.random() < 0.003 else self.time(tick)
        processed_at = event_ts + self.step(tick)
        ingested_at = (processed_at + self.step()).replace(microsecond=0)
        timestamps = {
            "event_ts": event_ts,
            "processed_at": processed_at,
            "ingested_at": ingested_at,
        }
        return self.envelope() | self.payload() | timestamps

    def reported_total(self, insert_no: int) -> tuple:
        timestamps = self.time(timedelta(milliseconds=1)), self.choice(_BASE_TIMESTAMPS)
        return (
            insert_no,
            self.choice(_CUSTOMERS),
            self.amount(),
            self.choice(_CURRENCIES),
            *timestamps,
        )


def generate_datasets(seed: int) -> dict[str, list]:
    """Generate rows for every dataset, keyed by dataset name."""
    generator = _RowGenerator(seed)
    millisecond = timedelta(milliseconds=1)
    second = timedelta(seconds=1)
    raw_events = [generator.raw_event() for _ in range(500)]
    reingested_events = [
        row | {"ingested_at": generator.time(second)}
        for row in generator.sample(raw_events, 60)
    ]
    windows = [
        (
            generator.choice(_CUSTOMERS),
            generator.choice(["1min", "1min", "1min", "5min"]),
            generator.choice([0, 5000, 5001, -5001, 9000, 9000, 2**31, -(2**31)]),
            generator.time(millisecond),
            generator.time(second),
        )
        for _ in range(300)
    ]
    topic_specs = {
        "orders-events": ([0, 1, 7], 400),
        "orders-transformed": ([0, 1], 150),
        "customer-order-totals": ([0], 60),
        "orders-windowed-count": ([0], 60),
        "orders-dlq": ([0, 1], 120),
        "stock-levels": ([0], 5),
    }
    subscriptions = [
        ("a", "orders-events"),
        ("A/b", "orders-events"),
        ("", "orders-dlq"),
        ("a", "no-such-topic"),
    ]
    return {
        "order_events": [generator.archived_event(seq) for seq in range(900)],
        "order_actions": [
            generator.action(action_id)
            for action_id in generator.sample(range(-5, 600), 300)
        ],
        "order_state": [
            (order_id, generator.choice(_CUSTOMERS), generator.choice(_STATUSES))
            for order_id in sorted(set(_ORDERS))
        ],
        "order_lookups": [
            (
                n,
                generator.choice([*_CUSTOMERS, None]),
                generator.choice([*_STATUSES, None]),
            )
            for n in range(60)
        ],
        "event_documents": [(doc_id, generator.document()) for doc_id in range(300)],
        "topic_messages": [
            row
            for topic, spec in topic_specs.items()
            for row in generator.messages(topic, *spec)
        ],
        "schema_versions": wire.SCHEMA_VERSIONS,
        "offset_commits": [
            (
                n,
                *generator.choice(subscriptions),
                generator.choice([0, 1, 9]),
                generator.randrange(700),
                generator.choice(_BASE_TIMESTAMPS),
            )
            for n in range(60)
        ],
        "orders_raw": raw_events
        + reingested_events
        + raw_events[:20]
        + raw_events[:1] * 200,
        "customer_totals": [
            generator.reported_total(insert_no) for insert_no in range(300)
        ],
        "order_windows": windows + windows[:30],
        "customer": [(1, 1, "BUILDING"), (2, None, None), (3, 99, "")],
        "nation": [(1, "PERU"), (2, None)],
    }


def write(rows: dict[str, list], output_dir: Path) -> str:
    """Write each dataset to ``output_dir`` as Parquet. Datasets missing from ``rows`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
