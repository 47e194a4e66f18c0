"""A minimal per-record Avro encoder and schemas for building test messages independently of the library."""

from __future__ import annotations

import json
import struct

_PAYLOAD_FIELDS = {
    "orderId": "string",
    "customerId": "string",
    "amount": "double",
    "currency": "string",
    "status": "string",
}
_EVENT_LEADING_FIELDS = dict.fromkeys(
    ["eventId", "eventType", "entityId", "timestamp"], "string"
)
_EVENT_TRAILING_FIELDS = {
    "source": "string",
    "version": "string",
    "payload": _PAYLOAD_FIELDS,
}
_TOTAL_FIELDS = {
    "customerId": "string",
    "totalAmount": "double",
    "currency": "string",
    "timestamp": "string",
}
_WINDOW_FIELDS = {
    "customerId": "string",
    "window": "string",
    "count": "int",
    "timestamp": "string",
}

EVENT, TRANSFORMED, TOTAL, WINDOW = 1, 2, 7, 4
EVENT_WITH_EXTRAS = 11
EVENT_REORDERED = 70000
EVENT_WITHOUT_SOURCE = 13
TOTAL_REORDERED = 14
WINDOW_AS_DOUBLE = 15

# Maps schema ID to (topic, version, record name, fields).
SCHEMAS_BY_ID = {
    EVENT: (
        "orders-events",
        1,
        "OrderEvent",
        _EVENT_LEADING_FIELDS | _EVENT_TRAILING_FIELDS,
    ),
    TRANSFORMED: (
        "orders-transformed",
        1,
        "TransformedEvent",
        _EVENT_LEADING_FIELDS | {"processedAt": "string"} | _EVENT_TRAILING_FIELDS,
    ),
    TOTAL: ("customer-order-totals", 1, "CustomerTotal", _TOTAL_FIELDS),
    WINDOW: ("orders-windowed-count", 1, "WindowedCount", _WINDOW_FIELDS),
    EVENT_WITH_EXTRAS: (
        "orders-events",
        2,
        "OrderEvent",
        {"attempt": "int"}
        | _EVENT_LEADING_FIELDS
        | _EVENT_TRAILING_FIELDS
        | {"gift": {"amount": "double", "status": "string"}},
    ),
    EVENT_REORDERED: (
        "orders-events",
        3,
        "OrderEvent",
        _EVENT_TRAILING_FIELDS
        | {"payload": _PAYLOAD_FIELDS | {"amount": "int"}}
        | _EVENT_LEADING_FIELDS,
    ),
    EVENT_WITHOUT_SOURCE: (
        "orders-events",
        4,
        "OrderEvent",
        _EVENT_LEADING_FIELDS | {"version": "string", "payload": _PAYLOAD_FIELDS},
    ),
    TOTAL_REORDERED: (
        "customer-order-totals",
        2,
        "CustomerTotal",
        dict(reversed(_TOTAL_FIELDS.items())),
    ),
    WINDOW_AS_DOUBLE: (
        "orders-windowed-count",
        2,
        "WindowedCount",
        _WINDOW_FIELDS | {"count": "double"},
    ),
}


def _build_avro_schema(name: str, fields: dict) -> dict:
    avro_fields = [
        {
            "name": field,
            "type": (
                _build_avro_schema(field.title(), field_type)
                if isinstance(field_type, dict)
                else field_type
            ),
        }
        for field, field_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


SCHEMA_VERSIONS = [
    (schema_id, f"{topic}-value", version, json.dumps(_build_avro_schema(name, fields)))
    for schema_id, (topic, version, name, fields) in SCHEMAS_BY_ID.items()
]


def encode_varint(number: int) -> bytes:
    remaining = -2 * number - 1 if number < 0 else 2 * number
    encoded = bytearray()
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, remaining])


def encode_avro(avro_type: str | dict, value: object) -> bytes:
    """Encode a value as Avro binary. Missing record fields default to zero or an empty string."""
    if isinstance(avro_type, dict):
        return b"".join(
            encode_avro(field_type, (value or {}).get(field))
            for field, field_type in avro_type.items()
        )
    if avro_type == "string":
        string_bytes = value if isinstance(value, bytes) else (value or "").encode()
        return encode_varint(len(string_bytes)) + string_bytes
    return (
        encode_varint(int(value or 0))
        if avro_type in ("int", "long")
        else struct.pack("<d", 0 if value is None else value)
    )


def frame_record(schema_id: int, record: dict) -> bytes:
    return struct.pack(">BI", 0, schema_id) + encode_avro(
        SCHEMAS_BY_ID[schema_id][3], record
    )


def make_order_event(
    event_type: str = "OrderPaid",
    customer: str = "customer-1",
    amount: float = 100.0,
    **envelope,
) -> dict:
    payload = {
        "orderId": "order-1",
        "customerId": customer,
        "amount": amount,
        "currency": "RUB",
        "status": "paid",
    }
    return {
        "eventId": "event-1",
        "eventType": event_type,
        "entityId": "order-1",
        "timestamp": "2025-01-31T23:59:00",
        "processedAt": "2025-01-31T23:59:01.250000",
        "source": "order-service",
        "version": "1.0",
        "payload": payload,
    } | envelope
