"""Domain constants: event types, envelope values, topics and record schemas."""

from datetime import timedelta

# Event types and their corresponding order statuses.
CREATED = "OrderCreated"
PAID = "OrderPaid"
CANCELLED = "OrderCancelled"
STATUS_BY_EVENT_TYPE = {CREATED: "created", PAID: "paid", CANCELLED: "cancelled"}
UNKNOWN = "unknown"

# Values that the producer puts into every envelope.
EVENT_SOURCE = "order-service"
EVENT_VERSION = "1.0"
CURRENCY = "RUB"

# Window duration of the trailing payment sum that the stream processor reports.
TRAILING_WIDTH = timedelta(seconds=60)

# Topics and their default partition counts.
EVENTS_TOPIC = "orders-events"
TRANSFORMED_TOPIC = "orders-transformed"
TOTALS_TOPIC = "customer-order-totals"
WINDOWS_TOPIC = "orders-windowed-count"
DEAD_LETTER_TOPIC = "orders-dlq"
BY_CUSTOMER_TOPIC = "orders-by-customer"
CHANGES_TOPIC = "order-state-changes"
TOPIC_PARTITIONS = {
    EVENTS_TOPIC: 3,
    TRANSFORMED_TOPIC: 3,
    TOTALS_TOPIC: 3,
    WINDOWS_TOPIC: 1,
    DEAD_LETTER_TOPIC: 1,
    BY_CUSTOMER_TOPIC: 3,
    CHANGES_TOPIC: 3,
}

# Message key column for each topic that carries a single record type.
TOPIC_KEYS = {
    EVENTS_TOPIC: "entity_id",
    TRANSFORMED_TOPIC: "event_id",
    TOTALS_TOPIC: "customer_id",
    WINDOWS_TOPIC: "customer_id",
}
RECORD_TOPICS = tuple(TOPIC_KEYS)

# Header that holds the failure reason of a dead-letter message.
ERROR_HEADER = "error"

# Schema per record topic: the record name, and its fields in wire order with their Avro types. All are required.
_EVENT_HEAD = {
    "eventId": "string",
    "eventType": "string",
    "entityId": "string",
    "timestamp": "string",
}
_EVENT_TAIL = {
    "source": "string",
    "version": "string",
    "payload.orderId": "string",
    "payload.customerId": "string",
    "payload.amount": "double",
    "payload.currency": "string",
    "payload.status": "string",
}
RECORDS = {
    EVENTS_TOPIC: ("OrderEvent", {**_EVENT_HEAD, **_EVENT_TAIL}),
    TRANSFORMED_TOPIC: (
        "TransformedEvent",
        {**_EVENT_HEAD, "processedAt": "string", **_EVENT_TAIL},
    ),
    TOTALS_TOPIC: (
        "CustomerTotal",
        {
            "customerId": "string",
            "totalAmount": "double",
            "currency": "string",
            "timestamp": "string",
        },
    ),
    WINDOWS_TOPIC: (
        "WindowedCount",
        {
            "customerId": "string",
            "window": "string",
            "count": "int",
            "timestamp": "string",
        },
    ),
}

# Record fields map to snake_case columns of the same name, except for these overrides.
RENAMED_FIELDS = {
    "timestamp": "event_time",
    "processedAt": "processed_time",
    "source": "event_source",
    "version": "event_version",
    "window": "window_name",
    "count": "window_count",
}
