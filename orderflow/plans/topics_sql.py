"""DuckDB SQL equivalents of the jobs in :mod:`orderflow.plans.topics`."""

from orderflow.plans.events_sql import BUILD_ENVELOPE
from orderflow.plans.sql_terms import (
    VALIDATION_CTE,
    EVENT_COLUMNS,
    RECORD_TOPICS,
    avro_double,
    avro_int,
    avro_string,
    format_timestamp,
    decode_messages_cte,
    decode_topics_cte,
    encode_event_frame,
    encode_total_frame,
    encode_window_frame,
)

_RECORD_MESSAGES = (
    f"SELECT * FROM topic_messages WHERE list_contains({RECORD_TOPICS}, topic)"
)


def _crc32(expr: str) -> str:
    """Return SQL for the standard CRC-32 of a string, computed bitwise with the reflected polynomial 0xEDB88320."""
    bits = f"""flatten([[('0x' || pair)::BIGINT >> place & 1 FOR place IN range(8)]
                        FOR pair IN regexp_extract_all(hex(encode({expr})), '..')])"""
    reducer = "lambda crc, next_bit: xor(crc >> 1, xor(crc, next_bit) % 2 * 3988292384)"
    return f"xor(list_reduce({bits}, {reducer}, 4294967295::BIGINT), 4294967295)"


PUBLISH_ORDER_EVENTS = f"""
SELECT action_id, partition_id, row_number() OVER (PARTITION BY partition_id ORDER BY action_id) - 1 AS msg_offset,
       order_id AS msg_key, {EVENT_COLUMNS}
FROM (SELECT *, {_crc32("order_id")} % 3 AS partition_id FROM ({BUILD_ENVELOPE}))
"""

DECODE_ORDER_EVENTS = f"""
WITH RECURSIVE {decode_topics_cte("orders-events")}
SELECT partition_id, msg_offset, schema_id, fault, {EVENT_COLUMNS} FROM decoded
"""

ENCODE_ORDER_EVENTS = f"""
WITH inspected AS (
    SELECT *, payload.*, concat_ws(',',
        CASE WHEN event_id IS NULL THEN 'eventId' END, CASE WHEN event_type IS NULL THEN 'eventType' END,
        CASE WHEN entity_id IS NULL THEN 'entityId' END, CASE WHEN event_time IS NULL THEN 'timestamp' END,
        CASE WHEN event_source IS NULL THEN 'source' END, CASE WHEN event_version IS NULL THEN 'version' END,
        CASE WHEN payload IS NULL THEN 'payload' ELSE nullif(concat_ws(',',
            CASE WHEN payload.order_id IS NULL THEN 'payload.orderId' END,
            CASE WHEN payload.customer_id IS NULL THEN 'payload.customerId' END,
            CASE WHEN payload.amount IS NULL THEN 'payload.amount' END,
            CASE WHEN payload.currency IS NULL THEN 'payload.currency' END,
            CASE WHEN payload.status IS NULL THEN 'payload.status' END), '') END) AS missing
    FROM order_events)
SELECT seq, missing, CASE WHEN missing = '' THEN encode(entity_id) END AS msg_key,
       CASE WHEN missing = '' THEN {encode_event_frame("orders-events", "event_time")} END AS msg_value
FROM inspected
"""

_COLUMNS_WITH_EVENT_TIME = f"*, {format_timestamp('event_ts')} AS event_time"

REPUBLISH_WAREHOUSE_TABLES = f"""
SELECT 'orders-transformed' AS topic, encode(event_id) AS msg_key,
       {encode_event_frame("orders-transformed", "event_time", "processed_time")} AS msg_value
FROM (SELECT {_COLUMNS_WITH_EVENT_TIME}, {format_timestamp("processed_at")} AS processed_time FROM orders_raw)
UNION ALL
SELECT 'customer-order-totals', encode(customer_id), {encode_total_frame("event_time")}
FROM (SELECT {_COLUMNS_WITH_EVENT_TIME} FROM customer_totals)
UNION ALL
SELECT 'orders-windowed-count', encode(customer_id), {encode_window_frame("event_time")}
FROM (SELECT {_COLUMNS_WITH_EVENT_TIME} FROM order_windows WHERE TRY_CAST(window_count AS INTEGER) IS NOT NULL)
"""

REKEY_TOPIC_BY_CUSTOMER = f"""
WITH RECURSIVE {decode_topics_cte("orders-events")},
placed AS (
    SELECT partition_id AS source_partition, msg_offset AS source_offset, {_crc32("customer_id")} % 3 AS target,
           msg_ts, encode(customer_id) AS msg_key, msg_value
    FROM decoded WHERE fault IS NULL)
SELECT source_partition, source_offset, target AS partition_id,
       row_number() OVER (PARTITION BY target ORDER BY msg_ts, source_partition, source_offset) - 1 AS msg_offset,
       msg_ts, msg_key, msg_value
FROM placed
"""

MIGRATE_TOPIC_SCHEMAS = f"""
WITH RECURSIVE {decode_messages_cte(_RECORD_MESSAGES)},
reframed AS (
    SELECT *, CASE topic WHEN 'orders-events' THEN {encode_event_frame("orders-events", "event_time")}
                         WHEN 'orders-transformed'
                             THEN {encode_event_frame("orders-transformed", "event_time", "processed_time")}
                         WHEN 'customer-order-totals' THEN {encode_total_frame("event_time")}
                         ELSE {encode_window_frame("event_time")} END AS new_value
    FROM decoded WHERE fault IS NULL)
SELECT topic, partition_id, msg_offset, msg_ts, msg_key, new_value AS msg_value, schema_id AS old_schema_id,
       new_value != reframed.msg_value AS changed
FROM reframed
"""

DEAD_LETTER_TRIAGE = """
WITH letters AS (
    SELECT *, TRY(decode([header.header_value FOR header IN headers IF header.header_key = 'error'][-1])) AS error
    FROM topic_messages WHERE topic = 'orders-dlq')
SELECT coalesce(nullif(trim(split_part(error, ':', 1), ' '), ''), '(none)') AS error_class,
       coalesce(schema_text ->> 'name', '(unreadable)') AS record_name, count(*) AS messages,
       count(DISTINCT [msg_key, msg_value]) AS distinct_messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM letters LEFT JOIN schema_versions
    ON hex(msg_value)[1:10] = printf('00%08X', schema_id) AND octet_length(msg_value) > 5
GROUP BY ALL
"""

_DEAD_LETTERS_PER_TOPIC = f"SELECT * REPLACE (unnest({RECORD_TOPICS}) AS topic) FROM topic_messages m WHERE m.topic = 'orders-dlq'"

DEAD_LETTER_REPLAY = f"""
WITH RECURSIVE {decode_messages_cte(_DEAD_LETTERS_PER_TOPIC)}, {VALIDATION_CTE},
sorted_out AS (
    SELECT letter.*, home.topic AS home_topic,
           CASE WHEN home.topic IS NULL THEN 'unreadable'
                WHEN NOT loadable THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY letter.msg_key, letter.msg_value
                                        ORDER BY letter.msg_ts, partition_id, msg_offset) > 1 THEN 'duplicate'
                ELSE 'replayed' END AS outcome
    FROM topic_messages letter LEFT JOIN (FROM checked WHERE fault IS NULL) home USING (partition_id, msg_offset)
    WHERE letter.topic = 'orders-dlq')
SELECT partition_id, msg_offset, home_topic, outcome, CASE WHEN outcome = 'replayed' THEN msg_key END AS msg_key,
       CASE WHEN outcome = 'replayed' THEN msg_value END AS msg_value
FROM sorted_out
"""

# Each group's latest committed offsets, and every message in its topics with an unread flag.
GROUP_MESSAGES_CTE = """
positions AS (
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1),
offered AS (
    SELECT *, msg_offset IS NOT NULL AND (next_offset IS NULL OR msg_offset >= next_offset) AS unread
    FROM (FROM topic_messages JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) USING (topic))
    FULL JOIN positions USING (group_id, topic, partition_id))
"""

CONSUMER_LAG = f"""
WITH {GROUP_MESSAGES_CTE}
SELECT group_id, topic, partition_id, next_offset AS committed_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (unread) AS pending, min(msg_ts) FILTER (unread) AS oldest_pending
FROM offered GROUP BY ALL
"""

TOPIC_PARTITION_HEALTH = """
WITH tops AS (
    SELECT topic, partition_id, msg_key AS top_key, count(*) AS n
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY n DESC, hex(top_key)) = 1),
volumes AS (
    SELECT topic, partition_id, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) - count(msg_key) AS null_keys,
           count(DISTINCT msg_key) AS distinct_keys
    FROM topic_messages GROUP BY ALL)
SELECT volumes.*, top_key, coalesce(n, 0) AS top_key_messages,
       messages / sum(messages) OVER (PARTITION BY topic) AS topic_share
FROM volumes LEFT JOIN tops USING (topic, partition_id)
"""

TOPIC_OFFSET_GAPS = """
SELECT low.topic, low.partition_id, low.msg_offset + 1 AS first_missing, high.msg_offset - 1 AS last_missing,
       high.msg_offset - low.msg_offset - 1 AS missing_offsets, low.msg_ts AS before_ts, high.msg_ts AS after_ts
FROM topic_messages low ASOF JOIN topic_messages high
    ON low.topic = high.topic AND low.partition_id = high.partition_id AND low.msg_offset < high.msg_offset
WHERE high.msg_offset - low.msg_offset > 1
"""

BAD_RECORD_REPORT = f"""
WITH RECURSIVE {decode_messages_cte(_RECORD_MESSAGES)},
counted AS (
    SELECT topic, msg_ts::DATE AS msg_day, coalesce(schema_id, -1) AS schema_id, coalesce(fault, 'ok') AS verdict,
           subject, version_no,
           CASE WHEN fault IS NULL THEN 'process' WHEN topic = 'orders-events' THEN 'skip'
                ELSE 'dead_letter' END AS handling,
           count(*) AS messages
    FROM decoded LEFT JOIN schema_versions USING (schema_id) GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, msg_day) AS day_share FROM counted
"""

_ENVELOPE_STRING_FIELDS = (
    "event_id",
    "event_type",
    "entity_id",
    "event_time",
    "event_source",
    "event_version",
)
_OPTIONAL_FIELDS = {
    "order_id": avro_string,
    "customer_id": avro_string,
    "amount": avro_double,
    "currency": avro_string,
    "status": avro_string,
    "received_micros": avro_int,
}
_EVOLVED_AVRO_BODY = " || ".join(
    [
        *map(avro_string, _ENVELOPE_STRING_FIELDS),
        *(
            f"if({name} IS NULL, '00', '02' || {encoder(name)})"
            for name, encoder in _OPTIONAL_FIELDS.items()
        ),
    ]
)
_OUTPUT_COLUMNS = (
    "event_id",
    "event_type",
    "order_id",
    "customer_id",
    "amount",
    "currency",
    "status",
)

# One copy of each message per reader. Prefixing the partition ID with the reader name keeps the copies distinct.
_MESSAGES_PER_READER = """SELECT * REPLACE (reader_name || partition_id AS partition_id), partition_id AS own_partition
    FROM (SELECT *, unnest(['base', 'new']) AS reader_name FROM topic_messages WHERE topic = 'orders-events')"""

EVOLVE_EVENT_SCHEMA = f"""
WITH RECURSIVE {decode_messages_cte(_MESSAGES_PER_READER, optional="reader_name = 'new' AND path LIKE '.payload.%'")},
free AS (SELECT min(range) AS id FROM range(1, 10002) WHERE range NOT IN (SELECT schema_id FROM schema_versions)),
written AS (
    SELECT *, unhex((SELECT printf('00%08X', id) FROM free) || {_EVOLVED_AVRO_BODY}) AS msg_value,
           reader = 'new' OR (order_id || customer_id || amount || currency || status) IS NOT NULL AS readable
    FROM (SELECT *, payload.*, epoch_us(received_at) AS received_micros, unnest(['base', 'new']) AS reader
          FROM order_events)
    WHERE payload IS NOT NULL AND ({" || ".join(_ENVELOPE_STRING_FIELDS)}) IS NOT NULL)
SELECT reader, 'archive' AS origin, 0::BIGINT AS partition_id, seq AS msg_offset, msg_value,
       if(readable, NULL, 'wrong_schema') AS fault,
       {", ".join(f"if(readable, {name}, NULL) AS {name}" for name in _OUTPUT_COLUMNS)},
       if(reader = 'new', received_micros, NULL) AS received_micros
FROM written
UNION ALL
SELECT reader_name, 'log', own_partition, msg_offset, msg_value,
       if(schema_id = (FROM free), 'bad_body', fault), {", ".join(_OUTPUT_COLUMNS)}, NULL
FROM decoded
"""
