"""DuckDB SQL equivalents of the jobs in :mod:`orderflow.plans.warehouse`."""

from orderflow.plans.sql_terms import (
    ARCHIVE_CTE,
    VALIDATION_CTE,
    RAW_COLUMNS,
    RECORD_TOPICS,
    customer_summary,
    decode_messages_cte,
    decode_topics_cte,
    truncate_to_millis,
    to_money,
    month,
    status_summary,
)

FLATTEN_ORDERS_RAW = f"""
WITH RECURSIVE {decode_topics_cte("orders-transformed")}, {VALIDATION_CTE} SELECT {RAW_COLUMNS} FROM checked WHERE loadable
"""

PROJECT_CUSTOMER_TOTALS = f"""
WITH RECURSIVE {decode_topics_cte("customer-order-totals")}, {VALIDATION_CTE}
SELECT msg_offset AS insert_no, customer_id, total_amount, currency, event_ts FROM checked WHERE loadable
"""

PROJECT_ORDER_WINDOWS = f"""
WITH RECURSIVE {decode_topics_cte("orders-windowed-count")}, {VALIDATION_CTE}
SELECT customer_id, window_name, window_count, event_ts FROM checked WHERE loadable
"""

WRITE_MONTHLY_TABLE = f"""
SELECT {month("event_ts")} AS event_month, customer_id, count(*) AS row_count, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, sum({to_money("amount")})::DOUBLE AS total_amount
FROM orders_raw GROUP BY ALL
"""

DAILY_STATUS_SUMMARY = status_summary("orders_raw")

DAILY_CUSTOMER_SUMMARY = customer_summary("orders_raw")

LOAD_LATENCY_REPORT = f"""
WITH stamps AS (
    SELECT event_ts::DATE AS event_day, epoch_ms({truncate_to_millis("event_ts")}) AS happened,
           epoch_ms({truncate_to_millis("processed_at")}) AS processed, epoch_ms({truncate_to_millis("ingested_at")}) AS loaded
    FROM orders_raw),
delays AS (
    SELECT event_day, unnest(['process', 'load', 'total']) AS stage,
           unnest([processed - happened, loaded - processed, loaded - happened]) AS delay
    FROM stamps)
SELECT event_day, stage, count(*) AS row_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_ms,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(delay) AS max_ms, count(*) FILTER (delay < 0) AS negative_rows, count(*) FILTER (delay > 60000) AS slow_rows
FROM delays GROUP BY 1, 2
"""

RETENTION_PLAN = f"""
WITH stored AS (
    SELECT 'orders_raw' AS table_name, event_ts, event_ts + INTERVAL 90 DAY AS expiry FROM orders_raw
    UNION ALL SELECT 'customer_totals', event_ts, event_ts + INTERVAL 365 DAY FROM customer_totals
    UNION ALL SELECT 'order_windows', event_ts, event_ts + INTERVAL 30 DAY FROM order_windows)
SELECT table_name, {month("event_ts")} AS event_month, count(*) FILTER (NOT kept) AS expired_rows,
       count(*) FILTER (kept) AS kept_rows,
       CASE WHEN bool_and(kept) THEN 'keep' WHEN bool_or(kept) THEN 'rewrite' ELSE 'drop' END AS verdict,
       min(expiry) FILTER (kept) AS next_expiry
FROM (SELECT *, expiry > TIMESTAMP '2025-03-10' AS kept FROM stored) GROUP BY 1, 2
"""

COMPACT_LATEST = """
SELECT * FROM customer_totals
QUALIFY row_number() OVER (PARTITION BY customer_id, event_ts ORDER BY updated_at DESC, insert_no DESC) = 1
"""

MAINTAIN_WAREHOUSE = f"""
SELECT 'orders_raw' AS table_name, event_ts, customer_id, event_id, amount
FROM orders_raw WHERE event_ts > TIMESTAMP '2025-03-10' - INTERVAL 90 DAY
UNION ALL BY NAME
SELECT 'customer_totals' AS table_name, event_ts, customer_id, total_amount AS amount
FROM ({COMPACT_LATEST}) WHERE event_ts > TIMESTAMP '2025-03-10' - INTERVAL 365 DAY
UNION ALL BY NAME
SELECT 'order_windows' AS table_name, event_ts, min(customer_id) AS customer_id, window_name,
       sum(window_count)::BIGINT AS window_count
FROM order_windows WHERE event_ts > TIMESTAMP '2025-03-10' - INTERVAL 30 DAY
GROUP BY event_ts, window_name HAVING sum(window_count) != 0
"""

COMPACT_WINDOWS_BY_CUSTOMER = """
SELECT customer_id, window_name, event_ts, sum(window_count)::BIGINT AS window_count, min(processed_at) AS processed_at
FROM order_windows GROUP BY ALL HAVING sum(window_count) != 0
"""

RECONCILE_EVENTS_WITH_WAREHOUSE = f"""
WITH {ARCHIVE_CTE},
archived AS (
    SELECT event_id, count(*) AS n, sum(cash) AS cash
    FROM archive WHERE event_id != '' AND event_ts >= TIMESTAMP '2024-09-01' GROUP BY ALL),
stored AS (
    SELECT event_id, count(*) AS n, sum({to_money("amount")}) AS cash
    FROM orders_raw WHERE event_id != '' AND event_ts >= TIMESTAMP '2024-09-01' GROUP BY ALL)
SELECT event_id,
       CASE WHEN s.n IS NULL THEN 'lost' WHEN a.n IS NULL THEN 'unarchived' WHEN s.n > a.n THEN 'extra_copies'
            WHEN s.n < a.n THEN 'fewer_copies' WHEN s.cash != a.cash THEN 'amount_differs' END AS finding,
       coalesce(a.n, 0) AS archive_rows, coalesce(s.n, 0) AS warehouse_rows,
       coalesce(a.cash, 0)::DOUBLE AS archive_amount, coalesce(s.cash, 0)::DOUBLE AS warehouse_amount
FROM archived a FULL JOIN stored s USING (event_id) WHERE finding IS NOT NULL
"""

_ARCHIVE_AS_RAW_CTE = f"""{ARCHIVE_CTE},
reloaded AS (
    SELECT seq, received_at, {truncate_to_millis("event_ts")} AS event_ts, {truncate_to_millis("received_at")} AS processed_at,
           coalesce(amount, 0) AS amount,
           coalesce(COLUMNS(['event_id', 'event_type', 'entity_id', 'event_source', 'event_version', 'order_id',
                             'customer_id', 'currency', 'status']), '')
    FROM archive)"""

BACKFILL_MISSING_EVENTS = f"""
WITH {_ARCHIVE_AS_RAW_CTE}
SELECT {RAW_COLUMNS}, false AS backfilled FROM orders_raw
UNION ALL
SELECT {RAW_COLUMNS}, true FROM reloaded
WHERE event_id != '' AND event_ts > TIMESTAMP '2024-12-10' AND event_id NOT IN (SELECT event_id FROM orders_raw)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, seq) = 1
"""

REBUILD_WAREHOUSE_MONTH = f"""
WITH {_ARCHIVE_AS_RAW_CTE}
SELECT {RAW_COLUMNS} FROM orders_raw WHERE {month("event_ts")} != 202501
UNION ALL
SELECT {RAW_COLUMNS} FROM reloaded WHERE {month("event_ts")} = 202501
"""

DEDUPE_ORDERS_RAW = f"""
WITH keyed AS (
    SELECT *, {to_money("amount")} AS cash,
           CASE WHEN event_id = '' THEN row(event_type, entity_id, event_ts, event_source, event_version, order_id,
                                            customer_id, amount, currency, status) END AS content
    FROM orders_raw)
SELECT {RAW_COLUMNS}, ingested_at, count(*) OVER copies_of_event AS copies,
       min(cash) OVER copies_of_event != max(cash) OVER copies_of_event AS amount_conflict
FROM keyed WINDOW copies_of_event AS (PARTITION BY event_id, content)
QUALIFY row_number() OVER (copies_of_event ORDER BY ingested_at, processed_at, {RAW_COLUMNS}) = 1
"""

# Try decoding every message as each of the four record types, using its row number as a surrogate offset.
_MESSAGES_PER_RECORD_TOPIC = f"SELECT unnest({RECORD_TOPICS}) AS topic, 0 AS partition_id, n AS msg_offset, msg_value FROM log"

ERASE_CUSTOMERS = f"""
WITH RECURSIVE log AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM topic_messages),
{decode_messages_cte(_MESSAGES_PER_RECORD_TOPIC)},
asked AS (SELECT customer_id FROM order_lookups WHERE status IN ('paid', 'cancelled') AND customer_id != ''),
judged(table_name, row_month, erased) AS (
    SELECT 'order_events', {month("received_at")}, payload.customer_id IN (FROM asked) FROM order_events
    UNION ALL SELECT 'order_state', 0, customer_id IN (FROM asked) FROM order_state
    UNION ALL SELECT 'orders_raw', {month("event_ts")}, customer_id IN (FROM asked) FROM orders_raw
    UNION ALL SELECT 'customer_totals', {month("event_ts")}, customer_id IN (FROM asked) FROM customer_totals
    UNION ALL SELECT 'order_windows', {month("event_ts")}, customer_id IN (FROM asked) FROM order_windows
    UNION ALL
    SELECT 'topic_messages', {month("msg_ts")}, msg_key IN (SELECT encode(customer_id) FROM asked)
           OR n IN (SELECT msg_offset FROM decoded WHERE customer_id IN (FROM asked))
    FROM log)
SELECT table_name, row_month, count(*) FILTER (erased IS NOT TRUE) AS kept_rows, count(*) FILTER (erased) AS erased_rows
FROM judged GROUP BY ALL
"""
