"""DuckDB SQL equivalents of the jobs in :mod:`orderflow.plans.workers`."""

from orderflow.plans.sql_terms import (
    ACCEPTED_ACTIONS_CTE,
    VALIDATION_CTE,
    RAW_COLUMNS,
    format_timestamp,
    customer_summary,
    decode_topics_cte,
    truncate_to_millis,
    to_money,
    event_type_to_status,
    status_summary,
)
from orderflow.plans.topics_sql import GROUP_MESSAGES_CTE

CLASSIFY_ORDER_EVENTS = f"""
WITH RECURSIVE {decode_topics_cte("orders-events")}
SELECT unnest(['consumer-group-1', 'consumer-group-2']) AS group_id, partition_id, msg_offset, event_type, entity_id,
       amount, {event_type_to_status("event_type", "created")} AS outcome
FROM decoded WHERE fault IS NULL
"""

BAD_RECORD_POLICY = f"""
WITH RECURSIVE {decode_topics_cte("orders-events")}
SELECT row_number() OVER (ORDER BY msg_ts, partition_id, decoded.msg_offset) - 1 AS msg_offset,
       partition_id AS source_partition, decoded.msg_offset AS source_offset, msg_key, msg_value, fault AS error_text
FROM decoded WHERE fault IS NOT NULL
"""

RETRY_AND_DEAD_LETTER = f"""
WITH RECURSIVE {decode_topics_cte("orders-events")}
SELECT partition_id, msg_offset,
       CASE WHEN fault IS NOT NULL THEN 'skipped' WHEN refused THEN 'dead_letter' ELSE 'handled' END AS outcome,
       CASE WHEN fault IS NOT NULL THEN 0 WHEN event_type IN ('OrderCreated', 'OrderPaid') THEN 1
            ELSE 3 END AS attempts,
       CASE WHEN refused THEN msg_key END AS msg_key, CASE WHEN refused THEN msg_value END AS msg_value,
       CASE WHEN refused THEN 'cancelled order refused' END AS error_text
FROM (SELECT *, event_type = 'OrderCancelled' AS refused FROM decoded)
"""

HANDLE_ORDERS_IN_SEQUENCE = f"""
WITH RECURSIVE {decode_topics_cte("orders-events")},
calls AS (
    SELECT *, unnest(generate_series(1, needed))::INTEGER AS attempt
    FROM (SELECT *, CASE event_type WHEN 'OrderCancelled' THEN 3 WHEN 'OrderCreated' THEN 2 ELSE 1 END AS needed
          FROM decoded WHERE fault IS NULL))
SELECT partition_id, msg_offset, attempt, msg_key, event_type,
       row_number() OVER (PARTITION BY partition_id, msg_key ORDER BY msg_offset, attempt) AS call_no,
       CASE WHEN attempt < needed THEN 'retry' WHEN needed = 3 THEN 'dead_letter' ELSE 'handled' END AS outcome
FROM calls
"""

RESUME_CONSUMER_GROUPS = f"""
WITH {GROUP_MESSAGES_CTE}
SELECT group_id, topic, partition_id, msg_offset, msg_ts, msg_key, octet_length(msg_value) AS value_bytes
FROM offered WHERE unread
"""

PROCESS_ORDER_STREAM = f"""
WITH RECURSIVE {decode_topics_cte("orders-events")},
paid AS (
    SELECT customer_id, msg_ts, {to_money("amount")} AS cash,
           row_number() OVER (ORDER BY msg_ts, partition_id, msg_offset) AS arrival
    FROM decoded WHERE event_type = 'OrderPaid'),
sums AS (
    SELECT customer_id, {format_timestamp("msg_ts")} AS clock_time,
           sum(cash) OVER (PARTITION BY customer_id ORDER BY arrival) AS so_far,
           (SELECT trunc(sum(q.cash)) FROM paid q
            WHERE q.customer_id = p.customer_id AND q.arrival <= p.arrival AND q.msg_ts > p.msg_ts - INTERVAL 60 SECOND)
               AS recent
    FROM paid p)
SELECT 'orders-transformed' AS topic, event_id AS msg_key, customer_id, amount, currency AS unit, event_time,
       {format_timestamp("msg_ts")} AS clock_time
FROM decoded WHERE fault IS NULL
UNION ALL
SELECT 'customer-order-totals', customer_id, customer_id, so_far::DOUBLE, 'RUB', NULL, clock_time FROM sums
UNION ALL
SELECT 'orders-windowed-count', customer_id, customer_id, recent::DOUBLE, '1min', NULL, clock_time
FROM sums WHERE recent BETWEEN -2147483648 AND 2147483647
"""

LOAD_WAREHOUSE = f"""
WITH RECURSIVE {decode_topics_cte("orders-transformed", "customer-order-totals", "orders-windowed-count")}, {VALIDATION_CTE}
SELECT CASE topic WHEN 'orders-transformed' THEN 'orders_raw' WHEN 'customer-order-totals' THEN 'customer_totals'
                  ELSE 'order_windows' END AS target,
       {RAW_COLUMNS}, total_amount, window_name, window_count
FROM checked WHERE loadable
UNION ALL BY NAME
SELECT 'orders-dlq' AS target, msg_key, msg_value FROM checked WHERE NOT loadable
"""

LOAD_EXISTING_DATABASE = f"""
SELECT target AS table_name, event_ts::DATE AS event_day, customer_id, count(*) AS row_count,
       sum({to_money("coalesce(amount, total_amount, window_count)")})::DOUBLE AS amount_sum, max(event_ts) AS last_ts
FROM ({LOAD_WAREHOUSE}) WHERE target != 'orders-dlq' GROUP BY ALL
"""

_LOADED_CTE = f"WITH RECURSIVE {decode_topics_cte('orders-transformed')}, {VALIDATION_CTE}, loaded AS (FROM checked WHERE loadable)"

MAINTAIN_STATUS_VIEW = f"{_LOADED_CTE} {status_summary('loaded')}"

MAINTAIN_CUSTOMER_VIEW = f"{_LOADED_CTE} {customer_summary('loaded')}"

# Downstream stages receive amounts as published by the producer, so they are already rounded.
ORDER_FLOW_END_TO_END = f"""
WITH {ACCEPTED_ACTIONS_CTE},
published AS (SELECT * REPLACE ({to_money("cash::DOUBLE")} AS cash) FROM accepted),
paid AS (FROM published WHERE event_type = 'OrderPaid'),
sums AS (
    SELECT action_id, sum(cash) OVER (PARTITION BY customer_id ORDER BY occurred_at, action_id) AS so_far,
           (SELECT trunc(sum(q.cash)) FROM paid q
            WHERE q.customer_id = p.customer_id AND (q.occurred_at, q.action_id) <= (p.occurred_at, p.action_id)
              AND q.occurred_at > p.occurred_at - INTERVAL 60 SECOND) AS recent
    FROM paid p)
SELECT occurred_at::DATE AS event_day, customer_id, count(*) AS orders_count, sum(cash)::DOUBLE AS total_spent,
       max({truncate_to_millis("occurred_at")}) AS last_order, count(so_far) AS total_rows, max(so_far)::DOUBLE AS peak_total,
       (max(recent) FILTER (recent BETWEEN 0 AND 2147483647))::BIGINT AS peak_window
FROM published LEFT JOIN sums USING (action_id) GROUP BY ALL
"""
