"""DuckDB reference queries for :mod:`orderflow.plans.events`."""

from orderflow.plans.sql_terms import (
    ACCEPTED_ACTIONS_CTE,
    ARCHIVE_CTE,
    format_timestamp,
    truncate_to_millis,
    month,
    event_type_to_status,
)

BUILD_ENVELOPE = f"""
WITH {ACCEPTED_ACTIONS_CTE}
SELECT action_id, concat_ws('-', d[1:8], d[9:12], '3' || d[14:16], 'a' || d[18:20], d[21:]) AS event_id, event_type,
       order_id AS entity_id, {format_timestamp("occurred_at")} AS event_time, 'order-service' AS event_source,
       '1.0' AS event_version, order_id, customer_id, cash::DOUBLE AS amount, 'RUB' AS currency, status
FROM (SELECT *, md5('order-service/' || action_id) AS d FROM accepted)
"""

ENRICH_ORDER_EVENTS = f"""
SELECT seq, event_id, event_type, entity_id, event_time, {format_timestamp("received_at")} AS processed_time,
       event_source, event_version, payload.*
FROM order_events
"""

FILTER_PAID = "SELECT * EXCLUDE (payload), payload.* FROM order_events WHERE event_type = 'OrderPaid'"

STATUS_FROM_TYPE = f"""
SELECT seq, event_type, {event_type_to_status("event_type")} AS status, {event_type_to_status("event_type", "created")} AS outcome FROM order_events
"""

NORMALIZE_TIMESTAMPS = f"""
WITH {ARCHIVE_CTE}
SELECT seq,
       CASE WHEN coalesce(event_time, '') = '' THEN 'missing' WHEN event_ts IS NULL THEN 'invalid'
            ELSE 'ok' END AS verdict,
       {truncate_to_millis("archive.event_ts")} AS event_ts, archive.event_ts::DATE AS event_day,
       {month("archive.event_ts")} AS event_month
FROM archive
"""

# Extract all top-level and payload fields from each document. DuckDB's parser also accepts trailing commas,
# NaN and infinities, so a regex rejects those when they appear outside string literals.
DOCUMENT_FIELDS_CTE = r"""
objects AS MATERIALIZED (
    SELECT doc_id, doc_text::JSON AS doc
    FROM texts
    WHERE json_valid(doc_text) AND regexp_matches(doc_text, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(doc_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')),
outer_members AS (
    SELECT doc_id, key AS path, type, value FROM objects, json_each(doc)
    QUALIFY row_number() OVER (PARTITION BY doc_id, key ORDER BY id DESC) = 1),
members AS (
    FROM outer_members
    UNION ALL
    SELECT doc_id, 'payload/' || member.key, member.type, member.value
    FROM (FROM outer_members WHERE path = 'payload' AND type = 'OBJECT') payloads, json_each(payloads.value) member
    QUALIFY row_number() OVER (PARTITION BY doc_id, member.key ORDER BY member.id DESC) = 1),
required AS (
    SELECT unnest(paths) AS path, generate_subscripts(paths, 1) AS place
    FROM (SELECT ['eventId', 'eventType', 'entityId', 'timestamp', 'source', 'version', 'payload', 'payload/orderId',
                  'payload/customerId', 'payload/amount', 'payload/currency', 'payload/status'] AS paths)),
findings AS (
    SELECT doc_id, coalesce(string_agg(
               CASE WHEN coalesce(type, 'NULL') = 'NULL' THEN 'missing:'
                    WHEN NOT CASE path WHEN 'payload' THEN type = 'OBJECT'
                                       WHEN 'payload/amount' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                       ELSE type = 'VARCHAR' END THEN 'type:' END || replace(path, '/', '.'),
               ',' ORDER BY place), '') AS violations
    FROM (FROM objects, required) LEFT JOIN members USING (doc_id, path)
    WHERE path NOT LIKE 'payload/%' OR doc_id IN (SELECT doc_id FROM members WHERE path = 'payload' AND type = 'OBJECT')
    GROUP BY doc_id)
"""

VALIDATE_EVENT_DOCUMENTS = f"""
WITH texts AS (FROM event_documents), {DOCUMENT_FIELDS_CTE}
SELECT doc_id, coalesce(violations = '', false) AS is_valid, coalesce(violations, 'malformed') AS violations
FROM event_documents LEFT JOIN findings USING (doc_id)
"""

EVENT_CONSISTENCY_AUDIT = f"""
WITH {ARCHIVE_CTE},
flags AS (
    SELECT received_at::DATE AS arrival_day,
           (event_id || event_type || entity_id || event_time || event_source || event_version || order_id
               || customer_id || amount || currency || status) IS NULL AS incomplete,
           event_time IS NOT NULL AND event_ts IS NULL AS bad_time,
           event_type IS NOT NULL AND due = 'unknown' AS unknown_type,
           (due != 'unknown' AND status != due) IS TRUE AS status_mismatch,
           (entity_id != order_id) IS TRUE AS entity_mismatch,
           amount IS NOT NULL AND (due = 'paid' AND (cash < 100 OR cash > 5000)
               OR due IN ('created', 'cancelled') AND cash != 0) AS bad_amount
    FROM (SELECT *, {event_type_to_status("event_type")} AS due FROM archive))
SELECT arrival_day, count(*) AS event_count,
       count(*) FILTER (incomplete) AS incomplete, count(*) FILTER (bad_time) AS bad_time,
       count(*) FILTER (unknown_type) AS unknown_type, count(*) FILTER (status_mismatch) AS status_mismatch,
       count(*) FILTER (entity_mismatch) AS entity_mismatch, count(*) FILTER (bad_amount) AS bad_amount,
       count(*) FILTER (
           NOT (incomplete OR bad_time OR unknown_type OR status_mismatch OR entity_mismatch OR bad_amount)) AS clean
FROM flags GROUP BY arrival_day
"""

PEAK_EVENT_RATE = """
SELECT received_at::DATE AS arrival_day, count(*) AS event_count, max(load) AS peak_load,
       first(received_at ORDER BY load DESC, received_at) AS peak_at
FROM (SELECT received_at, count(*) OVER (ORDER BY epoch_us(received_at) RANGE 59999999 PRECEDING) AS load
      FROM order_events)
GROUP BY ALL
"""
