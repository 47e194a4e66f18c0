"""DuckDB reference queries for the jobs in :mod:`orderflow.plans.orders`."""

from orderflow.plans.sql_terms import ACCEPTED_ACTIONS_CTE, ARCHIVE_CTE, to_money

UPSERT_ORDER_STATE = f"""
WITH {ACCEPTED_ACTIONS_CTE},
written AS (FROM accepted QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY action_id DESC) = 1)
SELECT order_id, coalesce(w.customer_id, s.customer_id) AS customer_id, coalesce(w.status, s.status) AS status,
       CASE WHEN s.status IS NULL THEN 'inserted'
            WHEN w.status != s.status OR w.customer_id != s.customer_id THEN 'updated'
            ELSE 'unchanged' END AS effect
FROM order_state s FULL JOIN written w USING (order_id)
"""

ORDER_STATE_CHANGE_FEED = f"""
WITH {ACCEPTED_ACTIONS_CTE},
steps AS (
    SELECT action_id, order_id,
           coalesce(lag(a.customer_id) OVER writes, s.customer_id) AS old_customer_id,
           coalesce(lag(a.status) OVER writes, s.status) AS old_status,
           a.customer_id AS new_customer_id, a.status AS new_status
    FROM accepted a LEFT JOIN order_state s USING (order_id)
    WINDOW writes AS (PARTITION BY order_id ORDER BY action_id))
SELECT action_id, order_id, CASE WHEN old_status IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       old_customer_id, old_status, new_customer_id, new_status
FROM steps WHERE old_status IS NULL OR old_status != new_status OR old_customer_id != new_customer_id
"""

LOOKUP_ORDERS_BY_STATUS = """
SELECT order_id, customer_id, status, count(*) AS requests, min(lookup_id) AS first_lookup_id
FROM order_state JOIN order_lookups USING (customer_id, status) GROUP BY ALL
"""

SYNC_ORDERS_TO_DATABASE = """
SELECT customer_id, status, count(*) AS order_count, min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM order_state GROUP BY ALL
"""

ORDER_STATE_AS_OF = f"""
WITH {ARCHIVE_CTE},
used AS (FROM archive WHERE order_id != '' AND event_ts <= TIMESTAMP '2025-01-01'),
actual AS (FROM used QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, seq DESC) = 1),
known AS (
    FROM used WHERE received_at <= TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, seq DESC) = 1)
SELECT order_id, actual.customer_id, actual.status, actual.event_ts AS changed_at,
       known.seq IS NOT NULL AS was_known, known.status AS known_status
FROM actual LEFT JOIN known USING (order_id)
"""

ORDER_STATUS_HISTORY = f"""
WITH {ARCHIVE_CTE},
used AS (
    SELECT order_id, seq, event_ts, coalesce(customer_id, '') AS customer_id, coalesce(status, '') AS status
    FROM archive WHERE order_id != '' AND event_ts IS NOT NULL),
starts AS (
    FROM used
    QUALIFY lag([customer_id, status]) OVER (PARTITION BY order_id ORDER BY event_ts, seq)
        IS DISTINCT FROM [customer_id, status])
SELECT order_id, row_number() OVER versions AS version_no, customer_id, status, event_ts AS valid_from,
       lead(event_ts) OVER versions AS valid_to, lead(event_ts) OVER versions IS NULL AS is_current
FROM starts WINDOW versions AS (PARTITION BY order_id ORDER BY event_ts, seq)
"""

_ORDERS_CTE = f"""
opened AS (
    SELECT order_id, customer_id, min(event_ts) AS created_at
    FROM orders_raw WHERE event_type = 'OrderCreated' AND order_id != '' GROUP BY ALL),
lives AS (
    SELECT o.*, c.event_ts AS closed_at, epoch_us(c.event_ts) - epoch_us(created_at) AS micros,
           CASE c.event_type WHEN 'OrderPaid' THEN 'paid' WHEN 'OrderCancelled' THEN 'cancelled'
                             ELSE 'open' END AS outcome,
           CASE WHEN c.event_type = 'OrderPaid' THEN {to_money("c.amount")} ELSE 0 END::DOUBLE AS paid_amount
    FROM opened o LEFT JOIN (FROM orders_raw WHERE event_type IN ('OrderPaid', 'OrderCancelled')) c
        ON c.order_id = o.order_id AND c.customer_id = o.customer_id AND c.event_ts >= created_at
    QUALIFY row_number() OVER (
        PARTITION BY o.order_id, o.customer_id ORDER BY closed_at, outcome DESC, paid_amount DESC) = 1)
"""

ORDER_LIFECYCLE = f"""
WITH {_ORDERS_CTE}
SELECT order_id, customer_id, created_at, closed_at, outcome, paid_amount, micros // 1000 AS close_ms FROM lives
"""

DAILY_ORDER_FUNNEL = f"""
WITH {_ORDERS_CTE}
SELECT created_at::DATE AS created_day, count(*) AS created, count(*) FILTER (outcome = 'paid') AS paid,
       count(*) FILTER (outcome = 'cancelled') AS cancelled, count(*) FILTER (outcome = 'open') AS still_open,
       count(*) FILTER (outcome = 'paid' AND micros <= 60e6) AS paid_within_minute,
       count(*) FILTER (outcome = 'paid' AND micros <= 3600e6) AS paid_within_hour,
       count(*) FILTER (outcome = 'paid') / count(*) AS paid_rate
FROM lives GROUP BY ALL
"""

OPEN_ORDER_BACKLOG = f"""
WITH {_ORDERS_CTE},
spans AS (SELECT created_at::DATE AS opens, closed_at::DATE AS closes, count(*) AS n FROM lives GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM spans)
SELECT calendar_day,
       coalesce(sum(n) FILTER (opens = calendar_day), 0)::BIGINT AS opened,
       coalesce(sum(n) FILTER (closes = calendar_day), 0)::BIGINT AS closed,
       coalesce(sum(n) FILTER (closes IS NULL OR closes > calendar_day), 0)::BIGINT AS backlog,
       coalesce(sum(n) FILTER ((closes IS NULL OR closes > calendar_day) AND opens <= calendar_day - 7), 0)::BIGINT
           AS stale_backlog
FROM calendar JOIN spans ON opens <= calendar_day GROUP BY ALL
"""

TIME_TO_PAYMENT_CURVE = f"""
WITH {_ORDERS_CTE},
durations AS (
    SELECT ceil(coalesce(micros, epoch_us(last_ts) - epoch_us(created_at)) / 60e6)::BIGINT AS duration_minutes,
           count(*) AS n, count(*) FILTER (outcome = 'paid') AS paid,
           count(*) FILTER (outcome = 'cancelled') AS cancelled
    FROM (SELECT *, (SELECT max(event_ts) FROM orders_raw) AS last_ts FROM lives) GROUP BY 1),
risks AS (
    SELECT duration_minutes, (sum(n) OVER (ORDER BY duration_minutes DESC))::BIGINT AS at_risk, paid, cancelled
    FROM durations QUALIFY at_risk > 0 AND paid + cancelled > 0),
survival AS (
    SELECT *, product(1 - (paid + cancelled) / at_risk) OVER (ORDER BY duration_minutes) AS open_share FROM risks),
steps AS (SELECT *, paid / at_risk * lag(open_share, 1, 1) OVER (ORDER BY duration_minutes) AS step FROM survival)
SELECT * EXCLUDE (step), sum(step) OVER (ORDER BY duration_minutes) AS paid_share FROM steps
"""

INVALID_ORDER_TRANSITIONS = """
WITH used AS (
    SELECT DISTINCT order_id, event_id, event_type, event_ts, customer_id
    FROM orders_raw
    WHERE event_type IN ('OrderCreated', 'OrderPaid', 'OrderCancelled') AND order_id != '' AND event_id != ''),
steps AS (
    SELECT *, lag(event_type) OVER life AS previous_type, lag(customer_id) OVER life AS previous_customer
    FROM used
    WINDOW life AS (PARTITION BY order_id ORDER BY event_ts,
        list_position(['OrderCreated', 'OrderPaid', 'OrderCancelled'], event_type), event_id, customer_id))
SELECT * EXCLUDE (previous_customer),
       CASE WHEN previous_type IS NULL AND event_type != 'OrderCreated' THEN 'no_creation'
            WHEN previous_type IS NOT NULL AND event_type = 'OrderCreated' THEN 'id_reused'
            WHEN previous_customer != customer_id THEN 'other_customer'
            WHEN previous_type = event_type THEN 'repeated'
            WHEN previous_type IN ('OrderPaid', 'OrderCancelled') THEN 'already_closed' END AS finding
FROM steps WHERE finding IS NOT NULL
"""
