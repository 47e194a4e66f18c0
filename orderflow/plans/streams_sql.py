"""DuckDB reference queries for the jobs in :mod:`orderflow.plans.streams`, each computed as a single batch."""

from orderflow.plans.sql_terms import ARCHIVE_CTE, to_money, month

_PAID_CTE = f"""{ARCHIVE_CTE},
paid AS (
    SELECT * REPLACE (coalesce(customer_id, 'unknown') AS customer_id) FROM archive WHERE event_type = 'OrderPaid')"""

_RUNNING_TOTAL_SQL = (
    "sum(cash) OVER (PARTITION BY customer_id ORDER BY received_at, seq)"
)

STREAM_RUNNING_TOTAL = f"""
WITH {_PAID_CTE} SELECT seq, customer_id, ({_RUNNING_TOTAL_SQL})::DOUBLE AS total_amount, 'RUB' AS currency FROM paid
"""

STREAM_TOTALS_WARM_START = f"""
WITH {_PAID_CTE},
openings AS (
    SELECT customer_id, last({to_money("total_amount")} ORDER BY event_ts, updated_at, insert_no) AS opening
    FROM customer_totals GROUP BY ALL)
SELECT seq, customer_id, (coalesce(opening, 0) + {_RUNNING_TOTAL_SQL})::DOUBLE AS total_amount, 'RUB' AS currency
FROM paid LEFT JOIN openings USING (customer_id)
"""

STREAM_REFUND_TOTALS = f"""
WITH {ARCHIVE_CTE},
events AS (
    SELECT seq, coalesce(customer_id, 'unknown') AS customer_id, order_id, event_type, cash,
           row_number() OVER (ORDER BY received_at, seq) AS arrival
    FROM archive),
paid AS (
    SELECT *, (SELECT min(c.arrival) FROM events c
               WHERE c.event_type = 'OrderCancelled' AND c.customer_id = p.customer_id AND c.order_id = p.order_id
                 AND c.order_id != '' AND c.arrival > p.arrival) AS cancelled_at
    FROM events p WHERE event_type = 'OrderPaid'),
changes AS (
    SELECT arrival, 0 AS taken_back, cash AS change FROM paid
    UNION ALL SELECT cancelled_at, count(*), -sum(cash) FROM paid GROUP BY cancelled_at)
SELECT seq, customer_id, order_id, taken_back, change::DOUBLE AS change_amount,
       (sum(change) OVER (PARTITION BY customer_id ORDER BY arrival))::DOUBLE AS total_amount, 'RUB' AS currency
FROM changes JOIN events USING (arrival)
"""

STREAM_TRAILING_SUM_LATE_ROWS = f"""
WITH {_PAID_CTE},
flagged AS (SELECT *, received_at > event_ts + INTERVAL 1 HOUR AS too_late FROM paid WHERE event_ts IS NOT NULL)
SELECT p.seq, p.customer_id, p.event_ts, p.too_late, sum(q.cash)::DOUBLE AS window_amount,
       trunc(sum(q.cash))::BIGINT AS window_count
FROM flagged p LEFT JOIN (FROM flagged WHERE NOT too_late) q
    ON q.customer_id = p.customer_id AND q.too_late = p.too_late AND (q.received_at, q.seq) <= (p.received_at, p.seq)
   AND q.event_ts <= p.event_ts AND q.event_ts > p.event_ts - INTERVAL 60 SECOND
GROUP BY ALL
"""

STREAM_ORDER_STATE = f"""
WITH {ARCHIVE_CTE}
SELECT order_id, customer_id, status, event_ts AS changed_at, seq AS last_seq,
       count(*) OVER (PARTITION BY order_id) AS events_seen
FROM archive WHERE event_ts IS NOT NULL AND order_id != '' AND customer_id IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, seq DESC) = 1
"""

STREAM_DEDUPE_EVENTS = """
SELECT seq, received_at, event_id, event_type, payload.customer_id, payload.amount
FROM order_events
QUALIFY coalesce(event_id, '') = '' OR coalesce(
    received_at > lag(received_at) OVER (PARTITION BY event_id ORDER BY received_at, seq) + INTERVAL 24 HOUR, true)
"""

STREAM_FIVE_MINUTE_WINDOWS = f"""
WITH {ARCHIVE_CTE}
SELECT window_start, coalesce(currency, '') AS currency, count(*) AS event_count,
       count(*) FILTER (event_type = 'OrderCreated') AS created, count(*) FILTER (event_type = 'OrderPaid') AS paid,
       count(*) FILTER (event_type = 'OrderCancelled') AS cancelled,
       coalesce(sum(cash) FILTER (event_type = 'OrderPaid'), 0)::DOUBLE AS paid_amount
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start FROM archive)
WHERE received_at <= window_start + INTERVAL 65 MINUTE GROUP BY 1, 2
"""

STREAM_CANCELLATION_RATE = """
WITH counted AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start,
           coalesce(event_source, '') AS event_source, count(*) AS closings,
           count(*) FILTER (event_type = 'OrderCancelled') AS cancelled
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM order_events)
    WHERE event_type IN ('OrderPaid', 'OrderCancelled') GROUP BY 1, 2)
SELECT *, cancelled / closings AS cancel_rate, closings >= 5 AND 2 * cancelled > closings AS alert FROM counted
"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH {ARCHIVE_CTE},
marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at, seq)
                           + INTERVAL 30 MINUTE, true) AS starts
    FROM archive WHERE customer_id != '')
SELECT customer_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'OrderCreated') AS created, count(*) FILTER (event_type = 'OrderPaid') AS paid,
       coalesce(sum(cash) FILTER (event_type = 'OrderPaid'), 0)::DOUBLE AS paid_amount
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY customer_id ORDER BY received_at, seq) AS visit FROM marked)
GROUP BY customer_id, visit
"""

STREAM_PAYMENT_MATCHING = f"""
WITH {ARCHIVE_CTE}
SELECT p.seq AS paid_seq, p.order_id, count(c.seq) AS matches,
       first(c.seq ORDER BY c.received_at, c.seq) AS created_seq,
       max(epoch_us(p.received_at) - epoch_us(c.received_at)) AS wait_micros
FROM archive p LEFT JOIN (FROM archive WHERE event_type = 'OrderCreated' AND order_id != '' AND customer_id != '') c
    ON c.order_id = p.order_id AND c.customer_id = p.customer_id
   AND c.received_at BETWEEN p.received_at - INTERVAL 1 HOUR AND p.received_at + INTERVAL 10 MINUTE
WHERE p.event_type = 'OrderPaid' GROUP BY 1, 2
"""

STREAM_UNPAID_TIMEOUTS = f"""
WITH {ARCHIVE_CTE}
SELECT seq, order_id, customer_id, received_at + INTERVAL 1 HOUR AS deadline
FROM archive o
WHERE event_type = 'OrderCreated' AND order_id != '' AND deadline < (SELECT max(received_at) FROM order_events)
  AND NOT EXISTS (
      FROM archive c
      WHERE c.event_type IN ('OrderPaid', 'OrderCancelled') AND c.order_id = o.order_id
        AND c.received_at BETWEEN o.received_at - INTERVAL 1 HOUR AND o.received_at + INTERVAL 1 HOUR)
"""

STREAM_CUSTOMER_LOOKUP = f"""
WITH {_PAID_CTE}
SELECT received_at::DATE AS arrival_day, coalesce(c_mktsegment, 'unknown') AS segment,
       coalesce(n_name, 'unknown') AS nation_name, coalesce(currency, '') AS currency, count(*) AS payments,
       sum(cash)::DOUBLE AS revenue
FROM paid LEFT JOIN customer ON customer_id = 'customer-' || c_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY 1, 2, 3, 4
"""

STREAM_TOP_SPENDERS = f"""
WITH {_PAID_CTE}
SELECT arrival_month,
       (row_number() OVER (PARTITION BY arrival_month ORDER BY spent DESC, customer_id))::INTEGER AS spend_rank,
       customer_id, spent::DOUBLE AS total_amount, payments
FROM (SELECT {month("received_at")} AS arrival_month, customer_id, sum(cash) AS spent, count(*) AS payments
      FROM paid GROUP BY ALL)
QUALIFY spend_rank <= 20
"""
