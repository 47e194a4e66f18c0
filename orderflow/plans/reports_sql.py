"""DuckDB reference queries for the jobs in :mod:`orderflow.plans.reports`."""

from orderflow.plans.sql_terms import ARCHIVE_CTE, RAW_PAYMENTS_CTE, to_money, month
from orderflow.plans.warehouse_sql import COMPACT_LATEST

_PAID_CTE = f"""{ARCHIVE_CTE},
paid AS (
    SELECT seq, coalesce(customer_id, 'unknown') AS customer_id, event_ts, order_id, cash
    FROM archive WHERE event_type = 'OrderPaid' AND event_ts IS NOT NULL)"""


def _trailing_window_join(window_seconds: int) -> str:
    """Build a self-join of each payment ``p`` to every payment ``q`` in its trailing window."""
    return f"""paid p JOIN paid q ON q.customer_id = p.customer_id AND (q.event_ts, q.seq) <= (p.event_ts, p.seq)
        AND q.event_ts > p.event_ts - INTERVAL {window_seconds} SECOND"""


CUSTOMER_RUNNING_TOTAL = f"""
WITH {_PAID_CTE}
SELECT seq, customer_id, event_ts,
       (sum(cash) OVER (PARTITION BY customer_id ORDER BY event_ts, seq))::DOUBLE AS total_amount, 'RUB' AS currency
FROM paid
"""

CUSTOMER_TRAILING_SUM = f"""
WITH {_PAID_CTE}
SELECT p.seq, p.customer_id, p.event_ts, '1min' AS window_name, sum(q.cash)::DOUBLE AS window_amount,
       trunc(sum(q.cash))::BIGINT AS window_count
FROM {_trailing_window_join(60)} GROUP BY ALL
"""

FIVE_MINUTE_ORDER_COUNT = f"""
WITH {_PAID_CTE}
SELECT p.seq, p.customer_id, p.event_ts, count(*) AS payments, count(DISTINCT nullif(q.order_id, '')) AS distinct_orders
FROM {_trailing_window_join(300)} GROUP BY ALL
"""

CURRENT_CUSTOMER_TOTALS = f"""
SELECT customer_id, total_amount, currency, event_ts, count(*) OVER (PARTITION BY customer_id) AS history_points
FROM ({COMPACT_LATEST}) QUALIFY event_ts = max(event_ts) OVER (PARTITION BY customer_id)
"""

REPAIR_TOTAL_RESETS = f"""
WITH steps AS (
    SELECT customer_id, event_ts, cash, lag(cash) OVER (PARTITION BY customer_id ORDER BY event_ts) AS prior
    FROM (SELECT *, {to_money("total_amount")} AS cash FROM ({COMPACT_LATEST})))
SELECT customer_id, event_ts, cash::DOUBLE AS reported_total, (cash < prior) IS TRUE AS is_reset,
       (cash + coalesce(sum(prior) FILTER (cash < prior) OVER (PARTITION BY customer_id ORDER BY event_ts), 0))::DOUBLE
           AS repaired_total
FROM steps
"""

TOTAL_AT_ORDER_TIME = f"""
SELECT event_id, order_id, o.customer_id, o.event_ts, total_amount, t.event_ts AS total_ts
FROM (FROM orders_raw WHERE event_type = 'OrderCreated') o
ASOF LEFT JOIN ({COMPACT_LATEST}) t ON o.customer_id = t.customer_id AND o.event_ts >= t.event_ts
"""

SPEND_BURST_EPISODES = """
WITH readings AS (
    SELECT customer_id, event_ts, max(window_count) AS level
    FROM order_windows WHERE window_name = '1min' GROUP BY ALL),
marked AS (
    SELECT *, level <= 5000 OR event_ts >= lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)
                  + INTERVAL 60 SECOND AS breaks
    FROM readings)
SELECT customer_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS readings,
       max(level) AS peak_count
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY customer_id ORDER BY event_ts) AS episode FROM marked)
WHERE level > 5000 GROUP BY customer_id, episode
"""

TOP_CUSTOMERS_RANKED = f"""
WITH spenders AS (
    SELECT event_ts::DATE AS event_day, customer_id, sum({to_money("amount")}) AS spent, count(*) AS orders_count
    FROM orders_raw GROUP BY ALL HAVING spent > 0)
SELECT event_day, (row_number() OVER (PARTITION BY event_day ORDER BY spent DESC, customer_id))::INTEGER AS spend_rank,
       customer_id, spent::DOUBLE AS total_spent, orders_count,
       spent / sum(spent) OVER (PARTITION BY event_day) AS day_share
FROM spenders QUALIFY spend_rank <= 10
"""

REVENUE_ROLLUP = f"""
WITH {RAW_PAYMENTS_CTE}
SELECT currency, grain, period_label, count(*) AS payments, sum(cash)::DOUBLE AS revenue,
       count(DISTINCT customer_id) FILTER (customer_id != '') AS customers,
       count(DISTINCT order_id) FILTER (order_id != '') AS paid_orders, sum(cash)::DOUBLE / count(*) AS avg_payment
FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
             unnest([strftime(event_ts, '%Y-%m-%d'), strftime(event_ts, '%Y-%m'), 'all']) AS period_label
      FROM raw_payments)
GROUP BY ALL
"""

REVENUE_MOVING_AVERAGE = f"""
WITH {RAW_PAYMENTS_CTE},
calendar AS (
    SELECT currency,
           unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))::DATE AS calendar_day
    FROM raw_payments GROUP BY currency),
series AS (
    SELECT currency, calendar_day, coalesce(sum(cash), 0) AS cash
    FROM calendar LEFT JOIN (SELECT *, event_ts::DATE AS calendar_day FROM raw_payments) USING (currency, calendar_day)
    GROUP BY ALL)
SELECT d.currency, d.calendar_day, d.cash::DOUBLE AS revenue,
       avg(e.cash) FILTER (e.calendar_day > d.calendar_day - 7) AS avg_7d,
       (sum(e.cash) FILTER (month(e.calendar_day) = month(d.calendar_day)))::DOUBLE AS month_to_date,
       (max(d.cash - e.cash) FILTER (e.calendar_day = d.calendar_day - 7))::DOUBLE AS week_change
FROM series d JOIN series e ON e.currency = d.currency AND e.calendar_day BETWEEN d.calendar_day - 30 AND d.calendar_day
GROUP BY 1, 2, 3
"""

REVENUE_CONCENTRATION = f"""
WITH {RAW_PAYMENTS_CTE}
SELECT currency, customer_id, spent::DOUBLE AS spend, row_number() OVER ranking AS spend_rank,
       sum(spent) OVER ranking / sum(spent) OVER (PARTITION BY currency) AS cumulative_share,
       5 * (sum(spent) OVER ranking - spent) < 4 * sum(spent) OVER (PARTITION BY currency) AS is_core
FROM (SELECT currency, customer_id, sum(cash) AS spent FROM raw_payments GROUP BY ALL HAVING spent > 0)
WINDOW ranking AS (PARTITION BY currency ORDER BY spent DESC, customer_id)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {ARCHIVE_CTE},
paid AS (
    SELECT customer_id, event_ts, min(event_ts) OVER (PARTITION BY customer_id) AS first_ts
    FROM archive WHERE event_type = 'OrderPaid' AND event_ts IS NOT NULL AND customer_id != ''),
sizes AS (SELECT {month("first_ts")} AS cohort_month, count(DISTINCT customer_id) AS cohort_size FROM paid GROUP BY 1),
active AS (
    SELECT {month("first_ts")} AS cohort_month, date_diff('month', first_ts, event_ts)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM paid GROUP BY ALL)
SELECT *, active_customers / cohort_size AS retention FROM active JOIN sizes USING (cohort_month)
"""

CUSTOMER_RFM_SCORES = f"""
WITH {RAW_PAYMENTS_CTE},
payers AS (
    SELECT customer_id, (DATE '2025-03-10' - max(event_ts)::DATE)::INTEGER AS recency_days, count(*) AS payments,
           sum(cash) AS spent
    FROM (SELECT DISTINCT event_id, customer_id, event_ts, cash FROM raw_payments WHERE customer_id != '') GROUP BY ALL)
SELECT customer_id, recency_days, payments, spent::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM payers
"""

LINKED_CUSTOMER_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT *, min(customer_id) OVER (PARTITION BY order_id) AS hub, count(*) OVER (PARTITION BY order_id) > 1 AS shared
    FROM (SELECT DISTINCT payload.order_id, payload.customer_id FROM order_events
          WHERE payload.order_id != '' AND payload.customer_id NOT IN ('', 'unknown'))),
links AS (SELECT customer_id AS a, hub AS b FROM uses UNION SELECT hub, customer_id FROM uses),
spread(step, customer_id, group_id, moved) AS (
    SELECT DISTINCT 0, customer_id, customer_id, true FROM uses
    UNION ALL
    SELECT own.step + 1, own.customer_id, least(own.group_id, min(other.group_id)), min(other.group_id) < own.group_id
    FROM spread own JOIN links ON a = own.customer_id JOIN spread other ON other.customer_id = b
    WHERE (SELECT bool_or(moved) FROM spread)
    GROUP BY own.step, own.customer_id, own.group_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, shared_orders
FROM (SELECT customer_id, min(group_id) AS group_id FROM spread GROUP BY ALL)
JOIN (SELECT customer_id, count(*) FILTER (shared) AS shared_orders FROM uses GROUP BY ALL) USING (customer_id)
"""

CLIPPED_AMOUNT_BASELINE = f"""
WITH RECURSIVE {RAW_PAYMENTS_CTE},
passes(customer_id, currency, payments, number, cents) AS (
    SELECT customer_id, currency, count(*), 0, list((cash * 100)::HUGEINT) FROM raw_payments GROUP BY 1, 2
    UNION ALL
    SELECT customer_id, currency, payments, number + 1, survivors
    FROM (SELECT *, [x FOR x IN cents IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS survivors
          FROM (SELECT *, len(cents) AS n, list_sum(cents) AS s, list_sum([x * x FOR x IN cents]) AS q FROM passes))
    WHERE len(survivors) < n)
SELECT customer_id, currency, payments, len(cents) AS kept, number AS rounds, list_avg(cents) / 100 AS mean_amount,
       list_stddev_pop(cents::DOUBLE[]) / 100 AS stddev_amount
FROM passes QUALIFY number = max(number) OVER (PARTITION BY customer_id, currency)
"""
