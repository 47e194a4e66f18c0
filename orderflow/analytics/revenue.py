"""Revenue reports on the warehouse's raw events. Currencies are never converted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_PAYMENT
from orderflow.functions.money import to_money
from orderflow.functions.times import to_year_month
from orderflow.operators.calendar import fill_missing_days
from orderflow.operators.merges import top_n_per_key
from orderflow.operators.ordered import running_sum, with_ordered_measures, total
from orderflow.session import materialize
from orderflow.warehouse.views import CUSTOMER_DAILY


def extract_raw_payments(raw_events: DataFrame) -> DataFrame:
    """Filter raw events to payments and add the amount as a decimal ``value`` column."""
    return raw_events.filter(IS_PAYMENT).withColumn("value", to_money("amount"))


def get_top_customers(raw_events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` customers by spend, with their share of that day's total across paying customers."""
    customer_spend = CUSTOMER_DAILY.exact(raw_events).filter("total_spent > 0")
    daily_totals = customer_spend.groupBy("event_day").agg(
        F.expr("sum(total_spent) AS day_total")
    )
    return (
        top_n_per_key(
            customer_spend,
            ["event_day"],
            [F.desc("total_spent"), F.asc("customer_id")],
            top_n,
            "spend_rank",
        )
        .join(daily_totals, "event_day")
        .selectExpr(
            "event_day",
            "spend_rank",
            "customer_id",
            "double(total_spent) AS total_spent",
            "orders_count",
            "double(total_spent) / double(day_total) AS day_share",
        )
    )


def compute_revenue_rollup(raw_events: DataFrame) -> DataFrame:
    """Roll up revenue and exact counts of paying customers and paid orders per currency by day, month and overall."""
    return (
        extract_raw_payments(raw_events)
        .selectExpr(
            "*",
            "string(date(event_ts)) AS day",
            "left(string(date(event_ts)), 7) AS month",
        )
        .groupingSets(
            [["currency", "day"], ["currency", "month"], ["currency"]],
            "currency",
            "day",
            "month",
        )
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("double(sum(value)) AS revenue"),
            F.expr("count(DISTINCT nullif(customer_id, '')) AS customers"),
            F.expr("count(DISTINCT nullif(order_id, '')) AS paid_orders"),
        )
        .selectExpr(
            "currency",
            "CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month' ELSE 'all' END AS grain",
            "coalesce(day, month, 'all') AS period_label",
            "payments",
            "revenue",
            "customers",
            "paid_orders",
            "revenue / payments AS avg_payment",
        )
    )


def compute_daily_revenue(raw_events: DataFrame) -> DataFrame:
    """Compute daily revenue per currency, with a 7-day moving average, month-to-date total and week-over-week change."""
    daily_revenue = (
        extract_raw_payments(raw_events)
        .groupBy("currency", F.expr("date(event_ts) AS calendar_day"))
        .agg(F.expr("sum(value) AS paid"))
    )
    # Each currency has one row per day, so window partitions are bounded by the number of days.
    currency_window = "PARTITION BY currency ORDER BY calendar_day"
    week_window = f"OVER ({currency_window} ROWS 6 PRECEDING)"
    month_window = "OVER (PARTITION BY currency, trunc(calendar_day, 'month') ORDER BY calendar_day)"
    return fill_missing_days(daily_revenue, ["currency"], "calendar_day").selectExpr(
        "currency",
        "calendar_day",
        "double(paid) AS revenue",
        f"double(sum(paid) {week_window}) / count(*) {week_window} AS avg_7d",
        f"double(sum(paid) {month_window}) AS month_to_date",
        f"double(paid - lag(paid, 7) OVER ({currency_window})) AS week_change",
    )


def compute_revenue_concentration(
    raw_events: DataFrame, core_percent: int = 80
) -> DataFrame:
    """Rank customers by spend per currency and flag the top customers needed to reach ``core_percent`` of the total."""
    customer_spend = (
        extract_raw_payments(raw_events)
        .groupBy("currency", "customer_id")
        .agg(F.expr("sum(value) AS paid"), F.expr("-sum(value) AS negated"))
        .filter("paid > 0")
    )
    ranked = with_ordered_measures(
        materialize(customer_spend),
        ["currency"],
        ["negated", "customer_id"],
        spend_rank=running_sum("1"),
        so_far=running_sum("paid"),
        overall=total("paid"),
    )
    return ranked.selectExpr(
        "currency",
        "customer_id",
        "double(paid) AS spend",
        "spend_rank",
        "double(so_far) / double(overall) AS cumulative_share",
        f"(so_far - paid) * 100 < overall * {core_percent} AS is_core",
    )


def compute_payment_quantiles(
    raw_events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate payment quantiles per month and currency. Relative rank error is at most ``1 / accuracy``."""
    return (
        extract_raw_payments(raw_events)
        .withColumn("value", F.expr("double(value)"))
        .groupBy(to_year_month("event_ts").alias("event_month"), "currency")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("min(value) AS min_amount"),
            F.expr("max(value) AS max_amount"),
            F.expr(
                f"approx_percentile(value, array(0.5, 0.9, 0.99), {accuracy}) AS cuts"
            ),
        )
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
        )
    )
