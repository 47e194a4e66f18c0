"""Customer-level and cohort-level reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.analytics.revenue import extract_raw_payments
from orderflow.functions.events import IS_PAYMENT
from orderflow.model import UNKNOWN
from orderflow.operators.clipping import sigma_clip
from orderflow.operators.graph import connected_components
from orderflow.operators.ordered import running_sum, with_ordered_measures, total
from orderflow.operators.skew import salted_join
from orderflow.orders.archive import flatten, with_event_timestamp
from orderflow.session import materialize

# SQL expression for the measure behind each RFM score. Higher is always better.
_RFM_MEASURES = {"r_score": "-recency_days", "f_score": "payments", "m_score": "paid"}
_MAX_SCORE = 5


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention of paying customers, with cohorts defined by month of first payment."""
    # The collected set per customer and the window partition per cohort are bounded by the number of months.
    return (
        with_event_timestamp(events.filter(IS_PAYMENT))
        .filter("customer_id != '' AND event_ts IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.expr("collect_set(year(event_ts) * 12 + month(event_ts) - 1) AS months"))
        .selectExpr("array_min(months) AS cohort", "explode(months) AS active")
        .groupBy("cohort", "active")
        .agg(F.expr("count(*) AS active_customers"))
        .selectExpr(
            "int(cohort DIV 12 * 100 + cohort % 12 + 1) AS cohort_month",
            "active - cohort AS months_since",
            "active_customers",
            "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size",
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def compute_rfm_scores(raw_events: DataFrame, as_of: date) -> DataFrame:
    """Score paying customers from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is based on the fraction of customers who rank strictly lower. Scores are monotonic in
    their measures, so only the exact lower threshold of each score is needed. These thresholds (at most
    15) are collected and inlined in CASE expressions to avoid a join.
    """
    customers = materialize(
        extract_raw_payments(raw_events)
        .filter("customer_id != ''")
        .select("event_id", "customer_id", "event_ts", "value")
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.expr(f"date_diff(DATE '{as_of}', date(max(event_ts))) AS recency_days"),
            F.expr("count(*) AS payments"),
            F.expr("sum(value) AS paid"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', CAST({measure} AS decimal(30,2))"
        for name, measure in _RFM_MEASURES.items()
    )
    histogram = (
        customers.selectExpr(
            f"stack({len(_RFM_MEASURES)}, {stack_args}) AS (name, merit)"
        )
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        with_ordered_measures(
            materialize(histogram),
            ["name"],
            ["merit"],
            so_far=running_sum("count"),
            overall=total("count"),
        )
        .groupBy(
            "name", F.expr(f"1 + {_MAX_SCORE} * (so_far - count) DIV overall AS score")
        )
        .agg(F.min("merit"))
        .collect()
    )

    def build_score_expr(score_col: str) -> str:
        score_thresholds = sorted(
            (
                (score, threshold)
                for name, score, threshold in thresholds
                if name == score_col
            ),
            reverse=True,
        )
        cases = " ".join(
            f"WHEN {_RFM_MEASURES[score_col]} >= {threshold} THEN {score}"
            for score, threshold in score_thresholds
        )
        return f"CASE {cases} WHEN true THEN 1 END AS {score_col}"

    score_exprs = map(build_score_expr, _RFM_MEASURES)
    return customers.selectExpr(
        "customer_id", "recency_days", "payments", "double(paid) AS spend", *score_exprs
    )


def find_linked_customers(events: DataFrame) -> DataFrame:
    """Find connected components of customers linked by shared order ids.

    ``group_id`` is the smallest customer id in the component.
    """
    order_customers = materialize(
        flatten(events)
        .filter(f"order_id != '' AND customer_id NOT IN ('', '{UNKNOWN}')")
        .select("order_id", "customer_id")
        .distinct()
    )
    # Link each order's customers to a single hub customer to avoid generating all pairwise edges.
    shared_orders = (
        order_customers.groupBy("order_id")
        .agg(F.expr("min(customer_id) AS hub"), F.expr("count(*) AS users"))
        .filter("users > 1")
    )
    edges = materialize(
        salted_join(order_customers, shared_orders, ["order_id"]).select(
            "customer_id", "hub"
        ),
        "links",
    )
    components = connected_components(edges).toDF("customer_id", "component")
    members = materialize(
        order_customers.selectExpr("customer_id", "0 AS shared")
        .union(edges.selectExpr("customer_id", "1"))
        .groupBy("customer_id")
        .agg(F.expr("sum(shared) AS shared_orders"))
        .join(components, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id")),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.expr("min(customer_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return salted_join(members, groups, ["component"]).select(
        "customer_id", "group_id", "group_size", "shared_orders"
    )


def compute_clipped_payment_stats(
    raw_events: DataFrame, num_stddevs: int = 3
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of payments per customer and currency."""
    keys = ["customer_id", "currency"]
    return sigma_clip(
        extract_raw_payments(raw_events), keys, "value * 100", num_stddevs
    ).selectExpr(
        *keys,
        "seen AS payments",
        "kept",
        "passes AS rounds",
        "mean / 100 AS mean_amount",
        "deviation / 100 AS stddev_amount",
    )
