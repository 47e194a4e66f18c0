"""Approximate distinct customer counts from HyperLogLog sketches, which are retained after raw rows expire."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import IS_PAYMENT
from orderflow.functions.times import to_year_month
from orderflow.orders.archive import flatten
from orderflow.sources.table import TableSpec

# 2^15 registers: a sketch takes at most 32 kB and has a standard error of 0.6%.
_SKETCH_AGG = "hll_sketch_agg(customer_id, 15) AS customers"
_UNION_AGG = "hll_union_agg(customers) AS customers"

DAILY_SKETCHES = TableSpec(
    "daily_customer_sketches",
    "event_day date, event_count bigint, customers binary",
    merge=lambda df: df.groupBy("event_day").agg(
        F.expr("sum(event_count) AS event_count"), F.expr(_UNION_AGG)
    ),
)
MONTHLY_SKETCHES = TableSpec(
    "monthly_payer_sketches",
    "month_start date, customers binary",
    merge=lambda df: df.groupBy("month_start").agg(F.expr(_UNION_AGG)),
)


def build_daily_sketches(raw_events: DataFrame) -> DataFrame:
    """Build daily event counts and customer sketches to append to a :data:`DAILY_SKETCHES` table."""
    events_by_day = raw_events.filter("customer_id != ''").groupBy(
        F.expr("date(event_ts) AS event_day")
    )
    return events_by_day.agg(F.expr("count(*) AS event_count"), F.expr(_SKETCH_AGG))


def estimate_active_customers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """For each day with events, estimate distinct customers that day and over the ``window_days`` ending on it."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy(F.expr("event_day + age AS event_day"))
        .agg(
            F.expr("max(IF(age = 0, event_count, NULL)) AS event_count"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(customers), NULL)) AS day_customers"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(customers)) AS customers_{window_days}d"
            ),
        )
        .filter("event_count IS NOT NULL")
    )


def build_monthly_sketches(events: DataFrame) -> DataFrame:
    """Build sketches of paying customers by payment arrival month to append to a :data:`MONTHLY_SKETCHES` table."""
    payments = flatten(events.filter(IS_PAYMENT)).filter("customer_id != ''")
    return payments.groupBy(
        F.expr("trunc(date(received_at), 'month') AS month_start")
    ).agg(F.expr(_SKETCH_AGG))


def estimate_customer_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of paying customers for each pair of months."""
    latest_month = F.lit(sketches.agg(F.max("month_start")).first()[0]).cast("date")
    # Replicate each sketch across the later months, so the cost depends only on the number of months.
    earlier_sketches = sketches.select(
        to_year_month("month_start").alias("first_month"),
        F.col("customers").alias("earlier"),
        F.explode(
            F.sequence("month_start", latest_month, F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start"),
    )
    intersection_expr = "hll_sketch_estimate(earlier) + hll_sketch_estimate(customers) - either_customers"
    return (
        earlier_sketches.join(sketches, "month_start")
        .withColumn("second_month", to_year_month("month_start"))
        .filter("first_month < second_month")
        .withColumn(
            "either_customers",
            F.expr("hll_sketch_estimate(hll_union(earlier, customers))"),
        )
        .selectExpr(
            "first_month",
            "second_month",
            "either_customers",
            f"greatest(0, least(either_customers, {intersection_expr})) AS both_customers",
        )
    )
