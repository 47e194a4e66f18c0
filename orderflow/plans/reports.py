"""Reports on spending, revenue and customers."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.analytics import customers, reach, revenue, spending
from orderflow.plans.dates import REPORTING_TIME
from orderflow.session import new_temp_path
from orderflow.sources.datasets import read_dataset


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's running total at each archived payment."""
    return spending.compute_running_totals(
        read_dataset(spark, data_dir, "order_events")
    )


def customer_trailing_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's trailing 60-second spend at each archived payment."""
    return spending.compute_trailing_sums(read_dataset(spark, data_dir, "order_events"))


def five_minute_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's payments and paid orders in the five minutes up to each archived payment."""
    return spending.compute_trailing_order_counts(
        read_dataset(spark, data_dir, "order_events")
    )


def current_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest total from the uncompacted history of reported totals."""
    return spending.get_latest_totals(read_dataset(spark, data_dir, "customer_totals"))


def repair_total_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect resets in the reported totals and rebuild a continuous running total per customer."""
    return spending.repair_resets(read_dataset(spark, data_dir, "customer_totals"))


def total_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order to its customer's latest reported total as of the order's creation."""
    raw_df = read_dataset(spark, data_dir, "orders_raw")
    totals_df = read_dataset(spark, data_dir, "customer_totals")
    return spending.get_totals_at_creation(raw_df, totals_df)


def spend_burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a customer's spend stayed above 5,000 per minute."""
    return spending.find_burst_episodes(read_dataset(spark, data_dir, "order_windows"))


def top_customers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend for each day."""
    return revenue.get_top_customers(read_dataset(spark, data_dir, "orders_raw"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and paying customers per currency by day, by month and overall."""
    return revenue.compute_revenue_rollup(read_dataset(spark, data_dir, "orders_raw"))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per currency with its 7-day average, month-to-date total and week-over-week change."""
    return revenue.compute_daily_revenue(read_dataset(spark, data_dir, "orders_raw"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend per currency to measure revenue concentration."""
    return revenue.compute_revenue_concentration(
        read_dataset(spark, data_dir, "orders_raw")
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment amounts per month and currency in bounded memory."""
    return revenue.compute_payment_quantiles(
        read_dataset(spark, data_dir, "orders_raw")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first payment."""
    return customers.compute_cohort_retention(
        read_dataset(spark, data_dir, "order_events")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        read_dataset(spark, data_dir, "orders_raw"), REPORTING_TIME.date()
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers linked by shared order IDs."""
    return customers.find_linked_customers(
        read_dataset(spark, data_dir, "order_events")
    )


def clipped_amount_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's baseline payment amount, sigma-clipping until no outliers remain."""
    return customers.compute_clipped_payment_stats(
        read_dataset(spark, data_dir, "orders_raw")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day, and estimate daily and 30-day active customers from the sketches alone."""
    sketch_table = reach.DAILY_SKETCHES.under(spark, new_temp_path(spark, "sketches"))
    sketch_table.append(
        reach.build_daily_sketches(read_dataset(spark, data_dir, "orders_raw"))
    )
    return reach.estimate_active_customers(sketch_table.read())


def approx_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per month, and estimate payer overlap for each pair of months from the sketches alone."""
    sketch_table = reach.MONTHLY_SKETCHES.under(spark, new_temp_path(spark, "sketches"))
    sketch_table.append(
        reach.build_monthly_sketches(read_dataset(spark, data_dir, "order_events"))
    )
    return reach.estimate_customer_overlap(sketch_table.read())
