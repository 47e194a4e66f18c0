"""Payment anomaly scoring for fraud review.

Normal behaviour is learned as histograms of three signals: the amount, the time since the customer's
previous payment, and the customer's total paid in the last minute. A payment is compared with its
peer group (payments in the same currency or by similarly active customers), so a wholesaler is not
penalized for paying frequently. Its score is the sum of its signals' surprisals, as in Goldstein and Dengel,
"Histogram-based Outlier Score", 2012. The method is unsupervised, and every score is explainable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.analytics.revenue import extract_raw_payments
from orderflow.functions.expressions import map_lookup
from orderflow.functions.times import epoch_micros
from orderflow.model import TRAILING_WIDTH
from orderflow.operators.merges import aggregate_per_key
from orderflow.operators.ordered import previous_non_null, total
from orderflow.operators.skew import can_broadcast, lookup_join
from orderflow.operators.windows import with_trailing_sum
from orderflow.session import materialize
from orderflow.sources.table import TableSpec

_BIN_KEY = ["signal", "peers", "bin"]

HISTOGRAMS = TableSpec(
    "payment_histograms",
    "signal string, peers string, bin int, payments bigint",
    merge=lambda df: aggregate_per_key(df, _BIN_KEY, payments="sum"),
)

_ACTIVITY_LEVEL = "string(floor(log10(customer_payments)))"

# Each signal's value column and the SQL expression that defines its peer group.
SIGNALS = {
    "amount": ("amount", "currency"),
    "pace": ("pause_seconds", _ACTIVITY_LEVEL),
    "burst": ("minute_amount", f"concat({_ACTIVITY_LEVEL}, '/', currency)"),
}

# Sentinel bin for a customer's first payment, whose pause_seconds is null. It is far outside the range of real bins.
_MISSING_VALUE_BIN = -999

# Each peer group is smoothed with this many pseudo-counts, distributed like the global histogram.
_PRIOR_PAYMENT_COUNT = 20

_PAYMENT_COLUMNS = ("event_id", "order_id", "customer_id", "event_ts", "currency")


def _histogram_bin_sql(signal: str) -> str:
    """Return the SQL for a payment's bin in a signal's histogram. Each bin is twice as wide as the one before."""
    value_col, peer_group_sql = SIGNALS[signal]
    bin_number = f"coalesce(int(signum({value_col}) * ceil(log2(1 + abs({value_col})))), {_MISSING_VALUE_BIN})"
    return (
        f"struct('{signal}' AS signal, {peer_group_sql} AS peers, {bin_number} AS bin)"
    )


def compute_signals(raw: DataFrame) -> DataFrame:
    """Return one row per payment with its signals. Rows loaded more than once are deduplicated."""
    payments = materialize(
        extract_raw_payments(raw).selectExpr(*_PAYMENT_COLUMNS, "value").distinct()
    )
    order_by = ["event_ts", "event_id", "order_id", "currency", "value"]
    measures = {
        "paid_before": previous_non_null("event_ts"),
        "customer_payments": total("1"),
    }
    return (
        with_trailing_sum(
            payments, ["customer_id"], order_by, TRAILING_WIDTH, "value", **measures
        )
        .withColumn(
            "pause_seconds",
            (epoch_micros("event_ts") - epoch_micros("paid_before")) / 1e6,
        )
        .selectExpr(
            *_PAYMENT_COLUMNS,
            "double(value) AS amount",
            "pause_seconds",
            "double(window_sum) AS minute_amount",
            "customer_payments",
        )
    )


def build_histogram_rows(payments: DataFrame) -> DataFrame:
    """Convert the output of :func:`compute_signals` into rows to append to a :data:`HISTOGRAMS` table."""
    return payments.selectExpr(
        f"inline(array({', '.join(map(_histogram_bin_sql, SIGNALS))}))", "1 AS payments"
    )


def score(payments: DataFrame, histograms: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (0 for a fully typical payment) and ``main_signal``, its largest contributor.

    A signal's surprisal is the log ratio of the peer group's largest bin count to that of the payment's bin.
    Counts are leave-one-out, and every group is smoothed with the global histogram, so a payment with few or
    no peers, such as one in a rare currency, is scored like any other.
    """
    global_counts = aggregate_per_key(
        histograms, ["signal", "bin"], payments="sum"
    ).selectExpr(
        "signal", "bin", "payments", "sum(payments) OVER (PARTITION BY signal) AS total"
    )
    # Safe to collect: bins double in width, so a signal has a few hundred at most.
    priors = {signal: {} for signal in SIGNALS}
    min_prior = _PRIOR_PAYMENT_COUNT
    for signal, bin_number, count, total_count in global_counts.collect():
        priors[signal][bin_number] = _PRIOR_PAYMENT_COUNT * count / total_count
        min_prior = min(min_prior, _PRIOR_PAYMENT_COUNT * 0.5 / total_count)
    peer_groups = materialize(
        histograms.groupBy(F.expr("struct(signal, peers) AS peers")).agg(
            F.expr(
                "map_from_entries(collect_list(struct(bin, payments - 1))) AS others"
            ),
            F.expr("max(payments) - 1 AS most"),
        )
    )
    use_broadcast = can_broadcast(peer_groups)
    scored = payments
    for signal, prior in priors.items():
        binned = scored.withColumn("place", F.expr(_histogram_bin_sql(signal)))
        binned = binned.withColumn("peers", F.struct("place.signal", "place.peers"))
        bin_count = F.expr("coalesce(others[place.bin], 0)") + map_lookup(
            prior, "place.bin", "double", min_prior
        )
        max_bin_count = F.zeroifnull("most") + max(prior.values(), default=min_prior)
        joined = lookup_join(binned, peer_groups, ["peers"], "left", use_broadcast)
        scored = joined.select(
            *scored.columns,
            F.log(max_bin_count / bin_count).alias(f"{signal}_surprise"),
        )
    signal_structs = ", ".join(
        f"struct({signal}_surprise AS surprise, '{signal}' AS signal)"
        for signal in SIGNALS
    )
    return scored.selectExpr(
        *(name for name in payments.columns if name != "customer_payments"),
        f"{' + '.join(f'{signal}_surprise' for signal in SIGNALS)} AS anomaly_score",
        f"greatest({signal_structs}).signal AS main_signal",
    )
