"""Resample a corpus to target mixture weights with probabilistic domain membership.

Each document is assigned a sampling rate, its expected number of copies. A domain's expected token count is
the sum of rate x tokens x posterior over all documents, and a source is treated as a domain with hard membership.
Projected gradient descent finds the bounded rates that minimize the squared error between these totals and
their targets. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import evaluate_once, typed_literal
from orderflow.llm.domains import DomainClassifier, compute_domain_posteriors
from orderflow.llm.frames import (
    document_key,
    to_keyed_rows,
    store,
    store_temporarily,
    deterministic_uniform,
)
from orderflow.operators.skew import can_broadcast, lookup_join

MAX_RATE = 4.0
MAX_ITERATIONS = 100
TOLERANCE = 0.002

_STEP_SIZE = 2 / 3
_WEIGHTS_TYPE = "array<struct<source: string, weight: double>>"


@dataclass(frozen=True)
class TokenTotals:
    """Token counts for a domain: available, target, and expected under the fitted rates."""

    supply: float
    target: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` with token totals by domain and by source.

    ``rates`` has one row per document and source: ``doc`` (the key, including ``doc_id``), ``source``, ``n_rows``,
    ``n_tokens``, ``posteriors`` (a map keyed by domain), ``rate`` and ``copies`` (the rate after reproducible
    stochastic rounding). ``sources`` has one row per ``source``, including null, with the :class:`TokenTotals` fields.
    """

    rates: DataFrame
    domains: dict[str, TokenTotals]
    sources: DataFrame


def compute_tempered_source_weights(
    docs: DataFrame, exponent: float = 0.5
) -> DataFrame:
    """Return a tempered ``weight`` for each non-null ``source``: its row count raised to ``exponent``."""
    return (
        docs.select("source")
        .dropna()
        .groupBy("source")
        .agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str, float] | None = None,
    size: float = 1.0,
    max_rate: float = MAX_RATE,
) -> Mixture:
    """Fit sampling rates from 0 to ``max_rate`` for a mixture with ``size`` times as many tokens as ``docs``.

    Weighted domains split their combined token share in proportion to their weights, as do weighted sources. All
    others, including the null source, keep their share. Weights for domains or sources with no tokens are ignored.
    Infeasible targets are approximated within the rate bounds, and the returned totals show the gap. Sources are
    never collected to the driver, so any number can be weighted through a DataFrame of ``source`` and ``weight``.

    ``docs`` must have a ``source`` column. Null or empty text has no tokens and gets the rate of a typical document
    from its source. Duplicate rows are all counted and share one rate. Empty input produces no rates.
    """
    weights_df = _build_weight_table(docs, source_weights)
    domains = classifier.domains
    if (
        min([size, max_rate, *domain_weights.values()]) < 0
        or not weights_df.filter("weight < 0").isEmpty()
    ):
        raise ValueError("weights, size and rates cannot be negative")
    keyed_df = docs.select(
        document_key().alias("doc"), F.col("source").cast("string"), "text"
    )
    scored_df = compute_domain_posteriors(
        keyed_df.select("doc.*", "source", "text"), classifier
    )
    scored_df = store(scored_df, "posteriors").withColumn("key", _source_key())

    supply_df = store(
        _aggregate_expected_tokens(
            scored_df.withColumn("rate", F.lit(1.0)), domains
        ).join(weights_df, "key", "left"),
        "sources",
    )
    supply = list(supply_df.agg(*_domain_sums(domains)).first())
    targets = _compute_targets(domains, supply, domain_weights, size)
    sources_df = _compute_source_targets(supply_df, size)
    fitted_df, expected, sources_df = _run_gradient_descent(
        scored_df, sources_df, domains, supply, targets, min(size, max_rate), max_rate
    )

    doc_key = F.struct(*keyed_df.select("doc.*").columns)
    rates_df = fitted_df.select(
        doc_key.alias("doc"),
        "source",
        "n_rows",
        "n_tokens",
        F.map_from_arrays(F.lit(list(domains)), "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + deterministic_uniform(F.lit("copies"), doc_key)).alias(
            "copies"
        ),
    )
    totals = dict(zip(domains, map(TokenTotals, supply, targets, expected)))
    return Mixture(
        rates_df,
        totals,
        sources_df.select("key.source", "supply", "target", "expected"),
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row ``copies`` times, preserving all columns. ``mixture`` must have been fitted to ``docs``."""
    source = F.col("row.source").cast("string").alias("source")
    keyed_df = to_keyed_rows(docs).select(F.struct("doc", source).alias("key"), "row")
    sampled_df = mixture.rates.filter("copies > 0").select(
        F.struct("doc", "source").alias("key"), "copies"
    )
    return (
        keyed_df.join(sampled_df, "key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _build_weight_table(
    docs: DataFrame, weights: DataFrame | Mapping[str, float] | None
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        entries = typed_literal(
            [
                {"source": name, "weight": float(weight)}
                for name, weight in (weights or {}).items()
            ],
            _WEIGHTS_TYPE,
        )
        weights = docs.sparkSession.range(1, numPartitions=1).select(F.inline(entries))
    return (
        weights.dropna(subset="source")
        .groupBy(_source_key().alias("key"))
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_targets(
    names: Sequence[str], supply: Sequence[float], weights: Mapping, size: float
) -> list[float]:
    eligible = {
        name: tokens
        for name, tokens in zip(names, supply)
        if tokens and name in weights
    }
    tokens_per_weight = sum(eligible.values()) / (
        sum(weights[name] for name in eligible) or 1
    )
    return [
        size * (weights[name] * tokens_per_weight if name in eligible else tokens)
        for name, tokens in zip(names, supply)
    ]


def _compute_source_targets(supply_df: DataFrame, size: float) -> DataFrame:
    """Compute per-source targets as in :func:`_compute_targets`, from token totals aggregated at a rate of 1."""
    supply, weight = F.col("supply"), F.col("weight")
    sources_df = supply_df.withColumnRenamed("expected", "supply")
    is_eligible = (supply > 0) & weight.isNotNull()
    total_tokens, total_weight = (
        sources_df.filter(is_eligible).agg(F.sum(supply), F.sum(weight)).first()
    )
    target = size * F.when(
        is_eligible, weight * ((total_tokens or 0) / (total_weight or 1))
    ).otherwise(supply)
    return sources_df.withColumn("target", target).drop("weight")


def _aggregate_expected_tokens(
    rates_df: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Sum each source's ``expected`` tokens, overall and ``by_domain``, in one partial aggregation of all documents."""
    weighted_df = rates_df.selectExpr(
        "key", "posteriors", "rate * n_rows * n_tokens AS tokens"
    )
    by_domain = (F.expr(f"sum(tokens * posteriors[{i}])") for i in range(len(domains)))
    return weighted_df.groupBy("key").agg(
        F.sum("tokens").alias("expected"), F.array(*by_domain).alias("by_domain")
    )


def _domain_sums(domains: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(sum(by_domain[{i}]), 0D)") for i in range(len(domains))]


def _run_gradient_descent(
    scored_df: DataFrame,
    sources_df: DataFrame,
    domains: Sequence[str],
    supply: list[float],
    targets: list[float],
    initial_rate: float,
    max_rate: float,
) -> tuple[DataFrame, list[float], DataFrame]:
    """Return the documents with their fitted ``rate``, and the resulting token totals by domain and by source.

    Each squared error is normalized by its supply and each rate is weighted by its tokens. This bounds the curvature
    at 2 for any data (1 for domains plus 1 for sources), so a fixed step size of 2/3 guarantees descent. Each step is
    stored as a small vector for the domains and one scalar per source row. Document rates are recomputed by
    replaying the steps, so an iteration writes only the per-source table.
    """

    def apply_step(rate: Column, step: Column) -> Column:
        domain_step = sum(
            F.col("posteriors")[i] * step["domains"][i] for i in range(len(domains))
        )
        return F.least(
            F.greatest(rate - domain_step - F.col("steps")[step["number"]], F.lit(0.0)),
            F.lit(max_rate),
        )

    def replay_steps(source_steps_df: DataFrame) -> DataFrame:
        step_history = typed_literal(
            steps, "array<struct<number: int, domains: array<double>>>"
        )
        joined_df = lookup_join(
            scored_df,
            source_steps_df.select("key", "steps"),
            ["key"],
            "inner",
            use_broadcast,
        )
        return joined_df.withColumn(
            "rate",
            evaluate_once(
                F.aggregate(step_history, F.lit(float(initial_rate)), apply_step)
            ),
        )

    # Decide once whether to broadcast, using the table's size at the maximum iteration count.
    use_broadcast = can_broadcast(
        sources_df.select(
            "key", F.array_repeat(F.lit(_STEP_SIZE), MAX_ITERATIONS).alias("steps")
        )
    )
    source_error = F.expr("IF(supply > 0, (expected - target) / supply, 0D)")
    source_metrics = F.zeroifnull(F.max(F.abs(source_error))), F.zeroifnull(
        F.sum(F.col("supply") * source_error**2)
    )
    sources_df = sources_df.withColumns(
        {
            "expected": initial_rate * F.col("supply"),
            "by_domain": F.transform("by_domain", lambda tokens: initial_rate * tokens),
            "steps": F.array().cast("array<double>"),
        }
    )
    steps, prev_loss = [], float("inf")
    with ExitStack() as cleanup_stack:
        while True:
            *totals, max_source_error, loss = sources_df.agg(
                *_domain_sums(domains), *source_metrics
            ).first()
            errors = [
                (total - target) / (tokens or 1)
                for total, target, tokens in zip(totals, targets, supply)
            ]
            loss += sum(tokens * error**2 for tokens, error in zip(supply, errors))
            converged = (
                max(max_source_error, *map(abs, errors)) <= TOLERANCE * initial_rate
            )
            if (
                converged
                or loss > (1 - TOLERANCE) * prev_loss
                or len(steps) == MAX_ITERATIONS
            ):
                break
            steps.append(
                {
                    "number": len(steps),
                    "domains": [error * _STEP_SIZE for error in errors],
                }
            )
            updated_df = sources_df.withColumn(
                "steps", F.array_append("steps", source_error * _STEP_SIZE)
            )
            updated_df = updated_df.drop("expected", "by_domain").join(
                _aggregate_expected_tokens(replay_steps(updated_df), domains), "key"
            )
            # Release the previous iteration's table only after the new one is written.
            with cleanup_stack.pop_all():
                sources_df, prev_loss = (
                    cleanup_stack.enter_context(
                        store_temporarily(updated_df, "sources")
                    ),
                    loss,
                )
        sources_df = store(sources_df, "sources")
    return replay_steps(sources_df), totals, sources_df
