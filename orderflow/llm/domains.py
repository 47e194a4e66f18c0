"""A naive Bayes classifier over hashed words that computes each document's posterior over domains.

Training and inference use only built-in Spark functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import evaluate_once
from orderflow.llm.frames import take_bounded_sample, store

UNKNOWN = "unknown"
MAX_DOMAINS = 64
MAX_EXAMPLES = 20_000

_NUM_BUCKETS = 2**16
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A trained model: the domains, their log priors, and a table of ``log_likelihoods`` by word ``bucket``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    words: DataFrame


def train_domain_classifier(
    labelled_df: DataFrame, most_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Train on a sample of at most ``most_examples`` ids from ``labelled_df`` (``doc_id``, ``text``, ``domain``).

    Rows containing a null contribute no word counts, and duplicate rows are counted each time. With no examples,
    the only domain is ``unknown``. Raises ``ValueError`` for more than :data:`MAX_DOMAINS` domains, which caps
    the likelihood table at 32 MiB.
    """
    labelled_df = labelled_df.select(
        "doc_id", "text", F.col("domain").cast("string")
    ).dropna(subset=["doc_id", "domain"])
    sample_df = store(
        take_bounded_sample(
            labelled_df.select("doc_id", "domain"), most_examples, "doc_id"
        ).distinct(),
        "examples",
    )
    doc_counts = dict(sample_df.groupBy("domain").count().collect()) or {UNKNOWN: 1}
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(f"the examples have more than {MAX_DOMAINS} domains")
    domains = tuple(sorted(doc_counts))

    words_df = labelled_df.join(F.broadcast(sample_df), ["doc_id", "domain"]).select(
        "domain", F.explode(_tokenize()).alias("word")
    )
    count_cols = [f"count{i}" for i in range(len(domains))]
    count_exprs = (
        F.count_if(F.col("domain") == domain).alias(name)
        for name, domain in zip(count_cols, domains)
    )
    counts_df = store(
        words_df.filter("word != ''")
        .groupBy(_word_bucket().alias("bucket"))
        .agg(*count_exprs),
        "domain-words",
    )
    totals = [total or 1 for total in counts_df.agg(*map(F.sum, count_cols)).first()]

    # Smooth each domain's word frequencies with the overall ones so that one unseen word cannot rule it out.
    overall_freq = sum(map(F.col, count_cols)) / sum(totals)
    domain_freqs = (F.col(name) / total for name, total in zip(count_cols, totals))
    log_likelihoods = (
        F.log((1 - _SMOOTHING) * freq + _SMOOTHING * overall_freq)
        for freq in domain_freqs
    )
    log_priors = tuple(
        math.log(doc_counts[domain] / sum(doc_counts.values())) for domain in domains
    )
    return DomainClassifier(
        domains,
        log_priors,
        counts_df.select("bucket", F.array(*log_likelihoods).alias("log_likelihoods")),
    )


def compute_domain_posteriors(
    docs_df: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Replace ``text`` with ``n_rows``, ``n_tokens`` and ``posteriors`` (ordered like the classifier's domains).

    The remaining columns must uniquely identify a text: rows are grouped by them and counted in ``n_rows``.
    Tokens are whitespace-separated words. Words are not independent, so the summed log likelihood is divided
    by the square root of the token count. A text that is null or has no words gets the priors.
    """
    key_cols = [name for name in docs_df.columns if name != "text"]
    words_df = docs_df.select(
        *key_cols, F.posexplode_outer(_tokenize()).alias("place", "word")
    )
    words_df = words_df.withColumn(
        "bucket", F.when(F.col("word") != "", _word_bucket())
    )
    sum_exprs = (
        F.sum(F.col("log_likelihoods")[i]) for i in range(len(classifier.domains))
    )
    aggregated_df = (
        words_df.join(F.broadcast(classifier.words), "bucket", "left")
        .groupBy(*key_cols)
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS n_rows"),
            F.count("bucket").alias("words"),
            F.array(*sum_exprs).alias("sums"),
        )
        .withColumn("n_tokens", F.expr("words DIV n_rows"))
    )
    scale = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    log_priors = F.lit(list(classifier.log_priors))
    scores = F.zip_with(
        "sums",
        log_priors,
        lambda log_likelihood, log_prior: log_prior
        + F.zeroifnull(log_likelihood) / scale,
    )
    return (
        aggregated_df.withColumn("scores", evaluate_once(scores))
        .withColumn(
            "odds",
            evaluate_once(
                F.transform(
                    "scores", lambda score: F.exp(score - F.array_max("scores"))
                )
            ),
        )
        .withColumn(
            "posteriors",
            F.expr(
                "transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b))"
            ),
        )
        .select(*key_cols, "n_rows", "n_tokens", "posteriors")
    )


def _tokenize() -> Column:
    return F.split("text", r"\s+")


def _word_bucket() -> Column:
    return F.xxhash64("word").bitwiseAND(_NUM_BUCKETS - 1)
