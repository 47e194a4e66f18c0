"""Tests that mixing meets its targets in expectation, including with uncertain membership or unreachable targets."""

import re

import pytest

from orderflow.llm.domains import train_domain_classifier
from orderflow.llm.mixing import (
    fit_mixture,
    apply_mixture,
    compute_tempered_source_weights,
)
from orderflow.operators import skew
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted, get_physical_plan

LANGUAGES = ["north"] * 4 + ["south", "south", "east"]


def make_document_row(seed: int) -> tuple:
    """Build a document row. Every fifth has one word from each of two languages, and a third share one hot source."""
    language = LANGUAGES[seed % 7]
    text = (
        generate_text(seed, 4, language)
        if seed % 5
        else f"{generate_text(seed, 1, 'north')} {generate_text(seed, 1, 'south')}"
    )
    return seed, text, language, f"source-{seed % 4}" if seed % 3 else "hot"


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, map(make_document_row, range(4200)))


@pytest.fixture(scope="module")
def classifier(docs):
    return train_domain_classifier(
        docs.withColumnRenamed("lang", "domain"), most_examples=3000
    )


def compute_token_shares(rates_df, group_col: str, weight_expr: str) -> dict:
    totals = dict(
        collect_sorted(
            rates_df.selectExpr(group_col, f"n_tokens * {weight_expr} AS tokens")
            .groupBy(group_col)
            .sum("tokens")
        )
    )
    return {name: tokens / sum(totals.values()) for name, tokens in totals.items()}


def test_matches_domain_and_source_weights_without_python_udfs(
    docs, classifier, stored_plans
):
    domain_weights = {"north": 0.4, "south": 0.35, "east": 0.25}
    source_weights = compute_tempered_source_weights(docs, exponent=0)
    mixture = fit_mixture(
        docs, classifier, domain_weights | {"absent": 9}, source_weights, size=0.8
    )
    posteriors_df = mixture.rates.selectExpr(
        "*", "explode(posteriors) AS (domain, posterior)"
    )

    assert posteriors_df.where("posterior BETWEEN 0.2 AND 0.8").count() > 1000
    assert compute_token_shares(
        posteriors_df, "domain", "rate * posterior"
    ) == pytest.approx(domain_weights, abs=0.002)
    assert compute_token_shares(
        posteriors_df, "domain", "copies * posterior"
    ) == pytest.approx(domain_weights, abs=0.02)
    uniform_shares = {source: 0.2 for source, _ in collect_sorted(source_weights)}
    assert compute_token_shares(mixture.rates, "source", "rate") == pytest.approx(
        uniform_shares, abs=0.002
    )
    assert collect_sorted(
        mixture.rates,
        "round(sum(rate * n_tokens) / sum(n_tokens), 2)",
        "min(rate) >= 0",
    ) == [(0.8, True)]

    mixed_df = apply_mixture(docs, mixture)
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted(mixed_df.groupBy("doc_id").count()) == collect_sorted(
        mixture.rates.where("copies > 0"), "doc.doc_id", "copies"
    )
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, get_physical_plan(mixed_df)])
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_upsamples_each_small_source_to_its_target(
    spark, classifier, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    source_names = [*(f"small-{n}" for n in range(1200)), *["hot"] * 900, *[None] * 10]
    # All documents have the same text, so domain shares hold at any rates and only the source weights matter.
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(0, 4), "north", name)
            for n, name in enumerate(source_names)
        ],
    )
    mixture = fit_mixture(docs, classifier, {}, compute_tempered_source_weights(docs))

    # The 2,100 documents are split across 1,200 sources of weight 1 and one source of weight 30.
    expected_rates = dict.fromkeys(source_names, 2100 / 1230) | {
        "hot": 2100 * 30 / 1230 / 900,
        None: 1,
    }
    assert mixture.rates.count() == len(source_names)
    assert dict(collect_sorted(mixture.rates, "source", "rate")) == pytest.approx(
        expected_rates, abs=0.002
    )
    assert dict(
        collect_sorted(mixture.sources, "source", "target / supply")
    ) == pytest.approx(expected_rates)
    assert dict(
        collect_sorted(mixture.sources, "source", "expected / supply")
    ) == pytest.approx(expected_rates, abs=0.002)


def test_unweighted_sources_keep_their_share(spark, classifier):
    docs = make_documents_df(
        spark, [(n, generate_text(0, 4), "north", name) for n, name in enumerate("abc")]
    )
    rates_df = fit_mixture(docs, classifier, {}, {"a": 3, "b": 1, "absent": 9}).rates
    assert collect_sorted(rates_df, "source", "round(rate, 2)") == [
        ("a", 1.5),
        ("b", 0.5),
        ("c", 1),
    ]
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(docs, classifier, {}, {"a": -1})


def test_unreachable_target_hits_max_rate_and_reports_shortfall(docs, classifier):
    mixture = fit_mixture(
        docs.where("doc_id < 700"),
        classifier,
        {"north": 0, "south": 0, "east": 1},
        max_rate=2,
    )
    east = mixture.domains["east"]
    assert collect_sorted(mixture.rates, "min(rate) >= 0", "max(rate)") == [(True, 2)]
    assert 1.8 * east.supply < east.expected <= 2 * east.supply < east.target


def test_edge_case_rows_have_token_counts_and_posteriors(spark, classifier):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    mixture = fit_mixture(docs, classifier, {}, compute_tempered_source_weights(docs))
    assert collect_sorted(
        mixture.rates,
        "doc.doc_id",
        "n_rows",
        "n_tokens",
        "round(posteriors.north, 1)",
        "rate",
    ) == [
        (None, 1, 60, 1, 1),
        *((doc_id, 1, 0, 0.6, 1) for doc_id in (9001, 9002, 9003)),
        (9004, 1, 300_000, 1, 1),
        (9006, 1, 60, 1, 1),
        (9006, 2, 60, 1, 1),
        (9008, 1, 3, 0.6, 1),
    ]
    assert collect_sorted(apply_mixture(docs, mixture)) == collect_sorted(docs)


def test_handles_empty_input_and_empty_training_set(spark):
    empty_df = make_documents_df(spark, [])
    untrained_classifier = train_domain_classifier(
        empty_df.withColumnRenamed("lang", "domain")
    )
    assert apply_mixture(
        empty_df, fit_mixture(empty_df, untrained_classifier, {"north": 1})
    ).isEmpty()
    rates_df = fit_mixture(
        make_documents_df(spark, [make_document_row(1)]),
        untrained_classifier,
        {"north": 1},
    ).rates
    assert collect_sorted(rates_df, "posteriors.unknown", "rate") == [(1, 1)]
