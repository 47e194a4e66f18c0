"""Tests that piecewise hash similarity reflects edits and only compares signatures at common block sizes."""

import re

import pytest

from orderflow.llm.piecewise_hash import compute_fingerprint, fingerprint_similarity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    make_documents_df,
    generate_text,
)
from tests.support import frame, collect_sorted


def compute_similarities(spark, pairs: list[tuple[str, str]]) -> list[float]:
    pairs_df = frame(
        spark,
        "n int, one string, other string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    return [
        score
        for _, score in collect_sorted(
            pairs_df.select(
                "n",
                fingerprint_similarity(
                    compute_fingerprint("one"), compute_fingerprint("other")
                ),
            )
        )
    ]


def test_similarity_decreases_with_fraction_of_text_changed(spark):
    texts = [
        (generate_text(seed, 100 + 37 * seed), generate_text(1000 + seed, 3000))
        for seed in range(30)
    ]
    scenarios = [
        [(text, text) for text, _ in texts],
        [(text, f"A new opening. {text}") for text, _ in texts],
        [
            (text, text[: len(text) // 2] + other[: len(text) // 2])
            for text, other in texts
        ],
        [(text, other[: len(text)]) for text, other in texts],
    ]
    identical, shifted, half_replaced, unrelated = (
        compute_similarities(spark, pairs) for pairs in scenarios
    )
    assert set(identical) == {1}
    assert min(shifted) > 0.85
    assert sum(half_replaced) / len(half_replaced) == pytest.approx(0.5, abs=0.1)
    assert max(unrelated) < 0.2 < min(half_replaced)


def test_edge_case_fingerprints_are_well_formed_and_independent_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, (1, "x"), (2, "ab" * 100_000)]
    docs = make_documents_df(spark, rows)
    single_partition, multi_partition = (
        collect_sorted(df.select("doc_id", compute_fingerprint("text")))
        for df in (docs.coalesce(1), docs)
    )
    assert single_partition == multi_partition
    assert all(
        re.fullmatch(r"\d+(:[A-Za-z0-9+/]{0,64}){2}", fingerprint)
        for _, fingerprint in single_partition
    )
    assert [
        doc_id for doc_id, fingerprint in single_partition if fingerprint == "3::"
    ] == [9001, 9002]
    assert len(single_partition) == len(set(single_partition)) + 1 == len(rows)
    assert make_documents_df(spark, []).select(compute_fingerprint("text")).isEmpty()


def test_edit_at_end_of_very_long_text_lowers_similarity(spark):
    (similarity,) = compute_similarities(
        spark, [(VERY_LONG_TEXT, f"{VERY_LONG_TEXT[:-1]}?")]
    )
    assert 0.9 < similarity < 1


@pytest.mark.parametrize("words", [1, 3, 12])
def test_replacing_half_after_repetitive_prefix_roughly_halves_similarity(spark, words):
    # Synthetic data: a word or line repeated for 2,000 characters, followed by the same amount of prose.
    prefixes = [(f"{generate_text(seed, words)}\n" * 1000)[:2000] for seed in range(40)]
    pairs = [
        [prefix + generate_text(seed + n, 400)[:2000] for seed in (100, 200)]
        for n, prefix in enumerate(prefixes)
    ]
    similarities = compute_similarities(spark, pairs)
    assert sum(similarities) / len(similarities) == pytest.approx(0.5, abs=0.15)
    assert 0.2 < min(similarities) <= max(similarities) < 0.8


def test_short_repetitive_prefix_does_not_make_unrelated_texts_similar(spark):
    # Synthetic data: two different texts, both prefixed with the same word repeated 100 times.
    prefixes = [f"{generate_text(seed, 1)} " * 100 for seed in range(200)]
    pairs = [
        (prefix + generate_text(1000 + n, 1000), prefix + generate_text(2000 + n, 1000))
        for n, prefix in enumerate(prefixes)
    ]
    assert max(compute_similarities(spark, pairs)) < 0.5


def test_signatures_are_compared_at_common_block_sizes(spark):
    cases = [
        ("6:abcd:ef", "6:abXd:ef", 5 / 6),
        ("12:efgh:ij", "6:abcd:ef", 0.5),
        ("6:abcd:ef", "12:ef:ij", 1),
        ("6:abcd:ef", "24:abcd:ef", 0),
        ("3::", "3::", 1),
        ("3::", "3:a:b", 0),
        (None, "3::", None),
    ]
    cases_df = frame(spark, "one string, other string, expected double", cases)
    for expected, actual in collect_sorted(
        cases_df.select("expected", fingerprint_similarity("one", "other"))
    ):
        assert actual == pytest.approx(expected)
