"""Tests for SimHash grouping against a bit-by-bit reference fingerprint and an all-pairs comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from orderflow.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from orderflow.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    make_documents_df,
    replace_random_words,
    sort_nulls_first,
    generate_text,
)
from tests.support import frame, collect_sorted, get_physical_plan

TEMPLATE = generate_text(1, 600)
ROWS = [
    *((seed, replace_random_words(TEMPLATE, seed, seed % 8)) for seed in range(80)),
    *((100 + seed, generate_text(seed)) for seed in range(20)),
    *enumerate(
        [
            "One",
            "one\x0b",
            "one two",
            "ONE\ttwo",
            "É one two",
            "é one two",
            "one\xa0two",
            "a a a a b",
        ],
        200,
    ),
    *(row for row in EDGE_CASE_ROWS if row[0] != 9004),
    (None, TEMPLATE),
    (300, generate_text(3, 20_000)),
]


def reference_simhash(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(radius: int, fingerprints: set[int]) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    groups = group_by_hamming_distance(
        3, {fingerprint for _, fingerprint in doc_fingerprints}
    )
    sizes = Counter(groups[fingerprint] for _, fingerprint in doc_fingerprints)
    min_doc_ids = {
        groups[fingerprint]: doc_id
        for doc_id, fingerprint in sort_nulls_first(doc_fingerprints)[::-1]
        if doc_id is not None
    }
    return [
        (
            doc_id,
            fingerprint,
            min_doc_ids.get(groups[fingerprint]),
            sizes[groups[fingerprint]],
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_within_radius(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        differing_bits = sum(2**bit for bit in bits)
        assert not all(mask & differing_bits for mask in masks)


def test_groups_match_brute_force(spark, expected):
    groups = collect_sorted(find_near_duplicate_groups(make_documents_df(spark, ROWS)))
    assert sort_nulls_first(
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in groups
    ) == sort_nulls_first(expected)
    assert (
        len({fingerprint for _, fingerprint, component, _ in groups if component == 0})
        > 10
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, expected):
    docs = make_documents_df(spark, [*ROWS, EDGE_CASE_ROWS[3]])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*row#", get_physical_plan(deduplicated_df)
                )
            )
            == 1
        )
    # Two different texts share id 9006, and each is the representative of its group.
    assert collect_sorted(deduplicated_df, "doc_id") == sort_nulls_first(
        [(9004,), (9006,), *{(component,) for _, _, component, _ in expected}]
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(8)
    variable_bits = rng.sample(range(63), 22)
    fingerprints = {
        -1 ^ sum(2**bit for bit in rng.sample(variable_bits, rng.randint(3, 9)))
        for _ in range(600)
    }
    edges = collect_sorted(
        link_fingerprints(
            frame(spark, "fingerprint long", zip(fingerprints)), radius=3, bucket_size=8
        )
    )
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        3, fingerprints
    )
    assert (
        50
        < len(set(find_connected_components(fingerprints, edges).values()))
        < len(fingerprints) - 50
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
