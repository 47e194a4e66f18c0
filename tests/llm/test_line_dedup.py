"""Tests for line deduplication against a brute-force, all-pairs reference implementation."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.jaccard import compute_paired_similarities, compute_similarity_matrix
from orderflow.llm.line_dedup import dedup_lines
from orderflow.llm.minhash import Banding, find_shared_buckets
from orderflow.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    find_connected_components,
    make_documents_df,
    replace_random_words,
    sort_nulls_first,
    generate_text,
)
from tests.support import frame, collect_sorted


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    shingles_by_line = {
        line: shingles(line)
        for _, text in rows
        for line in (text or "").split("\n")
        if line.strip()
    }
    clusters = find_connected_components(
        shingles_by_line,
        (
            pair
            for pair in combinations(shingles_by_line, 2)
            if jaccard(*map(shingles_by_line.get, pair)) >= 0.8
        ),
    )
    seen_clusters, result = set(), []
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            if line not in clusters or clusters[line] not in seen_clusters:
                retained_lines.append(line)
                seen_clusters.add(clusters.get(line))
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                sum(line in clusters for line in lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_nulls_first(result)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab😀文\0", min_size=1, max_size=30), min_size=1, max_size=6))
def test_similarities_are_exact(lines):
    expected = [
        [jaccard(shingles(left), shingles(right)) for right in lines] for left in lines
    ]
    assert compute_similarity_matrix(lines, 5).tolist() == expected
    assert (
        compute_paired_similarities(lines[:1] * len(lines), lines, 5).tolist()
        == expected[0]
    )


def test_matches_brute_force_when_buckets_are_split_into_blocks(spark):
    rng = random.Random(5)
    template = generate_text(1, 40)
    lines = [replace_random_words(template, seed, seed % 7) for seed in range(90)] + [
        generate_text(seed, 8) for seed in range(60)
    ]
    lines += ["Menu", "menu", "©", " ", ""] * 12 + [generate_text(2, 50)]
    # Build a transitive chain of near-duplicates whose first and last lines are dissimilar.
    for seed in range(15):
        lines.append(replace_random_words(lines[-1], seed, 2))
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]
    rows += [
        *EDGE_CASE_ROWS,
        (9100, f"{VERY_LONG_TEXT} and more\nabcdefgh\nabcdefghi\nstuvwxy\nstuvwxyz\n"),
    ]

    docs = make_documents_df(spark, rows)
    deduplicated = dedup_lines(docs, block_lines=8)
    assert collect_sorted(
        deduplicated, "row.doc_id", "text", "n_lines", "n_removed"
    ) == brute_force_deduplicate(rows)
    assert deduplicated.select("row.*").dtypes == docs.dtypes


@pytest.mark.parametrize("length", [12, 40, 400])
def test_banding_has_high_recall_at_similarity_threshold(spark, length):
    rng, num_pairs = random.Random(length), 1500
    full_lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length * 5 // 4 + 4))
        for _ in range(num_pairs)
    ]
    lines = [
        (line_id, line)
        for line_id, line in enumerate(
            full_lines + [line[: length + 4] for line in full_lines]
        )
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        bucket_members = find_shared_buckets(
            frame(spark, "id long, line string", lines), Banding()
        )
        assert bucket_members.select("id").distinct().count() >= 0.99 * 2 * num_pairs
    assert Banding().recall(0.8) > 0.999


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
