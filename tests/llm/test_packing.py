"""Tests that packing places each token exactly once, separates conflicting chunks, and picks the best-fit bin."""

import base64
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm.jobs import pack_documents, build_packed_sequences
from orderflow.llm.packing import pack_best_fit, pack
from orderflow.llm.tokens import DEFAULT_VOCABULARY, SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_first,
    generate_text,
)
from tests.support import frame, collect_sorted

ITEM_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint, shard string, bin_id string"
BITS = st.sampled_from([0, 1, 2, 4, 8, 16])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 20), BITS, BITS)))
def test_assigns_each_chunk_to_best_fit_bin_without_conflicts(chunks):
    bins = []
    for (size, source, cluster), placement in zip(chunks, pack_best_fit(chunks, 20)):
        candidate_bins = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_index)
            for bin_index, bin_chunks in enumerate([*bins, []])
            if not any(source & chunk[1] or cluster & chunk[2] for chunk in bin_chunks)
        ]
        neg_load, bin_index = min(
            (neg_load, bin_index)
            for neg_load, bin_index in candidate_bins
            if size - neg_load <= 20
        )
        assert placement == (bin_index, -neg_load)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))


def test_spreads_hot_source_and_cluster_and_packs_each_token_once(spark):
    rng = random.Random(4)
    items = [
        (n, rng.randint(1, 250), f"s{n % 30 if n % 3 else 'hot'}", n if n % 4 else 0)
        for n in range(3000)
    ]
    items += [
        *[(5000, 10, None, 77777)] * 3,
        (None, 10, None, None),
        (5001, 100_000, "s1", None),
        (5002, 100),
    ]
    items_df = frame(spark, ITEM_SCHEMA, [*items, (6000, None), (6001, 0), (6002, -5)])
    packed_df = pack(items_df, capacity=100, shard_pieces=1000)

    bins, token_counts = defaultdict(list), Counter()
    for chunk in (
        packed_df.filter("bin_id IS NOT NULL").orderBy("token_start").collect()
    ):
        bins[chunk.bin_id].append(chunk)
        assert chunk.token_start == token_counts[chunk.doc_id, chunk.copy_no]
        assert chunk.n_tokens == min(100, chunk.doc_tokens - chunk.token_start)
        token_counts[chunk.doc_id, chunk.copy_no] += chunk.n_tokens
    assert sort_nulls_first(
        (doc_id, count) for (doc_id, _), count in token_counts.items()
    ) == sort_nulls_first(item[:2] for item in items)
    for chunks in bins.values():
        end_offsets = [
            0,
            *sorted(chunk.bin_offset + chunk.n_tokens for chunk in chunks),
        ]
        assert sorted(chunk.bin_offset for chunk in chunks) == end_offsets[:-1]
        assert end_offsets[-1] <= 100
        conflict_keys = [
            key
            for chunk in chunks
            for key in (chunk.source, chunk.cluster)
            if key is not None
        ]
        assert len(conflict_keys) == len(set(conflict_keys))
    assert token_counts.total() / (100 * len(bins)) > 0.97
    assert collect_sorted(packed_df.filter("bin_id IS NULL"), "doc_id", "n_tokens") == [
        (6000, 0),
        (6001, 0),
        (6002, 0),
    ]
    assert collect_sorted(
        pack(items_df.repartition(3), capacity=100, shard_pieces=1000)
    ) == collect_sorted(packed_df)


def test_packs_documents_by_full_text_token_count(spark):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    bpe = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    packed_df = pack_documents(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, " " * 2_000_000 + "a" * 2_000_000)]
        )
    )
    token_counts = collect_sorted(
        packed_df.filter("token_start = 0"), "doc_id", "doc_tokens"
    )
    expected = [
        (doc_id, len(bpe.encode_ordinary(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert token_counts == sort_nulls_first([*expected, (1, 2_500_000)])


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    # Synthetic data: four near-duplicates. One has a null id and one shares its id with an unrelated document.
    text = generate_text(1, 150)
    near_duplicates = [
        (1, text),
        (2, f"{text} la"),
        (3, text.replace(" ", "\n", 5)),
        (None, f"{text} "),
    ]
    rows = [
        (doc_id, doc_text, None, f"copy-{n}")
        for n, (doc_id, doc_text) in enumerate(near_duplicates)
    ]
    make_documents_df(
        spark, [*rows, (1, generate_text(2), None, "other")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = build_packed_sequences(spark, str(tmp_path))
    count_exprs = "count(*)", "count(DISTINCT bin_id)", "count(DISTINCT cluster)"
    assert collect_sorted(packed_df.filter("source != 'other'"), *count_exprs) == [
        (4, 4, 1)
    ]
    assert collect_sorted(packed_df, *count_exprs) == [(5, 4, 2)]


def test_empty_input_returns_no_rows(spark):
    assert pack(frame(spark, ITEM_SCHEMA, [])).isEmpty()
