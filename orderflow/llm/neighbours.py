"""Approximate nearest neighbour search using cross-polytope LSH with exact cosine reranking.

Each row is hashed to one bucket per table, and each query probes its closest buckets. The bucket count scales
with the data to keep bucket sizes stable. The number of probes needed for the target recall is data-dependent,
so it is tuned against brute-force results on a bounded sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.arrays import to_list_array, flatten_lists
from orderflow.llm.cross_polytope import CrossPolytopeTables
from orderflow.llm.frames import take_bounded_sample, store

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_BATCH = 2**16

# Well above the rounding difference between a matrix product and a single dot product.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the LSH index and probe tuning.

    ``tuning_queries`` caps the sample on which the probe count is increased until ``recall`` is reached. Buckets
    with more than ``block_rows`` rows or queries are searched in blocks of that size.
    """

    tables: int = 12
    bucket_rows: int = 128
    recall: float = 0.97
    tuning_queries: int = 256
    block_rows: int = 1024
    seed: int = 1


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision cosine similarity of the original
    vectors. Ties go to the smaller id, and a row with the query's own id is excluded. Queries with fewer than ``k``
    matches fall back to brute force, so they return fewer only if the corpus has no more candidates.

    Null ids are dropped, as are vectors that are null, zero, or contain a null or non-finite value. Duplicate ids
    keep the lexicographically smallest vector. Shorter vectors are zero-padded. An empty input produces no rows.
    """
    queries, corpus = store(_filter_valid_embeddings(queries), "queries"), store(
        _limit_duplicate_vectors(_filter_valid_embeddings(corpus), k), "vectors"
    )
    (query_count, query_dim), (corpus_count, corpus_dim) = (
        df.selectExpr("count(*)", "max(size(embedding))").first()
        for df in (queries, corpus)
    )
    if not query_count or not corpus_count:
        return _rank_top_k(queries.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)

    num_buckets = corpus_count / settings.bucket_rows
    tables = CrossPolytopeTables.draw(
        max(corpus_dim, query_dim), settings.tables, num_buckets, settings.seed
    )
    index_df = store(corpus.withColumn("buckets", _assign_buckets(tables, 1)), "index")
    num_probes = _tune_probes(
        take_bounded_sample(queries, settings.tuning_queries, "vec_id"),
        index_df,
        tables,
        k,
        settings,
    )
    probes_df = store(
        queries.withColumn("buckets", _assign_buckets(tables, num_probes)), "queries"
    )
    matches_df = store(
        _rank_top_k(
            _search(probes_df, index_df, tables.width, k, settings.block_rows), k
        ),
        "neighbours",
    )

    incomplete_df = queries.join(
        matches_df.filter(F.col("rank") == k).selectExpr("query_id AS vec_id"),
        "vec_id",
        "left_anti",
    )
    if incomplete_df.isEmpty():
        return matches_df
    single_bucket_dfs = (
        df.withColumn("buckets", F.array(F.lit(0))) for df in (incomplete_df, corpus)
    )
    exact_df = _search(*single_bucket_dfs, tables.width, k, settings.block_rows)
    return _rank_top_k(matches_df.drop("rank").unionByName(exact_df).distinct(), k)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return (
        df.filter(
            F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k + 1`` copies of each vector: duplicates tie, so only ``k`` can rank, and one may be the query."""
    window = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    return (
        df.withColumn("copy", F.row_number().over(window))
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select(
        "query_id", rank.alias("rank"), *matches_df.columns[1:]
    ).filter(F.col("rank") <= k)


def _assign_buckets(tables: CrossPolytopeTables, num_probes: int) -> Column:
    @F.arrow_udf("array<long>")
    def find_nearest_buckets(vectors: pa.Array) -> pa.Array:
        batch_size = max(_VALUES_PER_BATCH // max(tables.width, num_probes), 1)
        batches = (
            _to_unit_vectors(vectors[start : start + batch_size], tables.width)
            for start in range(0, len(vectors), batch_size)
        )
        buckets = np.concatenate(
            [tables.probes(unit_vectors, num_probes) for unit_vectors in batches]
        )
        return to_list_array(buckets.ravel(), [buckets[0].size] * len(buckets))

    return find_nearest_buckets("embedding")


def _tune_probes(
    sample_df: DataFrame,
    index_df: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on the sampled queries."""
    queries = sample_df.toArrow().sort_by("vec_id")
    dim = tables.width
    block_rows = settings.block_rows

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[start : start + block_rows]
            for batch in batches
            for start in range(0, len(batch), block_rows)
        ):
            top_k = _find_nearest_in_block(queries, block, dim, k)
            yield top_k.append_column(
                "buckets",
                block["buckets"].take(pc.index_in(top_k["vec_id"], block["vec_id"])),
            )

    ground_truth = _rank_top_k(
        index_df.mapInArrow(
            search_brute_force, f"{_MATCH_SCHEMA}, buckets array<long>"
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return 1
    unit_vectors = _to_unit_vectors(queries["embedding"], dim)
    query_idx = (
        queries["vec_id"].to_numpy().searchsorted(ground_truth["query_id"].to_numpy())
    )
    true_buckets = flatten_lists(ground_truth["buckets"]).reshape(
        len(ground_truth), -1, 1
    )
    num_probes = 1
    while True:
        hits = (tables.probes(unit_vectors, num_probes)[query_idx] == true_buckets).any(
            axis=1
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= min(settings.recall, 1):
            num_probes = int(recalls.searchsorted(min(settings.recall, 1))) + 1
            message = "%d of %d buckets per table give a recall of %.3f on %d queries"
            logging.getLogger(__name__).info(
                message,
                num_probes,
                tables.bucket_count,
                recalls[num_probes - 1],
                len(queries),
            )
            return num_probes
        num_probes *= 2


def _search(
    queries: DataFrame, corpus: DataFrame, dim: int, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches from every corpus block in one of its ``buckets``."""
    queries, corpus = (
        df.selectExpr("vec_id", "embedding", "explode(buckets) AS bucket")
        for df in (queries, corpus)
    )
    skewed_buckets_df = store(
        queries.selectExpr("bucket", "true AS asks")
        .union(corpus.selectExpr("bucket", "false"))
        .groupBy("bucket")
        .agg(
            F.expr(f"ceil(count_if(asks) / {block_rows}) AS query_blocks"),
            F.expr(f"ceil(count_if(NOT asks) / {block_rows}) AS row_blocks"),
        )
        .filter("query_blocks > 1 OR row_blocks > 1"),
        "buckets",
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(skewed_buckets_df, "bucket", "left").selectExpr(
            "bucket",
            f"pmod(xxhash64(vec_id), coalesce({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, greatest({other_side}_blocks, 1) - 1)) AS {other_side}_block",
            "vec_id",
            "embedding",
        )

    def rerank(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_find_nearest_in_block(query_block, corpus_block, dim, k)]
        )

    group_keys = "bucket", "query_block", "row_block"
    cogrouped = (
        assign_blocks(queries, "query", "row")
        .groupBy(*group_keys)
        .cogroup(assign_blocks(corpus, "row", "query").groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(rerank, _MATCH_SCHEMA).distinct()


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a float64 matrix, scaling each row losslessly by a power of two to avoid overflow."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        flatten_lists(vectors)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_in_block(
    queries: pa.Table, block: pa.Table | pa.RecordBatch, dim: int, k: int
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest rows. A matrix product selects candidates, but its rounding depends on row
    position, so scores are recomputed pairwise to be identical across blocks."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = block["vec_id"].to_numpy()
    if not len(queries) or not len(block):
        return pa.record_batch(
            {"query_id": query_ids[:0], "vec_id": row_ids[:0], "score": np.zeros(0)}
        )
    left = _to_scaled_matrix(queries["embedding"], dim)
    right = _to_scaled_matrix(block["embedding"], dim)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    not_self = query_ids[:, None] != row_ids
    cosines = np.where(
        not_self, left @ right.T / np.outer(left_norms, right_norms), -np.inf
    )
    kth = max(len(block) - k, 0)
    query_idx, row_idx = np.nonzero(
        not_self
        & (
            cosines
            >= np.partition(cosines, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
    )

    batches = np.array_split(
        np.arange(len(query_idx)), len(query_idx) * dim // _VALUES_PER_BATCH + 1
    )
    scores = np.concatenate(
        [
            (left[query_idx[batch]] * right[row_idx[batch]]).sum(axis=1)
            for batch in batches
        ]
    )
    scores /= left_norms[query_idx] * right_norms[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )
