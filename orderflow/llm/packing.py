"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A sequence should not contain duplicate text or be dominated by one source. Each bin therefore tracks its
sources and its duplicate clusters in two bitmaps, and a piece goes into the tightest-fitting bin in which
neither its source bit nor its cluster bit is set.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderflow.llm.frames import store

CAPACITY = 2048
PIECES_PER_SHARD = 4096

_PIECE_KEY = ("doc_id", "source", "cluster", "doc_tokens", "copy_no", "token_start")


def pack(
    docs: DataFrame, capacity: int = CAPACITY, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of size ``capacity``.

    Only documents longer than a bin are split, into full-size pieces and a remainder. Pieces are hash-partitioned
    into shards of about ``shard_pieces``, which spreads large sources and clusters across shards, and each shard is
    packed with best-fit decreasing. No bin holds two pieces from the same source or cluster, so a source with a
    third of the pieces limits bins to three pieces on average.

    Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``doc_tokens``, ``copy_no``, the piece's
    ``token_start`` and ``n_tokens`` within the document, and its ``bin_id`` and ``bin_offset``. Null sources and
    clusters never conflict. A document with a null or non-positive token count yields one zero-token piece with a
    null bin. Duplicate rows are all packed and distinguished by ``copy_no``. Ties go to the smaller ``doc_id`` and
    the earlier bin. Empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    doc_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias(
        "doc_tokens"
    )
    doc_counts_df = store(
        docs.groupBy("doc_id", "source", "cluster", doc_tokens).agg(
            F.count("*").alias("copies")
        ),
        "packing",
    )
    piece_count = (
        doc_counts_df.selectExpr(
            f"sum(copies * ceil(doc_tokens / {capacity}))"
        ).first()[0]
        or 1
    )
    pieces_df = (
        doc_counts_df.withColumn("copy_no", F.expr("explode(sequence(0, copies - 1))"))
        .withColumn(
            "token_start",
            F.expr(f"explode(sequence(0, greatest(doc_tokens - 1, 0), {capacity}))"),
        )
        .selectExpr(
            *_PIECE_KEY, f"least(doc_tokens - token_start, {capacity}) AS n_tokens"
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_KEY)]
        )
        pieces = zip(
            shard["n_tokens"].to_pylist(),
            _assign_bit_flags(shard["source"]),
            _assign_bit_flags(shard["cluster"]),
        )
        bins, offsets = np.array(list(pack_best_fit(pieces, capacity))).T
        bin_ids = (shard["shard"].to_numpy() << 32) + bins
        return (
            shard.drop_columns("shard")
            .append_column("bin_id", [bin_ids])
            .append_column("bin_offset", [offsets])
        )

    output_schema = StructType(
        [
            *pieces_df.schema,
            StructField("bin_id", LongType()),
            StructField("bin_offset", LongType()),
        ]
    )
    return (
        pieces_df.filter("doc_tokens > 0")
        .withColumn(
            "shard",
            F.pmod(
                F.xxhash64(*_PIECE_KEY), F.lit(math.ceil(piece_count / shard_pieces))
            ),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema.toNullable())
        .unionByName(pieces_df.filter("doc_tokens = 0"), allowMissingColumns=True)
    )


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each (size, source bit, cluster bit) piece, in input order."""
    open_bins, bin_count = [], 0
    for size, source_bit, cluster_bit in pieces:
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = bin_count
            source_mask = 0
            cluster_mask = 0
            bin_count += 1
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, capacity - remaining


def _assign_bit_flags(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value in a shard to a unique bit, so the bitmaps are collision-free. Nulls map to 0."""
    codes = values.combine_chunks().dictionary_encode().indices
    return [0 if code is None else 1 << code for code in codes.to_pylist()]
