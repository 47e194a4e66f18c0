"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH).

For a radius r, each bit position is assigned a non-zero vector of r + 1 bits, and each such vector v defines a
mask of the positions whose vector has an odd dot product with v. Any r vectors are all orthogonal to some v,
so two fingerprints within Hamming distance r are equal under at least one mask: there are no false
negatives (Pagh, "Locality-sensitive hashing without false negatives", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import map_lookup
from orderflow.llm.arrays import (
    count_set_bits,
    flatten_lists,
    chunk_by_size,
    iter_utf8_bytes,
)
from orderflow.llm.frames import document_key, deduplicate_documents, store
from orderflow.llm.union_find import find_components, union_edges
from orderflow.operators.skew import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BUCKET_SIZE = 256

_COMPARISONS_PER_BATCH = 2**20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is 1 if it is set in the XXH64 of over half the shingles.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all words if there are fewer; repeated shingles count. Null text or text without words gives 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(data, shingle_words)
                for data in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` (in rows) for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. The component id is the smallest
    ``doc_id`` in the connected component, or null if all are null. Texts without words get no special treatment.
    Duplicate rows are preserved, and empty input gives empty output.
    """
    members, groups = _assign_components(docs, shingle_words, max_distance)
    return salted_join(members, groups, ["component"]).selectExpr(
        "doc.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "size AS component_size",
    )


def assign_near_duplicate_clusters(
    docs: DataFrame,
    *columns: Column | str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``columns`` and a numeric ``cluster`` id, grouped as in :func:`find_near_duplicate_groups`.

    The texts are read once. Unlike ``component_id``, ``cluster`` distinguishes groups whose ids are null or equal.
    """
    members, _ = _assign_components(
        docs, shingle_words, max_distance, F.struct(*columns).alias("row")
    )
    return members.selectExpr("row.*", "component AS cluster")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row with the smallest ``doc_id`` per group (see :func:`find_near_duplicate_groups`).

    A row with a null id is kept only if its group has no non-null id. Texts without words are deduplicated to one.
    """
    _, groups = _assign_components(docs, shingle_words, max_distance)
    return (
        deduplicate_documents(docs)
        .join(groups.selectExpr("first AS doc"), "doc", "left_semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their component and ``extra_cols``, and each component's first document and size."""
    hashed = docs.select(
        document_key().alias("doc"),
        simhash("text", shingle_words).alias("fingerprint"),
        *extra_cols,
    )
    hashed = store(hashed, "simhash")
    labels = find_components(link_fingerprints(hashed, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = salted_join(hashed, labels, ["fingerprint"], "left")
    members = store(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "simhash",
    )
    return members, members.groupBy("component").agg(
        F.min("doc").alias("first"), F.count("*").alias("size")
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks containing ``fixed_mask``; for any ``radius`` other bits, some mask excludes them."""
    # Putting the unit vectors first ensures that every mask gains a bit while more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    masks = set()
    for vector in vectors:
        mask_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        )
        masks.add(
            fixed_mask | sum(-(2**63) if bit == 63 else 2**bit for bit in mask_bits)
        )
    return sorted(masks)


def link_fingerprints(
    hashed: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all ``fingerprint`` pairs within ``radius``.

    Distinct fingerprints that are equal under a mask form a bucket. A task compares them pairwise and emits
    only a spanning forest. A bucket larger than ``bucket_size`` is not collected but split with new masks over
    the bits its mask left free. Each split halves the free bits, so after a few levels no bucket is oversized.
    """
    if not 0 <= radius <= 7 or bucket_size < 2**radius:
        raise ValueError(
            "the radius must be from 0 to 7, and a bucket must have room for 2 ** radius fingerprints"
        )
    pending = store(hashed.select("fingerprint").distinct(), "simhash").withColumn(
        "mask", F.lit(0).cast("long")
    )
    pending_masks, edge_dfs = [0], []
    while pending_masks:
        child_masks = map_lookup(
            {mask: build_covering_masks(radius, mask) for mask in pending_masks},
            "mask",
            "array<bigint>",
        )
        entries = pending.select("fingerprint", F.explode(child_masks).alias("mask"))
        entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
        sizes = store(
            entries.groupBy("mask", "bits")
            .agg(F.count("*").alias("size"))
            .filter("size > 1"),
            "buckets",
        )
        oversized = sizes.filter(F.col("size") > bucket_size)

        within_limit = entries.join(
            sizes.filter(F.col("size") <= bucket_size), ["mask", "bits"], "left_semi"
        )
        buckets = within_limit.groupBy("mask", "bits").agg(
            F.collect_list("fingerprint").alias("members")
        )
        edge_dfs.append(
            buckets.select("members").mapInArrow(
                partial(_find_spanning_edges, radius), "a long, b long"
            )
        )

        pending_masks = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
        if pending_masks:
            pending = store(
                entries.join(oversized, ["mask", "bits"], "left_semi"), "simhash"
            )
    return reduce(DataFrame.union, edge_dfs).distinct()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    majority = count_set_bits(hashes.view(np.uint8).reshape(-1, 8).T) * 2 > len(hashes)
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in chunk_by_size(sizes * sizes, _COMPARISONS_PER_BATCH):
            nodes, roots = union_edges(
                *_find_close_pairs(
                    flatten_lists(batch["members"][chunk]), sizes[chunk], radius
                )
            )
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _find_close_pairs(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x N array of same-bucket fingerprint pairs within ``radius``, vectorized over consecutive buckets."""
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(members))
    close_pairs = []
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        pairs = np.array([members[indices], members[indices + offset]])
        close_pairs.append(
            pairs[:, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= radius]
        )
    return np.concatenate(close_pairs, axis=1)
