"""MinHash LSH banding over character shingles, used to find near-duplicate candidate lines.

Signatures use one-permutation hashing: each shingle is hashed once, the hash range is split into one bin
per signature row, and empty bins are filled from other bins (Shrivastava, "Optimal densification
for fast and accurate minwise hashing", 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderflow.llm.arrays import (
    to_list_array,
    flatten_lists,
    hash_uint64,
    chunk_by_size,
)
from orderflow.llm.jaccard import to_code_points
from orderflow.operators.skew import get_shuffle_partitions

_EMPTY_BIN = np.uint32(2**32 - 1)
_CHARS_PER_BATCH = 2**18
_ENTRIES_PER_SHARD = 2**20

# The 32-bit fraction of the golden ratio, the usual multiplier for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Banding:
    """MinHash signature layout. With the defaults, lines of similarity 0.8 share a bucket with 99.9% probability."""

    shingle_chars: int = 5
    bands: int = 24
    rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def find_shared_buckets(lines_df: DataFrame, banding: Banding) -> DataFrame:
    """Return ``bucket`` and ``id`` for each band in which a row of ``lines_df`` (``id``, ``line``) collides with another.

    Nearly all buckets hold one line, so entries are shuffled as one pair of arrays per batch and shard rather
    than as rows. A bucket with collisions within a batch sends a single entry to its own shard, and its
    members to a shard chosen per batch. This avoids skew by spreading a huge bucket's members across shards.
    """
    shards = max(
        math.ceil(lines_df.count() * banding.bands / _ENTRIES_PER_SHARD),
        4 * get_shuffle_partitions(lines_df),
    )
    entries_df = lines_df.select("id", "line").mapInArrow(
        partial(_shard_bucket_entries, banding, shards),
        "shard long, buckets array<long>, ids array<long>",
    )
    return (
        entries_df.groupBy("shard")
        .applyInArrow(_find_colliding_entries, "bucket long, id long")
        .distinct()
    )


def _shard_bucket_entries(
    banding: Banding, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_bins = banding.bands * banding.rows
    probe_order = (
        hash_uint64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64))
        .reshape(num_bins, num_bins)
        .argsort(axis=0)
    )
    weights = hash_uint64(np.arange(1, num_bins + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        lines, sizes = (
            batch["line"].to_numpy(zero_copy_only=False),
            pc.binary_length(batch["line"]).to_numpy(),
        )
        signatures = [
            _densify(
                _compute_bin_minima(lines[chunk], banding.shingle_chars, num_bins),
                probe_order,
            )
            for chunk in chunk_by_size(sizes + num_bins, _CHARS_PER_BATCH)
        ]
        buckets = (
            (np.concatenate(signatures) * weights)
            .reshape(-1, banding.rows)
            .sum(axis=1)
            .view(np.int64)
        )
        order = buckets.argsort()
        buckets = buckets[order]
        ids = batch["id"].to_numpy()[order // banding.bands]

        is_first = np.append(True, buckets[1:] != buckets[:-1])
        is_shared = _is_duplicated(buckets)
        shard_ids, counts = np.unique(
            ((buckets[is_first] >> 32) + 2**31) * shards >> 32, return_counts=True
        )
        lengths = [*counts, is_shared.sum()]
        yield pa.record_batch(
            {
                "shard": np.append(shard_ids, buckets[0] % shards),
                "buckets": to_list_array(
                    np.append(buckets[is_first], buckets[is_shared]), lengths
                ),
                "ids": to_list_array(np.append(ids[is_first], ids[is_shared]), lengths),
            }
        )


def _find_colliding_entries(shard: pa.Table) -> pa.Table:
    buckets = flatten_lists(shard["buckets"])
    ids = flatten_lists(shard["ids"])
    order = buckets.argsort(kind="stable")
    collision_indices = order[_is_duplicated(buckets[order])]
    return pa.table(
        {"bucket": buckets[collision_indices], "id": ids[collision_indices]}
    )


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = sorted_values[1:] == sorted_values[:-1]
    is_duplicate = np.zeros(len(sorted_values), bool)
    is_duplicate[1:] = equals_previous
    is_duplicate[:-1] |= equals_previous
    return is_duplicate


def _compute_bin_minima(lines: Sequence[str], width: int, num_bins: int) -> np.ndarray:
    """Compute the minimum shingle hash in each bin for each line."""
    code_points, lengths, invalid_offsets = to_code_points(lines, width)
    hashes = np.ones(len(code_points) - width, np.uint32)
    for offset in range(width):
        hashes += code_points[offset : offset - width]
        hashes *= _GOLDEN_RATIO_32
        hashes ^= hashes >> np.uint32(15)
    hashes *= _GOLDEN_RATIO_32
    hashes[invalid_offsets] = _EMPTY_BIN

    minima = np.full(len(lines) * num_bins, _EMPTY_BIN)
    flat_indices = np.repeat(np.arange(0, len(minima), num_bins), lengths)
    flat_indices += (hashes >> np.uint32(1)) // np.uint32(2**31 // num_bins + 1)
    np.minimum.at(minima, flat_indices, hashes)
    return minima.reshape(-1, num_bins)


def _densify(minima: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin listed in its column of ``probe_order``."""
    original = minima.ravel()
    filled = minima.flatten()
    empty_indices = np.flatnonzero(original == _EMPTY_BIN)
    bin_indices = empty_indices % minima.shape[1]
    for offsets in probe_order - np.arange(len(probe_order)):
        if not len(empty_indices):
            break
        filled[empty_indices] = probed_values = original[
            empty_indices + offsets[bin_indices]
        ]
        still_empty = np.flatnonzero(probed_values == _EMPTY_BIN)
        empty_indices = empty_indices[still_empty]
        bin_indices = bin_indices[still_empty]
    return filled.reshape(minima.shape)
