"""Document fingerprinting with context-triggered piecewise hashing.

A rolling hash over the last few bytes determines the piece boundaries, and each piece contributes one
character to the signature. An edit therefore changes only the characters of the affected pieces, and similar
texts have signatures with a small edit distance (Kornblum, "Identifying almost identical files using
context triggered piecewise hashing", 2006).
"""

from __future__ import annotations

import string
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.llm.arrays import iter_byte_windows, hash_uint64, iter_utf8_bytes

CONTEXT_BYTES = 7
MIN_BLOCK_SIZE = 3
MAX_PIECE_BLOCKS = 3
SIGNATURE_LENGTH = 64

_BASE64 = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def compute_fingerprint(
    text: Column | str, signature_length: int = SIGNATURE_LENGTH
) -> Column:
    """Fingerprint the full text as ``<block size>:<signature>:<signature at twice the block size>``.

    The block size is the expected piece length in UTF-8 bytes: the smallest size expected to produce at most
    ``signature_length`` pieces, doubled if it produces more. Texts of equal length therefore always share a block
    size. Each piece contributes one character and spans at most :data:`MAX_PIECE_BLOCKS` blocks, so every part of
    the text is represented. Identical texts have identical fingerprints. Null or empty text returns ``3::``.
    """

    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint_bytes(data, signature_length)
                for data in iter_utf8_bytes(texts)
            ],
            pa.string(),
        )

    return piecewise_hash(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, as one minus the normalized edit distance.

    Signatures are compared at the block sizes the fingerprints share. If they share none, the texts differ too much
    in length and the similarity is 0. Identical fingerprints return 1, and null input returns null.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        F.when(
            left_size == right_size,
            _signature_similarity((left_fine, right_fine), (left_coarse, right_coarse)),
        )
        .when(
            left_size == right_size * 2,
            _signature_similarity((left_fine, right_coarse)),
        )
        .when(
            left_size * 2 == right_size,
            _signature_similarity((left_coarse, right_fine)),
        )
        .when(left_size != right_size, 0.0)
    )


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    parts = F.split(fingerprint, ":")
    return parts[0].cast("long"), parts[1], parts[2]


def _signature_similarity(*pairs: tuple[Column, Column]) -> Column:
    edit_distance = sum(F.levenshtein(left, right) for left, right in pairs)
    length = sum(F.greatest(F.length(left), F.length(right)) for left, right in pairs)
    return 1 - edit_distance / F.greatest(length, F.lit(1))


def _fingerprint_bytes(data: bytes, signature_length: int) -> str:
    if not data:
        return f"{MIN_BLOCK_SIZE}::"
    window_batches = iter_byte_windows(bytes(CONTEXT_BYTES - 1) + data, CONTEXT_BYTES)
    rolling_hashes = np.concatenate(
        [hash_uint64(batch).astype(np.uint32) for batch in window_batches]
    )
    block_size = MIN_BLOCK_SIZE
    while block_size * signature_length < len(data):
        block_size *= 2
    fine = _compute_signature(rolling_hashes, block_size)
    coarse = _compute_signature(rolling_hashes, block_size * 2)
    if len(fine) > signature_length:
        # All pieces but the last span at least half a block, so one doubling is always enough.
        block_size *= 2
        fine = coarse
        coarse = _compute_signature(rolling_hashes, block_size * 2)
    return f"{block_size}:{fine}:{coarse}"


def _compute_signature(rolling_hashes: np.ndarray, block_size: int) -> str:
    piece_sums = np.add.reduceat(
        rolling_hashes, _find_piece_starts(rolling_hashes, block_size), dtype=np.uint32
    )
    return (
        _BASE64[hash_uint64(piece_sums.astype(np.uint64)) >> np.uint64(58)]
        .tobytes()
        .decode()
    )


def _find_piece_starts(rolling_hashes: np.ndarray, block_size: int) -> list[int]:
    """Return piece start offsets, splitting where the rolling hash is the minimum within half a block on either side.

    Repetitive text produces many ties, so boundaries within half a block of the previous one are skipped. A piece
    that would exceed the maximum length ends at the minimum hash in its last block.
    """
    boundaries = (
        np.flatnonzero(rolling_hashes == _sliding_min(rolling_hashes, block_size // 2))
        + 1
    ).tolist()
    starts, start = [], 0
    while start < len(rolling_hashes):
        starts.append(start)
        boundary_idx = bisect_left(boundaries, start + block_size // 2)
        max_end = start + MAX_PIECE_BLOCKS * block_size
        start = (
            boundaries[boundary_idx]
            if boundary_idx < len(boundaries)
            else len(rolling_hashes)
        )
        if start > max_end:
            start = (
                max_end
                - block_size
                + int(rolling_hashes[max_end - block_size : max_end].argmin())
                + 1
            )
    return starts


def _sliding_min(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the minimum within ``radius`` of each position, computed by repeatedly doubling the window width."""
    minima = np.concatenate(
        [values[:1].repeat(radius), values, values[-1:].repeat(radius)]
    )
    width = 1
    while step := min(width, 2 * radius + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima
