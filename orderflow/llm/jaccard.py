"""Exact Jaccard similarity over character shingles, vectorized across many lines within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from orderflow.llm.arrays import distinct


def to_code_points(
    lines: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points, the line lengths, and the offsets where a shingle would overrun its line.

    Lines shorter than a shingle are padded to ``width``, and ``width`` padding characters follow the last line.
    """
    padded = [line.ljust(width, "\n") for line in lines]
    lengths = np.fromiter(map(len, padded), np.int64)
    code_points = np.frombuffer(
        "".join([*padded, "\n" * width]).encode("utf-32-le"), "<u4"
    )
    return code_points, lengths, np.cumsum(lengths)[:, None] - np.arange(1, width)


def compute_paired_similarities(
    left_lines: Sequence[str], right_lines: Sequence[str], width: int
) -> np.ndarray:
    """Compute the element-wise Jaccard similarity of ``left_lines`` and ``right_lines``."""
    shingles, line_indices, upper_bound = _encode_shingles(
        [*left_lines, *right_lines], width
    )
    is_right = line_indices >= len(left_lines)
    pair_indices = line_indices - is_right * len(left_lines)
    distinct_keys = distinct((pair_indices * upper_bound + shingles) * 2 + is_right)
    shared_keys = distinct_keys[1:][distinct_keys[1:] ^ distinct_keys[:-1] == 1]
    pair_starts = np.arange(len(left_lines) + 1) * upper_bound * 2
    total_sizes, intersection_sizes = (
        np.diff(keys.searchsorted(pair_starts)) for keys in (distinct_keys, shared_keys)
    )
    return intersection_sizes / (total_sizes - intersection_sizes)


def compute_similarity_matrix(lines: Sequence[str], width: int) -> np.ndarray:
    """Compute all pairwise similarities in a block of lines with one matrix product over the shared shingles."""
    shingles, line_indices, _ = _encode_shingles(lines, width)
    shingles, line_indices = np.divmod(
        distinct(shingles * len(lines) + line_indices), len(lines)
    )
    duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
    columns = np.cumsum(np.diff(duplicate_indices, prepend=-2) > 1) - 1
    incidence = np.zeros(
        (len(lines), columns.max(initial=0) + 1),
        np.float32 if len(columns) < 2**24 else float,
    )
    incidence[line_indices[duplicate_indices], columns] = incidence[
        line_indices[duplicate_indices + 1], columns
    ] = 1
    intersection_sizes = incidence @ incidence.T
    set_sizes = np.bincount(line_indices)
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)


def _encode_shingles(
    lines: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a collision-free integer code for each shingle, its line index, and an upper bound on the codes.

    Each character is one digit of the code. Codes are replaced by their dense rank whenever they would overflow.
    """
    code_points, lengths, invalid_offsets = to_code_points(lines, width)
    codes = np.zeros(len(code_points) - width, np.int64)
    upper_bound = 1
    base = int(code_points.max()) + 1
    for offset in range(width):
        if upper_bound * base * len(lines) >= 2**63:
            unique_codes, codes = np.unique(codes, return_inverse=True)
            upper_bound = len(unique_codes)
        codes *= base
        codes += code_points[offset : offset - width]
        upper_bound *= base
    codes[invalid_offsets] = codes[np.cumsum(lengths) - lengths, None]
    return codes, np.repeat(np.arange(len(lines)), lengths), upper_bound
