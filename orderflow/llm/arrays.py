"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_WINDOWS_PER_BATCH = 2**18

# Lookup table: row n holds the eight bits of byte value n, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Translation table that maps every non-alphabetic ASCII character to a space.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = values * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(32)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. For numeric data, sorting is much faster than NumPy's hashing."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def split_words(text: bytes) -> list[bytes]:
    """Split text into words, treating non-alphabetic ASCII characters as delimiters."""
    return text.translate(_LETTERS_ONLY).split()


def count_set_bits(rows: np.ndarray) -> np.ndarray:
    """Count set bits by position in each byte row. Return a flat array of eight counts per row, lowest bit first."""
    return (
        np.array([np.bincount(row, minlength=256) for row in rows]) @ _BYTE_TO_BITS
    ).ravel()


def iter_byte_windows(data: bytes, window_size: int) -> Iterator[np.ndarray]:
    """Yield all sliding windows of ``window_size`` bytes (at most 8) as uint64 values, in bounded batches."""
    num_windows = max(len(data) - window_size + 1, 0)
    windows = np.ndarray((num_windows,), "<u8", data + bytes(8), strides=(1,))
    for start in range(0, num_windows, _WINDOWS_PER_BATCH):
        yield windows[start : start + _WINDOWS_PER_BATCH] & np.uint64(
            256**window_size - 1
        )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose item sizes sum to roughly ``target_size``."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1),
        len(sizes),
    ]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists, one after the other."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(zero_copy_only=False)
