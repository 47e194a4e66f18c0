"""Vectorized Avro binary encoding and decoding of strings, ints, longs and doubles over Arrow arrays.

Spark's own Avro functions require an optional jar, resolve one writer schema per call and do not
reject invalid UTF-8. These helpers run on executors and loop over fields rather than records. The
module is serialized with the tasks, so it imports nothing from this package.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
}

_MAX_VARINT_BYTES = 10


class Field(NamedTuple):
    """A writer schema field: its type, null union branch index (if nullable) and output column (unless skipped)."""

    kind: str
    null: int | None = None
    column: str | None = None


class _Cursor:
    """Tracks one read offset per record. ``broken`` flags the records that failed to decode."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1, 8 * bodies.offset)
        self.data = (
            np.frombuffer(data, np.uint8)
            if data is not None and data.size
            else np.zeros(1, np.uint8)
        )
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.broken = np.zeros(len(bodies), bool)

    def _advance(self, sizes: np.ndarray | int) -> np.ndarray:
        start = self.at
        self.broken |= start + sizes > self.end
        self.at = np.minimum(start + sizes, self.end)
        return start

    def _varints(self, bits: int = 32) -> np.ndarray:
        first_byte = self.data.take(self.at, mode="clip")
        zigzag = (first_byte & 0x7F).astype(np.uint64)
        sizes = np.ones_like(self.at)
        pending = np.flatnonzero(first_byte > 0x7F)
        for byte_index in range(1, _MAX_VARINT_BYTES):
            if not pending.size:
                break
            byte = self.data.take(self.at[pending] + byte_index, mode="clip").astype(
                np.uint64
            )
            zigzag[pending] |= (byte & 0x7F) << 7 * byte_index
            self.broken[pending] |= (byte & 0x7F) >> max(bits - 7 * byte_index, 0) > 0
            sizes[pending] += 1
            pending = pending[byte > 0x7F]
        self.broken[pending] = True
        self._advance(sizes)
        return np.where(self.broken, 0, ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64))

    def read(self, field: Field) -> pa.Array:
        readers = {
            "string": self.strings,
            "int": self.ints,
            "long": self.longs,
            "double": self.doubles,
        }
        if field.null is None:
            return readers[field.kind]()
        branches = self._varints()
        self.broken |= (branches < 0) | (branches > 1)
        is_null = branches == field.null
        saved_offsets = self.at
        was_malformed = self.broken.copy()
        values = readers[field.kind]()
        self.at, self.broken = np.where(is_null, saved_offsets, self.at), np.where(
            is_null, was_malformed, self.broken
        )
        return pc.if_else(is_null, None, values)

    def ints(self) -> pa.Array:
        return pa.array(self._varints().astype(np.int32))

    def longs(self) -> pa.Array:
        return pa.array(self._varints(64))

    def doubles(self) -> pa.Array:
        byte_offsets = self._advance(8)[:, None] + np.arange(8)
        return pa.array(self.data.take(byte_offsets, mode="clip").view("<f8").ravel())

    def strings(self) -> pa.Array:
        lengths = self._varints()
        self.broken |= lengths < 0
        start = self._advance(np.maximum(lengths, 0))
        # With these offsets, even elements are the strings and odd elements are the bytes between them.
        offsets = np.column_stack([start, self.at]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        interleaved = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        raw = interleaved.take(np.arange(0, len(offsets), 2)).cast(pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return self._without_invalid_utf8(raw)

    def _without_invalid_utf8(self, raw: pa.Array) -> pa.Array:
        non_ascii_indices = np.flatnonzero(
            ~np.asarray(pc.string_is_ascii(raw.view(pa.string())))
        )
        for index, encoded in zip(
            non_ascii_indices, raw.take(non_ascii_indices).to_pylist()
        ):
            self.broken[index] |= encoded.decode(errors="ignore").encode() != encoded
        return pc.if_else(self.broken, b"", raw).cast(pa.string())


def read_fields(
    bodies: pa.Array, fields: Sequence[Field]
) -> tuple[list[pa.Array], np.ndarray]:
    """Decode a non-empty array of record bodies into one array per field and a mask of malformed records."""
    cursor = _Cursor(bodies)
    return [cursor.read(field) for field in fields], cursor.broken


def read_records(
    layout_ids: pa.Array,
    bodies: pa.Array,
    layouts: Sequence[Sequence[Field]],
    columns: dict[str, str],
) -> pa.StructArray:
    """Decode each body with the layout its id selects, returning null for a null id or a malformed body."""
    record_type = pa.struct(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    ids = np.asarray(layout_ids.fill_null(-1))
    chunks = [pa.array([], record_type)]
    take_indices = np.full(len(ids), -1)
    for layout_id in np.unique(ids[ids >= 0]):
        row_indices = np.flatnonzero(ids == layout_id)
        values, is_malformed = read_fields(bodies.take(row_indices), layouts[layout_id])
        arrays_by_column = {
            field.column: array for field, array in zip(layouts[layout_id], values)
        }
        arrays = [
            arrays_by_column.get(field.name, pa.nulls(len(row_indices))).cast(
                field.type
            )
            for field in record_type
        ]
        take_indices[row_indices[~is_malformed]] = sum(
            map(len, chunks)
        ) + np.flatnonzero(~is_malformed)
        chunks.append(pa.StructArray.from_arrays(arrays, fields=list(record_type)))
    return pa.concat_arrays(chunks).take(pa.array(take_indices, mask=take_indices < 0))


def write_records(
    header: bytes, columns: Sequence[pa.Array], fields: Sequence[Field]
) -> pa.Array:
    """Encode each row as ``header`` plus its shortest Avro encoding, or null if a required column is null."""
    parts = []
    for values, field in zip(columns, fields):
        if field.kind == "string":
            field_parts = [
                _encode_varints(pc.binary_length(values)),
                values.cast(pa.binary()),
            ]
        else:
            field_parts = [
                (
                    values.view(pa.binary(8)).cast(pa.binary())
                    if field.kind == "double"
                    else _encode_varints(values)
                )
            ]
        if field.null is not None:
            branches = pc.if_else(
                values.is_null(), bytes([2 * field.null]), bytes([2 - 2 * field.null])
            )
            field_parts = [branches, *(part.fill_null(b"") for part in field_parts)]
        parts += field_parts
    return pc.binary_join_element_wise(header, *parts, b"")


def _encode_varints(numbers: pa.Array) -> pa.Array:
    values = np.asarray(numbers.fill_null(0), np.int64)
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, numbers.type.bit_width, 7, dtype=np.uint64
    )
    is_used = shifted > 0
    is_used[:, 0] = True
    groups = shifted[is_used]
    data = np.where(groups > 0x7F, groups | 0x80, groups).astype(np.uint8)
    offsets = np.concatenate([[0], is_used.sum(axis=1).cumsum()]).astype(np.int32)
    buffers = [
        numbers.is_valid().buffers()[1],
        pa.py_buffer(offsets),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)
