"""Expressions on encoded messages that do not require deserializing the payload.

Message values use a framed wire format: a zero magic byte, the writer schema id as four big-endian
bytes, and then the Avro binary-encoded record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.model import ERROR_HEADER

HEADER_BYTES = 5


def build_frame_header(schema_id: int) -> bytes:
    """Build the wire-format header: the magic byte followed by the schema id."""
    return b"\x00" + schema_id.to_bytes(4, "big")


def extract_schema_id(value: str = "msg_value") -> Column:
    """Extract the writer schema id, or return null if the value is not a valid frame."""
    return F.expr(
        f"IF(length({value}) > {HEADER_BYTES} AND substring({value}, 1, 1) = X'00',"
        f" CAST(conv(hex(substring({value}, 2, 4)), 16, 10) AS bigint), NULL)"
    )


def build_error_headers(error: str) -> Column:
    """Build the headers for a dead-letter message: a single header containing the error text."""
    return F.expr(
        f"array(named_struct('header_key', '{ERROR_HEADER}', 'header_value', CAST({error} AS binary)))"
    )


def extract_error_text(headers: str = "headers") -> Column:
    """Return the text of a message's last error header, or null if it is missing or not valid UTF-8."""
    last_error_header = f"try_element_at(filter({headers}, header -> header.header_key = '{ERROR_HEADER}'), -1)"
    return F.expr(
        f"try_validate_utf8(CAST({last_error_header}.header_value AS string))"
    )
