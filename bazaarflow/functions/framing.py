"""The wire frame of registry-backed topics.

A framed message is byte 0, the schema id as 4 big-endian bytes, then the
UTF-8 JSON record.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

FRAME_HEADER_BYTES = 5


def frame_header(schema_id: Column) -> Column:
    """Byte 0 followed by the schema id as 4 big-endian bytes."""
    return F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(schema_id.cast("bigint")), 8, "0")))


def frame(schema_id: Column, payload_text: Column) -> Column:
    """Build the framed value from a schema id and JSON text."""
    return F.concat(frame_header(schema_id), F.encode(payload_text, "UTF-8"))


def reframe(schema_id: Column, value: Column) -> Column:
    """The same payload bytes under another schema id."""
    return F.concat(frame_header(schema_id), frame_payload(value))


def has_frame(value: Column) -> Column:
    """At least one payload byte after a header that starts with byte 0."""
    return (F.length(value) > FRAME_HEADER_BYTES) & (F.hex(F.substring(value, 1, 1)) == "00")


def frame_schema_id(value: Column) -> Column:
    """The schema id of a framed value, as a long."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")


def frame_payload(value: Column) -> Column:
    """The bytes after the header."""
    return F.substr(value, F.lit(FRAME_HEADER_BYTES + 1))


def utf8_text(data: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)
