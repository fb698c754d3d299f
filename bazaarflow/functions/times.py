"""Parsing the ISO date-time texts that producers write."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO local date-time with an optional fraction of up to six digits.
_ISO_BODY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def parse_iso_utc(text: Column, allow_z: bool = True) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z]`` as a UTC instant.

    Any other text, including a space instead of ``T`` or another zone,
    gives null rather than an error. The result does not depend on the
    session time zone.
    """
    shape = f"^{_ISO_BODY}{'Z?' if allow_z else ''}$"
    body = F.regexp_replace(text, "Z$", "") if allow_z else text
    parsed = F.try_to_timestamp(F.concat(body, F.lit("+00:00")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(shape), parsed)

