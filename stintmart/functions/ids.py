"""Deterministic name-based identifiers (RFC 4122 version 5) as JVM expressions.

A version-5 UUID is the SHA-1 of the namespace's 16 bytes followed by the
UTF-8 name, truncated to 128 bits, with the version nibble set to 5 and the
variant bits set to 10. Written with built-in functions it runs inside
whole-stage codegen; no Python UDF is involved.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid5(namespace: str, key: Column) -> Column:
    """Version-5 UUID of ``key`` (a string column) in ``namespace``, lower-case hyphenated.

    A NULL key gives NULL; callers decide how NULL parts are spelled.
    """
    ns_hex = uuid.UUID(namespace).hex
    digest = F.sha1(F.concat(F.unhex(F.lit(ns_hex)), F.encode(key, "UTF-8")))
    # Variant digit: keep its two low bits and set the high bits to 10.
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def nan_key(*cols: Column) -> Column:
    """Join parts with ``_``, writing a NULL part as ``nan`` (how the published ids were keyed)."""
    return F.concat_ws("_", *[F.coalesce(c.cast("string"), F.lit("nan")) for c in cols])


def uuid5_composite(namespace: str, *cols: Column) -> Column:
    """Version-5 UUID of the parts joined by ``_``, NULL parts written ``nan``."""
    return uuid5(namespace, nan_key(*cols))


def uuid5_upper(namespace: str, code: Column) -> Column:
    """Case-insensitive id: version-5 UUID of the upper-cased code (NULL written ``NAN``)."""
    return uuid5(namespace, F.upper(F.coalesce(code, F.lit("nan"))))
