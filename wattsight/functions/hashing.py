"""Seeded, partition-independent randomness derived from a row key.

A value depends only on ``(salt, key)``: the first 8 hex digits of
``md5('<salt>:<key>')`` read as an unsigned 32-bit integer. The same rows get
the same draws whatever the partitioning, row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(salt: str | int, key: Column | str) -> Column:
    """Unsigned 32-bit hash of ``'<salt>:' || key`` as a bigint in [0, 2^32)."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(salt: str | int, key: Column | str) -> Column:
    """A draw in [0, 1): :func:`hash32` divided by 2^32."""
    return hash32(salt, key).cast("double") / F.lit(TWO_POW_32)
