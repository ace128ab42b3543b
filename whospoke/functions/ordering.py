"""Seeded, partition-independent random order.

``rand(seed)`` depends on how rows are partitioned, so a repeatable draw must
not use it.  Instead each row gets a 64-bit hash of the seed, an optional
attempt number and its own key; sorting by that hash (then the key) is a
random permutation that is the same on every run and every cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: Column, attempt: Column | int | None = None) -> Column:
    """64-bit seeded hash of ``keys`` (and ``attempt``), a repeatable sort key."""
    parts = [F.lit(int(seed)).cast("bigint")]
    if attempt is not None:
        parts.append(attempt if isinstance(attempt, Column) else F.lit(int(attempt)))
    parts.extend(keys)
    return F.xxhash64(*parts)


def hash_fraction(seed: int, *keys: Column) -> Column:
    """A repeatable pseudo-uniform number in [0, 1) from a seeded hash."""
    return F.pmod(seeded_hash(seed, *keys), F.lit(1 << 30)).cast("double") / float(1 << 30)
