"""Filters of fixed size: which rows can't have a partner in a table of any size.

A filter has one bit for each of 2^BITS hash values.  A row whose bit isn't set
has no partner for sure; the others are sorted out by an exact join or count behind it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26
_WORDS = 1 << BITS - 6  # the most rows that a filter has


def _place(value: Column) -> Column:
    """The bit of a hash value, of which there are 2^BITS."""
    return F.pmod(value, F.lit(1 << BITS))


def build(hashes: DataFrame) -> DataFrame:
    """(at, bits): the filter of a table with one column of whole numbers, 64 bits a row."""
    bit = _place(F.col(hashes.columns[0]))
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    return hashes.select(F.floor(bit / 64).cast("int").alias("at"), set_bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))


def may_match(rows: DataFrame, value: Column, built: DataFrame) -> DataFrame:
    """The rows whose hash value has its bit set."""
    held = rows.withColumn("_bit", _place(value))
    hit = (F.floor(F.col("_bit") / 64).cast("int") == F.col("at")) & (F.call_function("getbit", F.col("bits"), (F.col("_bit") % 64).cast("int")) == 1)
    return held.join(F.broadcast(built), hit, "left_semi").drop("_bit")


def semi_join(rows: DataFrame, keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows with a partner in a table of keys; only those that may have one are shuffled."""
    built = build(keys.select(F.xxhash64(*by)))
    return may_match(rows, F.xxhash64(*by), built).join(keys, list(by), "left_semi")


def to_array(built: DataFrame) -> np.ndarray:
    """The filter as bytes, for :func:`has`."""
    rows = built.toArrow()
    out = np.zeros(_WORDS, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint8)


def has(array: bytes, values: np.ndarray) -> np.ndarray:
    """Which hash values, none below zero, have their bits set."""
    place = values & (1 << BITS) - 1
    return np.frombuffer(array, np.uint8)[place >> 3] >> (place & 7) & 1 == 1


def chained(value: Any, following: Any) -> Any:
    """One hash value for two in this order; takes columns as well as arrays."""
    return (value * 31 + following) % (1 << BITS)
