"""Readers and text rules that the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GATHERED = 3 << 20  # bytes of short values that a Python worker takes on at once
SLICE = 1 << 20  # bytes of text that a Python worker takes on at once, or one longer text

# A word is a run of characters other than the space and the ASCII controls tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the data folder, by any path that Spark can open."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most SLICE bytes in a string or binary column, or of one longer value."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, "right")))
            yield batch.slice(at, end - at)
            at = end


def gathered(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches put together until a column has GATHERED bytes, so that equal values meet."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch[column].nbytes
        if size >= GATHERED:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)
