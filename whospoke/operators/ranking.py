"""Exact ranks over large groups without a single-task window.

``row_number()`` over a window with no (or a very hot) partition key sorts the
whole group in one task.  Here the group is first split into buckets by the
top bits of a 64-bit sort hash, so bucket order equals hash order.  Rows are
numbered inside each bucket in parallel, bucket sizes are counted (a table
of at most ``groups * 2**bucket_bits`` rows) and the running count of earlier
buckets is added back.  The result equals a global ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_BITS = 10


def exact_rank(df: DataFrame, order_hash: str, tiebreak: Sequence[str] = (),
               partition_by: Sequence[str] = (), rank_col: str = "rank",
               bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``rank_col`` = 1-based position by (``order_hash``, ``tiebreak``) per group.

    ``order_hash`` must be a bigint column (a seeded hash); ``tiebreak`` makes
    the order total.  ``partition_by`` columns must be non-null.
    """
    parts = list(partition_by)
    bucket = F.shiftright(F.col(order_hash), 64 - bucket_bits)
    with_bucket = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*parts, "_bucket").orderBy(order_hash, *tiebreak)
    numbered = with_bucket.withColumn("_pos", F.row_number().over(in_bucket))

    sizes = with_bucket.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, on=[*parts, "_bucket"], how="inner")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_pos", "_offset")
    )


def group_sizes(df: DataFrame, partition_by: Sequence[str], name: str = "group_size") -> DataFrame:
    """Rows per group, for comparing ranks against group-relative cut-offs."""
    return df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias(name))
