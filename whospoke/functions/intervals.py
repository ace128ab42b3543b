"""Interval expressions: cutting time ranges into fixed-width windows.

Times are integer milliseconds and intervals are half-open ``[start, end)``.
Windows are produced as an array column and exploded, so the whole cut runs
inside generated JVM code with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default chunk limits of the speaker models: chunks are at most 2 s and at least 0.5 s.
MAX_CHUNK_MS = 2000
MIN_CHUNK_MS = 500


def seconds_to_ms(seconds: Column) -> Column:
    """Seconds (double) to integer milliseconds, rounding halves to even."""
    return F.rint(seconds * F.lit(1000.0)).cast("bigint")


def window_spans(start: Column, end: Column, width_ms: int = MAX_CHUNK_MS) -> Column:
    """Array of ``struct<chunk_idx:int, start_ms:bigint, end_ms:bigint>`` windows.

    Window ``j`` (from 0) is ``[start + j*width, min(start + (j+1)*width, end))``;
    the windows tile ``[start, end)`` exactly.  Null, empty or reversed intervals
    give a null array, which ``explode`` turns into no rows.
    """
    width = F.lit(int(width_ms)).cast("bigint")
    count = F.floor((end - start + width - F.lit(1)) / width).cast("bigint")
    steps = F.sequence(F.lit(0).cast("bigint"), count - F.lit(1))
    spans = F.transform(
        steps,
        lambda j: F.struct(
            j.cast("int").alias("chunk_idx"),
            (start + j * width).alias("start_ms"),
            F.least(start + (j + F.lit(1)) * width, end).alias("end_ms"),
        ),
    )
    return F.when(end > start, spans)


def explode_windows(df, start: str = "start_ms", end: str = "end_ms",
                    width_ms: int = MAX_CHUNK_MS, keep: list[str] | None = None):
    """One row per window of each row's ``[start, end)``.

    ``keep`` names the input columns carried to the output; the window's
    ``chunk_idx``, ``start_ms`` and ``end_ms`` replace the interval columns.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in (start, end)]
    return (
        df.select(*keep, F.explode(window_spans(F.col(start), F.col(end), width_ms)).alias("_w"))
        .select(*keep, "_w.chunk_idx", "_w.start_ms", "_w.end_ms")
    )


def length_ms(start: str = "start_ms", end: str = "end_ms") -> Column:
    return F.col(end) - F.col(start)
