"""Validation of the recording catalogue.

Rules are checked in a fixed order and a row is quarantined under the name of
the first rule it breaks, so the reason is stable and a row is never counted
under two reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whospoke.functions.paths import extension, file_stem

# Rule names in the order they are checked.
RULES = ("extension", "sample_rate", "channels", "duration")
LIVE_MARK = "/live/"


def rule_failures(recordings: DataFrame) -> list[tuple[str, Column]]:
    """(rule, passes) pairs; ``passes`` is false or null when the row breaks the rule."""
    path = F.lower(F.col("path"))
    live = F.col("path").contains(LIVE_MARK)
    return [
        ("extension", path.endswith(".wav") | path.endswith(".flac")),
        ("sample_rate", F.col("sample_rate").isNotNull() & (F.col("sample_rate") > 0)),
        ("channels", F.col("channels").isin(1, 2)),
        ("duration", (F.col("duration_ms") > 0) | (F.col("duration_ms").isNull() & live)),
    ]


def validate(recordings: DataFrame) -> DataFrame:
    """Every recording with ``stem``, ``extension``, ``valid`` and the first failed ``reason``."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rule_failures(recordings)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return recordings.select(
        "*", file_stem(F.col("path")).alias("stem"), extension(F.col("path")).alias("extension"),
        reason.alias("reason")).withColumn("valid", F.col("reason").isNull())
