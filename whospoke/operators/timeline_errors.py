"""How far speaker timelines agree with human annotations, measured over time.

At each instant there is a set of true and a set of guessed speakers.  Intervals
are first cut at the borders of fixed time buckets, so that every bucket can be
swept on its own and a very long recording spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whospoke.operators.runs import DEFAULT_BUCKET_MS

KEY = ["recording_id", "model_name"]


def _borders(intervals: DataFrame, true: int, bucket_ms: int) -> DataFrame:
    """+1 and -1 where intervals of a label start and end, in each bucket."""
    buckets = F.sequence(F.floor(F.col("start_ms") / bucket_ms), F.floor((F.col("end_ms") - 1) / bucket_ms))
    cut = intervals.where("end_ms > start_ms").withColumn("bucket", F.explode(buckets))
    ends = F.array(F.struct(F.greatest("start_ms", F.col("bucket") * bucket_ms).alias("at"), F.lit(1).alias("step")),
                   F.struct(F.least("end_ms", (F.col("bucket") + 1) * bucket_ms).alias("at"), F.lit(-1).alias("step")))
    return cut.select(*KEY, "bucket", "label", F.explode(ends).alias("x")).select(
        *KEY, "bucket", "label", "x.at", (F.col("x.step") * true).alias("true"), (F.col("x.step") * (1 - true)).alias("guessed"))


def error_rates(timeline: DataFrame, truth: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per recording and model: time named correctly, missed, wrongly added and confused, and the error rate.

    Reads segments (recording_id, model_name, start_ms, end_ms, label) and true
    intervals (recording_id, start_ms, end_ms, label).  Overlapping intervals of one label
    count once.  Time before the first and behind the last true interval doesn't count.
    """
    truth = truth.where("end_ms > start_ms")
    spans = truth.groupBy("recording_id").agg(F.min("start_ms").alias("first"), F.max("end_ms").alias("last"))
    guesses = timeline.where("label is not null").join(spans, "recording_id").select(
        *KEY, F.greatest("start_ms", "first").alias("start_ms"), F.least("end_ms", "last").alias("end_ms"), "label")
    expected = truth.join(timeline.select(*KEY).distinct(), "recording_id")
    borders = _borders(expected, 1, bucket_ms).union(_borders(guesses, 0, bucket_ms))

    place = [*KEY, "bucket"]
    steps = borders.groupBy(*place, "label", "at").agg(F.sum("true").alias("true"), F.sum("guessed").alias("guessed"))
    label = Window.partitionBy(*place, "label").orderBy("at")
    here = [(F.sum(x).over(label.rowsBetween(Window.unboundedPreceding, 0)) > 0).cast("int").alias(x) for x in ("true", "guessed")]
    states = steps.select(*place, "label", "at", *here).withColumn("both", F.col("true") * F.col("guessed"))
    sides = ["true", "guessed", "both"]
    changes = states.select(*place, "at", *((F.col(x) - F.lag(x, 1, 0).over(label)).alias(x) for x in sides)).groupBy(*place, "at").agg(*(F.sum(x).alias(x) for x in sides))

    time = Window.partitionBy(*place).orderBy("at")
    length = F.coalesce(F.lead("at").over(time) - F.col("at"), F.lit(0))
    active = changes.select(*KEY, length.alias("length"), *(F.sum(x).over(time.rowsBetween(Window.unboundedPreceding, 0)).alias(x) for x in sides))

    def total(speakers: Column, name: str) -> Column:
        return F.sum(speakers * F.col("length")).cast("bigint").alias(name)

    true, guessed, both = (F.col(x) for x in sides)
    out = active.groupBy(*KEY).agg(
        total(true, "speech_ms"), total(both, "correct_ms"), total(F.greatest(true - guessed, F.lit(0)), "missed_ms"),
        total(F.greatest(guessed - true, F.lit(0)), "false_ms"), total(F.least(true, guessed) - both, "confused_ms"))
    return out.withColumn("error_rate", (F.col("missed_ms") + F.col("false_ms") + F.col("confused_ms")) / F.col("speech_ms"))
