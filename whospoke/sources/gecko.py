"""Gecko-style annotation documents: reading and flattening monologues.

A document holds ``monologues``: an array of ``{speaker: {id}, start, end}``
with times in seconds.  Documents are read with the explicit nested schema
of :data:`whospoke.sources.tables.ANNOTATIONS`, either from the annotation
table or from JSON files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whospoke.functions.intervals import seconds_to_ms
from whospoke.functions.paths import file_stem
from whospoke.sources.tables import MONOLOGUE

GECKO_JSON = T.StructType([T.StructField("monologues", T.ArrayType(MONOLOGUE))])


def monologues(documents: DataFrame) -> DataFrame:
    """One row per monologue of every document, in milliseconds.

    ``monologue_idx`` is the position in the document; ``speaker_id`` the raw
    id (null when the speaker or its id is null); ``conversation_id`` the
    annotation file's stem.  Reversed and overlapping intervals are kept.
    """
    exploded = documents.select(
        "annotation_id", "recording_id", "annotation_file",
        F.posexplode("monologues").alias("monologue_idx", "_m"))
    return exploded.select(
        "annotation_id",
        F.col("monologue_idx").cast("int").alias("monologue_idx"),
        "recording_id",
        file_stem(F.col("annotation_file")).alias("conversation_id"),
        F.col("_m.speaker.id").alias("speaker_id"),
        seconds_to_ms(F.col("_m.start")).alias("start_ms"),
        seconds_to_ms(F.col("_m.end")).alias("end_ms"),
    )


def read_gecko_json(spark: SparkSession, root: str, keys: T.StructType | None = None) -> DataFrame:
    """Read annotation files (one document each) with the explicit schema.

    Returns ``annotation_file`` (the file path), ``monologues`` and the ``keys``
    that the folders name, as in ``recording_id=7``.
    """
    folders = list(keys or [])
    return (spark.read.schema(T.StructType([*GECKO_JSON, *folders])).option("multiLine", "true").json(root)
            .select(*(x.name for x in folders), F.col("_metadata.file_path").alias("annotation_file"), "monologues"))
