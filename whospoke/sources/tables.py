"""Explicit schemas of the corpus tables and a reader that applies them.

Reading with a declared schema (instead of trusting the files) keeps types
stable across partitions written by different producers and lets Spark skip
schema inference on large directories.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from whospoke.session import read_long_rows, storage

SPEAKERS = T.StructType([
    T.StructField("speaker_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("first_seen", T.TimestampNTZType()),
])

MODELS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("train_mode", T.StringType()),
    T.StructField("base_model", T.StringType()),
    T.StructField("max_duration_s", T.DoubleType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampNTZType()),
])

RECORDINGS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# One element of an annotation document: a speaker and a time range in seconds.
MONOLOGUE = T.StructType([
    T.StructField("speaker", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("start", T.DoubleType()),
    T.StructField("end", T.DoubleType()),
])

ANNOTATIONS = T.StructType([
    T.StructField("annotation_id", T.LongType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("annotation_file", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("monologues", T.ArrayType(MONOLOGUE)),
])

DIARIZED_TURNS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("turn_idx", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("speaker_tag", T.StringType()),
    T.StructField("diarizer", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("run_at", T.TimestampNTZType()),
])

CHUNK_SCORES = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("turn_idx", T.IntegerType()),
    T.StructField("chunk_idx", T.IntegerType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

CHUNK_FEATURES = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
    T.StructField("encoder", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("true_label", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("predicted_at", T.TimestampNTZType()),
])

TRIAL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("dataset_size", T.StringType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

CHECKPOINTS = T.StructType([
    T.StructField("output_dir", T.StringType()),
    T.StructField("dir_name", T.StringType()),
    T.StructField("saved_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("complete", T.BooleanType()),
])

CLIP_AUDIO = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("samples", T.ArrayType(T.IntegerType())),
])

CLIP_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "speakers": SPEAKERS,
    "models": MODELS,
    "recordings": RECORDINGS,
    "annotations": ANNOTATIONS,
    "diarized_turns": DIARIZED_TURNS,
    "chunk_scores": CHUNK_SCORES,
    "chunk_features": CHUNK_FEATURES,
    "predictions": PREDICTIONS,
    "trial_runs": TRIAL_RUNS,
    "checkpoints": CHECKPOINTS,
    "clip_files": CLIP_FILES,
    "clip_audio": CLIP_AUDIO,
}

LONG_ROW_TABLES = {"clip_audio"}  # a row holds all samples of a clip


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    if name in LONG_ROW_TABLES:
        return read_long_rows(spark, table_path(data_dir, name), schema)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one corpus table as a stream of newly arriving files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    fs, where = storage(path)
    if fs.exists(where) and fs.getFileStatus(where).isFile():
        # A single-file table: watch its folder and pick the file by name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
