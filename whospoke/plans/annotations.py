"""Jobs from annotation documents to a chunk manifest and held-out dataset splits.

The manifest is the central table: one row per labelled chunk of 0.5 to 2
seconds, named after the clip file it would be written to.  From it come
corpus profiles, seeded budget samples, conversation-level holdout splits
with full label coverage, value counts and the label dictionary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.functions.intervals import MAX_CHUNK_MS, MIN_CHUNK_MS, window_spans
from whospoke.functions.labels import WHITE_SPACE, clean_label
from whospoke.functions.paths import file_stem, resolve_against
from whospoke.operators import splits
from whospoke.operators.upsert import current_documents
from whospoke.session import checkpoint, fresh_dir, path_exists, storage
from whospoke.sources.gecko import monologues
from whospoke.sources.tables import read_table

MANIFEST_KEY = ["recording_id", "monologue_idx", "chunk_idx"]
MANIFEST_COLUMNS = [*MANIFEST_KEY, "conversation_id", "label", "start_ms", "end_ms", "duration", "audio"]
DEFAULT_SEED = 42


def chunk_name(stem, monologue_idx, label, chunk_idx):
    """``<stem>-monologue_<i>-<label>-chunk_<j>.wav``."""
    return F.concat(stem, F.lit("-monologue_"), monologue_idx.cast("string"), F.lit("-"), label,
                    F.lit("-chunk_"), chunk_idx.cast("string"), F.lit(".wav"))


def annotation_chunks(documents: DataFrame, recordings: DataFrame,
                      max_ms: int = MAX_CHUNK_MS, min_ms: int = MIN_CHUNK_MS) -> DataFrame:
    """Labelled chunks of the given documents, for recordings in the catalogue.

    Labels are trimmed and lower-cased; null or empty labels are dropped.
    Intervals are not clamped to the recording's duration.  Adds
    ``annotation_id`` to the manifest columns.
    """
    recs = recordings.select("recording_id", file_stem(F.col("path")).alias("_stem"))
    mono = (monologues(documents)
            .withColumn("label", clean_label(F.col("speaker_id")))
            .where(F.col("label").isNotNull() & (F.col("label") != "")))
    chunks = (mono.join(recs, on="recording_id", how="inner")
              .select("annotation_id", "recording_id", "monologue_idx", "conversation_id", "label",
                      "_stem", F.explode(window_spans(F.col("start_ms"), F.col("end_ms"), max_ms))
                      .alias("_w"))
              .where((F.col("_w.end_ms") - F.col("_w.start_ms")) >= F.lit(int(min_ms))))
    return chunks.select(
        "annotation_id", "recording_id", "monologue_idx", F.col("_w.chunk_idx").alias("chunk_idx"),
        "conversation_id", "label", F.col("_w.start_ms").alias("start_ms"),
        F.col("_w.end_ms").alias("end_ms"),
        ((F.col("_w.end_ms") - F.col("_w.start_ms")) / F.lit(1000.0)).alias("duration"),
        chunk_name(F.col("_stem"), F.col("monologue_idx"), F.col("label"),
                   F.col("_w.chunk_idx")).alias("audio"))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chunk manifest of each recording's current annotation document."""
    docs = current_documents(read_table(spark, data_dir, "annotations"))
    recordings = read_table(spark, data_dir, "recordings")
    return annotation_chunks(docs, recordings).select(*MANIFEST_COLUMNS)


def gecko_annotations_to_manifest(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None, overwrite: bool = True) -> DataFrame:
    """Build the chunk manifest, write it as a table and return the written table.

    With ``overwrite`` off, an existing table or clip names used twice are errors.
    """
    target = out_dir or fresh_dir(spark, "manifest")
    write_chunk_manifest(build_manifest(spark, data_dir), target, overwrite)
    return spark.read.parquet(target)


def read_gecko_monologues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per monologue of every document version, times in milliseconds."""
    return monologues(read_table(spark, data_dir, "annotations"))


def attach_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: its file and the annotated intervals matched to it."""
    mono = monologues(read_table(spark, data_dir, "annotations"))
    per_rec = mono.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_distinct("annotation_id").alias("n_documents"),
        F.min("start_ms").alias("first_start_ms"), F.max("end_ms").alias("last_end_ms"))
    recs = read_table(spark, data_dir, "recordings").select("recording_id", "path")
    return per_rec.join(recs, on="recording_id", how="inner").select(
        "recording_id", "path", "n_intervals", "n_documents", "first_start_ms", "last_end_ms")


def annotation_beyond_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents with monologues ending after their recording does."""
    docs = current_documents(read_table(spark, data_dir, "annotations"))
    recs = (read_table(spark, data_dir, "recordings").where(F.col("duration_ms") > 0)
            .select("recording_id", "duration_ms"))
    mono = monologues(docs).where(F.col("end_ms").isNotNull())
    beyond = (mono.join(recs, on="recording_id", how="inner")
              .where(F.col("end_ms") > F.col("duration_ms")))
    return beyond.groupBy("annotation_id", "recording_id", "duration_ms").agg(
        F.count(F.lit(1)).alias("n_beyond"),
        F.max(F.col("end_ms") - F.col("duration_ms")).alias("max_over_ms"))


def chunk_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest chunk's clip file name, flagged when another chunk shares it."""
    manifest = build_manifest(spark, data_dir)
    counts = manifest.groupBy(F.col("audio").alias("name")).agg(F.count(F.lit(1)).alias("_n"))
    return (manifest.select(*MANIFEST_KEY, F.col("audio").alias("name"))
            .join(counts, on="name", how="inner")
            .select(*MANIFEST_KEY, "name", (F.col("_n") > 1).alias("collides")))


def name_collisions(chunks: DataFrame) -> DataFrame:
    """Clip names given to two or more chunks, with the documents involved."""
    return (chunks.groupBy(F.col("audio").alias("name"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("annotation_id").alias("n_documents"))
            .where(F.col("n") > 1))


def chunk_path_collisions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """Clip names that chunks of all document versions would write more than once.

    The chunk list is written only when no name is used twice, or with
    ``overwrite``; without it, an existing target is an error.
    """
    chunks = annotation_chunks(read_table(spark, data_dir, "annotations"),
                               read_table(spark, data_dir, "recordings"))
    clashes = checkpoint(name_collisions(chunks))
    if overwrite or clashes.isEmpty():
        write_chunk_manifest(chunks, out_dir or fresh_dir(spark, "chunks"), overwrite)
    elif out_dir and path_exists(out_dir):
        raise FileExistsError(out_dir)
    return clashes


def write_chunk_manifest(chunks: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a chunk manifest, refusing name collisions or an existing target.

    Unless ``overwrite`` is set, a target that already exists raises
    FileExistsError and clip names that two chunks share raise ValueError,
    since writing their files would silently replace one with the other.
    """
    fs, where = storage(path)
    if fs.exists(where) and not fs.getFileStatus(where).isDirectory():
        raise NotADirectoryError(path)
    if not overwrite:
        if fs.exists(where):
            raise FileExistsError(path)
        clash = name_collisions(chunks.withColumn(
            "annotation_id", F.col("annotation_id") if "annotation_id" in chunks.columns
            else F.lit(None).cast("bigint"))).limit(1).collect()
        if clash:
            raise ValueError(f"chunk file name used more than once: {clash[0]['name']}")
    chunks.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label (and for the whole corpus, label null): chunks, conversations, seconds."""
    manifest = build_manifest(spark, data_dir)
    return manifest.rollup("label").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.count_distinct("conversation_id").alias("n_conversations"),
        F.sum("duration").alias("seconds"),
        F.count_distinct("label").alias("n_labels"))


def resolve_manifest_paths(spark: SparkSession, data_dir: str,
                           dataset_dir: str | None = None) -> DataFrame:
    """Save the manifest as a dataset and resolve each chunk's audio against its folder."""
    target = dataset_dir or fresh_dir(spark, "dataset")
    saved = gecko_annotations_to_manifest(spark, data_dir, target)
    return saved.select(*MANIFEST_KEY, "audio",
                        resolve_against(F.col("audio"), target).alias("audio_path"))


def sample_by_budget(spark: SparkSession, data_dir: str, dataset_size: str = "15-minutes",
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample of manifest rows sized to an audio budget."""
    manifest = build_manifest(spark, data_dir)
    sample = splits.sample_by_budget(manifest, dataset_size, seed, MANIFEST_KEY)
    return sample.select(*MANIFEST_KEY, "label", "conversation_id")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Conversations assigned to train, test and valid with every label in every split."""
    pairs = build_manifest(spark, data_dir).select("conversation_id", "label").distinct()
    return splits.holdout_split(pairs, seed)


def prepare_holdout(manifest: DataFrame, seed: int, equalize: bool = False) -> DataFrame:
    """Encoded split dataset of a manifest: one row per chunk with split and label id."""
    manifest = checkpoint(manifest)  # read for the pairs, the dictionary and the dataset
    pairs = manifest.select("conversation_id", "label").distinct()
    assignment = splits.holdout_split(pairs, seed).select("conversation_id", "split")
    dictionary = splits.label_dictionary(manifest)
    dataset = (manifest.join(assignment, on="conversation_id", how="inner")
               .transform(lambda d: splits.encode(d, dictionary)))
    if equalize:
        dataset = splits.equalize(checkpoint(dataset), seed, MANIFEST_KEY)
    return dataset.select(*MANIFEST_KEY, "conversation_id", "label", "label_id", "split", "audio")


def prepare_holdout_dataset(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            equalize: bool = False, out_dir: str | None = None) -> DataFrame:
    """Split, encode and write the annotation dataset; return the written splits.

    Writes the splits partitioned by split, the label-by-split value counts and
    the label dictionary.  Nothing is written when no split covers all labels.
    """
    dataset = prepare_holdout(build_manifest(spark, data_dir), seed, equalize)
    target = out_dir or fresh_dir(spark, "prepared")
    save_splits(dataset, os.path.join(target, "splits"))
    saved = load_splits(spark, os.path.join(target, "splits"))
    splits.split_counts(saved).write.mode("overwrite").parquet(os.path.join(target, "value_counts"))
    (saved.select("label", "label_id").distinct()
     .write.mode("overwrite").parquet(os.path.join(target, "labels")))
    return saved


def save_splits(dataset: DataFrame, path: str | None) -> str | None:
    """Persist a split dataset partitioned by split; an empty path disables saving."""
    if not path:
        return None
    dataset.write.mode("overwrite").partitionBy("split").parquet(path)
    return path


def load_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved split dataset back with its column order; a missing path is an error."""
    if not path or not path_exists(path):
        raise FileNotFoundError(f"no saved splits at {path!r}")
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "split"] + ["split"]
    ordered = [c for c in ["recording_id", "monologue_idx", "chunk_idx", "conversation_id", "label",
                           "label_id", "split", "audio"] if c in cols]
    ordered += [c for c in cols if c not in ordered]
    return df.select(*ordered)


def save_load_splits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Prepare the holdout dataset, save it partitioned by split and read it back."""
    dataset = prepare_holdout(build_manifest(spark, data_dir), seed)
    path = save_splits(dataset, fresh_dir(spark, "split_cache"))
    return load_splits(spark, path)


def split_value_counts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       equalize: bool = False) -> DataFrame:
    """Chunks per label in each of train, test and valid."""
    return splits.split_counts(prepare_holdout(build_manifest(spark, data_dir), seed, equalize))


def audio_per_speaker(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per split: mean and population deviation over labels of audio seconds (2 s a chunk)."""
    return splits.sound_per_label(prepare_holdout(build_manifest(spark, data_dir), seed))


def equalize_labels(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each split's labels sampled down to the split's smallest label count."""
    dataset = prepare_holdout(build_manifest(spark, data_dir), seed)
    return splits.equalize(checkpoint(dataset), seed, MANIFEST_KEY).select(*MANIFEST_KEY, "label", "split")


# Expected results of the jobs above, written as DuckDB SQL for tests.

_CURRENT_DOCS = """
  SELECT * FROM annotations
  QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY submitted_at DESC, annotation_id DESC) = 1
"""

_MONOLOGUES = """
  SELECT annotation_id, CAST(i - 1 AS INTEGER) AS monologue_idx, recording_id,
         regexp_replace(regexp_extract(annotation_file, '[^/]*$', 0), '\\.[^.]*$', '') AS conversation_id,
         monologues[i].speaker.id AS speaker_id,
         CAST(round_even(monologues[i].start * 1000, 0) AS BIGINT) AS start_ms,
         CAST(round_even(monologues[i]."end" * 1000, 0) AS BIGINT) AS end_ms
  FROM {docs}, range(1, len(monologues) + 1) AS r(i)
"""

READ_GECKO_MONOLOGUES_SQL = _MONOLOGUES.format(docs="annotations")

UPSERT_CURRENT_ANNOTATIONS_SQL = f"""
WITH c AS ({_CURRENT_DOCS}),
v AS (SELECT recording_id, count(DISTINCT annotation_id) AS versions FROM annotations GROUP BY ALL)
SELECT recording_id, annotation_id, annotation_file, submitted_at, versions,
       CAST(len(monologues) AS INTEGER) AS n_monologues
FROM c JOIN v USING (recording_id)
"""

ATTACH_AUDIO_SQL = f"""
WITH m AS ({READ_GECKO_MONOLOGUES_SQL})
SELECT recording_id, any_value(r.path) AS path, count(*) AS n_intervals,
       count(DISTINCT annotation_id) AS n_documents,
       min(start_ms) AS first_start_ms, max(end_ms) AS last_end_ms
FROM m JOIN recordings r USING (recording_id) GROUP BY recording_id
"""

ANNOTATION_BEYOND_RECORDING_SQL = f"""
WITH c AS ({_CURRENT_DOCS}),
m AS ({_MONOLOGUES.format(docs="c")})
SELECT annotation_id, recording_id, r.duration_ms, count(*) AS n_beyond,
       max(end_ms - r.duration_ms) AS max_over_ms
FROM m JOIN recordings r USING (recording_id)
WHERE r.duration_ms > 0 AND end_ms IS NOT NULL AND end_ms > r.duration_ms
GROUP BY ALL
"""

_WHITE_CHARS = WHITE_SPACE

_MANIFEST_ROWS = """
WITH c AS ({docs}),
m AS ({monologues}),
l AS (SELECT *, lower(trim(speaker_id, '{white}')) AS label FROM m),
r AS (SELECT recording_id,
             regexp_replace(regexp_extract(path, '[^/]*$', 0), '\\.[^.]*$', '') AS stem FROM recordings),
w AS (SELECT l.*, r.stem, unnest(range(0, (end_ms - start_ms + 1999) // 2000)) AS j
      FROM l JOIN r USING (recording_id)
      WHERE end_ms > start_ms AND label IS NOT NULL AND label <> '')
SELECT annotation_id, recording_id, monologue_idx, CAST(j AS INTEGER) AS chunk_idx, conversation_id,
       label, start_ms + 2000 * j AS start_ms, least(start_ms + 2000 * (j + 1), end_ms) AS end_ms,
       (least(start_ms + 2000 * (j + 1), end_ms) - (start_ms + 2000 * j)) / 1000 AS duration,
       stem || '-monologue_' || monologue_idx || '-' || label || '-chunk_' || j || '.wav' AS audio
FROM w WHERE least(start_ms + 2000 * (j + 1), end_ms) - (start_ms + 2000 * j) >= 500
"""

GECKO_ANNOTATIONS_TO_MANIFEST_SQL = _MANIFEST_ROWS.format(
    docs=_CURRENT_DOCS, monologues=_MONOLOGUES.format(docs="c"), white=_WHITE_CHARS)

_ALL_VERSION_CHUNKS_SQL = _MANIFEST_ROWS.format(
    docs="SELECT * FROM annotations", monologues=_MONOLOGUES.format(docs="c"), white=_WHITE_CHARS)

CHUNK_FILE_NAMES_SQL = f"""
WITH m AS ({GECKO_ANNOTATIONS_TO_MANIFEST_SQL})
SELECT recording_id, monologue_idx, chunk_idx, audio AS name,
       count(*) OVER (PARTITION BY audio) > 1 AS collides
FROM m
"""

CHUNK_PATH_COLLISIONS_SQL = f"""
WITH m AS ({_ALL_VERSION_CHUNKS_SQL})
SELECT audio AS name, count(*) AS n, count(DISTINCT annotation_id) AS n_documents
FROM m GROUP BY audio HAVING count(*) > 1
"""

CORPUS_PROFILE_SQL = f"""
WITH m AS ({GECKO_ANNOTATIONS_TO_MANIFEST_SQL})
SELECT label, count(*) AS n_chunks, count(DISTINCT conversation_id) AS n_conversations,
       sum(duration) AS seconds, count(DISTINCT label) AS n_labels
FROM m GROUP BY ROLLUP (label)
"""
