"""From raw documents to token ids: quality rules, near-dedup, mixing, encoding.

Each stage reads what its predecessor wrote as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whospoke.llm import merge_dropout, mixing, near_duplicates, pieces, quality
from whospoke.llm.text import read
from whospoke.session import fresh_dir


COPY = "mix_copy"  # column with the number of a document's copy


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the basic rules and lie in their language's perplexity band.

    Null and empty texts go; repeated rows share one verdict.
    """
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each repeated document."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for; null is a source of its own."""
    return mixing.repeat_documents(docs, COPY)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, which vary between its copies; a null or empty text has none."""
    return merge_dropout.encode_texts(docs, pieces.default_model(), keep=("doc_id", "lang", "source"), copy=COPY)


STAGES = [("quality_rules", quality_rules), ("near_dedup", near_dedup), ("mix_sources", mix), ("encode_tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the result of the last one, empty for an empty table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus_pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
