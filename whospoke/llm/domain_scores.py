"""Language-model scoring by cross-entropy difference.

Two n-gram models of the same order and smoothing, one of a target and one of
the background, share one vocabulary.  A document's score is the mean over its
words of the target's loss minus the background's, in bits: the lower, the more
it reads like the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.llm import filters, ngrams, text
from whospoke.session import checkpoint

_SCORES = ["n_words", "target_loss", "background_loss", "score"]


def train(target: DataFrame, background: DataFrame) -> dict[Any, Any]:
    """Both models, from all words of the ``text`` columns."""
    texts = target.select(F.lit("target").alias("part"), "text").union(background.select(F.lit("background"), "text"))
    return ngrams.hash_arrays(ngrams.estimate(checkpoint(ngrams.gram_counts(texts))))


def score(docs: DataFrame, model: dict[Any, Any], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with n_words, target_loss, background_loss and score.

    A text without words, or null, has null losses and score.  Equal texts score
    the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_words bigint, target_loss double, background_loss double, score double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = [ngrams.WordBits(shared.value, part) for part in ("target", "background")]

        def losses(words: list[bytes]) -> tuple:
            a, b = (x.of(words) / len(words) if words else None for x in models)
            return len(words), a, b, a - b if words else None

        for batch in texts:
            rows = []
            for at in range(0, len(batch), ngrams.TEXTS):
                split = [ngrams.split(x) for x in batch[at:at + ngrams.TEXTS]]
                for model in models:
                    model.learn(split)
                rows += map(losses, split)
            yield pd.DataFrame(rows, columns=_SCORES)

    return docs.select(F.struct(*keep).alias("row"), scored("text").alias("s")).select("row.*", "s.*")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good and clean than like all."""
    docs = text.read(spark, data_dir, "documents")
    good = text.read(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return score(docs, train(filters.semi_join(docs, good, ["doc_id"]), docs))
