"""Quality rules: basic counts, then a perplexity band for each language.

A modified Kneser-Ney model of each language, counted over all different texts,
gives the bits that a document's words take.  Most documents of a language lie close
together; those far above (symbols, shouting, other languages) or far below
(tables, fragments) its median are rejected.  Labels are not needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.llm import ngrams, text
from whospoke.session import checkpoint

MIN_WORDS = 50
MAX_REPEATED = 50   # percent of the words that repeat a passage
BAND = 4.0          # half the width of the band, in robust standard deviations
BROADCAST = 1_000_000   # digests of copied texts that are sent to all tasks; more are joined by a shuffle
PRIOR_WORDS = 50    # words at the median added to each text, since short texts vary more
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS, _BLANKS = b"#*$%&|<>", b" \t\n\v\f\r"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that stand in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    key = (each[:-2] * _FACTOR + each[1:-1]) * _FACTOR + each[2:]
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    if not same.any():
        return 0
    # equal windows have equal keys; those with equal keys are compared themselves
    maybe = order[np.r_[same, False] | np.r_[False, same]].tolist()
    windows = [(words[i], words[i + 1], words[i + 2]) for i in maybe]
    counts = Counter(windows)
    again = np.array([i for i, x in zip(maybe, windows, strict=True) if counts[x] > 1], int)
    covered = np.zeros(len(words), bool)
    for at in range(3):
        covered[again + at] = True
    return int(covered.sum())


def measure_text(value: str | None, words: Sequence[bytes]) -> tuple[int, ...]:
    """The counts named in _MEASURES for one text and its words."""
    raw = (value or "").encode()
    lines = [x for x in raw.split(b"\n") if x.strip(_BLANKS)]
    blanks = len(raw) - len(raw.translate(None, _BLANKS))
    return (len(words), len(value or "") - blanks, len(raw) - len(raw.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(part, text): each different text of a language once; only texts with copies are shuffled."""
    key = ["part", "digest"]
    texts = docs.select(_language().alias("part"), "text", _digest().alias("digest"))
    copied = checkpoint(texts.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1 and digest is not null").select(key))
    n = copied.count()
    if not n:
        return texts.select("part", "text")
    copied = F.broadcast(copied) if n <= BROADCAST else copied
    once = texts.join(copied, key, "left_semi").dropDuplicates(key)
    return texts.join(copied, key, "left_anti").select("part", "text").union(once.select("part", "text"))


def language_model(docs: DataFrame) -> dict[Any, Any]:
    """One n-gram model for each language of the documents, in which copies of a text weigh no more than one."""
    return ngrams.hash_arrays(ngrams.estimate(checkpoint(ngrams.gram_counts(distinct_texts(docs)))))


def _language() -> Column:
    """A language's group of texts; null is one of its own."""
    return F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))


def _digest() -> Column:
    return F.unhex(F.md5("text"))


def measure_batches(batches: Iterator[pa.RecordBatch], model: dict[Any, Any]) -> Iterator[pa.StructArray]:
    """The counts and bits of the texts (text, part), worked out for few texts at a time since their words take far more memory."""
    models: dict[str, ngrams.WordBits] = {}
    for batch in text.slices(batches, "text"):
        texts, languages = batch["text"].to_pylist(), batch["part"].to_pylist()
        split = [ngrams.split(x) for x in texts]
        for language in set(languages):
            known = models.setdefault(language, ngrams.WordBits(model, language))
            known.learn([x for x, y in zip(split, languages, strict=True) if y == language])
        counts = zip(*(measure_text(value, words) for value, words in zip(texts, split, strict=True)), strict=True)
        bits = [float(models[language].of(words)) for words, language in zip(split, languages, strict=True)]
        yield pa.StructArray.from_arrays([*(pa.array(x, pa.int64()) for x in counts), pa.array(bits, pa.float64())], names=[*_MEASURES, "bits"])


def measure(docs: DataFrame, model: dict[Any, Any], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """row (a struct of the ``keep`` columns), language, the text's digest, the counts, bits and base_failed."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(", ".join(f"{x} bigint" for x in _MEASURES) + ", bits double")
    def measured(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return measure_batches((pa.RecordBatch.from_arrays(list(x), names=["text", "part"]) for x in columns), shared.value)

    out = docs.select(F.struct(*keep).alias("row"), _language().alias("language"), _digest().alias("digest"), measured("text", _language()).alias("m"))
    few, repeats = F.col("m.n_words") < MIN_WORDS, 100 * F.col("m.n_repeat_words") > MAX_REPEATED * F.col("m.n_words")
    return out.select("row", "language", "digest", "m.*", (few | repeats).alias("base_failed"))


def bands(measured: DataFrame) -> DataFrame:
    """(language, middle, low, high): bits a word, from all texts that pass the basic rules.

    Each different text counts once, so that copies of one don't narrow the band.
    """
    passed = measured.where("not base_failed").dropDuplicates(["language", "digest"])
    middle = passed.groupBy("language").agg(F.percentile_approx(F.col("bits") / F.col("n_words"), 0.5).alias("middle"))
    spread = (passed.join(F.broadcast(middle), "language").groupBy("language", "middle")
              .agg((F.percentile_approx(F.abs(_smoothed() - F.col("middle")), 0.5) * 1.4826 * BAND).alias("width")))
    return spread.select("language", "middle", (F.col("middle") - F.col("width")).alias("low"), (F.col("middle") + F.col("width")).alias("high"))


def _smoothed() -> Column:
    return (F.col("bits") + PRIOR_WORDS * F.col("middle")) / (F.col("n_words") + PRIOR_WORDS)


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add perplexity (of a word) and ``kept`` to measured documents.

    A null or empty text has no words and fails.  A null language is a language
    of its own.  Equal texts of one language get equal verdicts.
    """
    inside = _smoothed().between(F.col("low"), F.col("high"))
    return measured.join(F.broadcast(limits), "language", "left").withColumns({
        "perplexity": F.when(F.col("n_words") > 0, F.pow(F.lit(2.0), F.col("bits") / F.col("n_words"))),
        "kept": ~F.col("base_failed") & F.coalesce(inside, F.lit(False))})


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    docs = text.read(spark, data_dir, "documents")
    measured = checkpoint(measure(docs, language_model(docs), ("doc_id", "lang")))
    return judge(measured, bands(measured)).select("row.doc_id", *_MEASURES, "base_failed", "kept", "perplexity", F.col("row.lang").alias("language"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns; texts are not shuffled."""
    model = language_model(docs)
    limits = bands(checkpoint(measure(docs, model)))
    return judge(measure(docs, model, docs.columns), limits).where("kept").select("row.*")
