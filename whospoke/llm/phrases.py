"""Phrases whose words occur together far more often than apart, by prefix-free parsing.

Texts are cut into pieces at punctuation, and pieces into chunks that begin at
trigger words, chosen by the words' own hashes.  So the same passage gives the
same chunks wherever it stands, and repeated passages shrink to one dictionary
entry with a count.  A chunk also holds the first words of the next one, since a
phrase may begin in it and end there; each phrase counts in the chunk in which it
begins.  Phrases are then counted in the different chunks only, by their weight.

Longer phrases are counted only where all shorter ones within them are frequent
enough, since they can't be more frequent themselves.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whospoke.llm import filters, text
from whospoke.session import fresh_dir

LONGEST = 3          # words of a phrase
MIN_COUNT = 10       # occurrences of a phrase
COVERED = 50         # percent of a phrase's occurrences within one longer phrase, from which on it is dropped
TOP = 2000           # phrases listed for each language
UNKNOWN = "und"      # the language of texts that name none
_EVERY = 16          # one word in so many begins a chunk
_HELD = 250_000      # entries that a task sums up before it passes them on
_BREAKS = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9)
_SCALE = 1_000_000


def parse(value: bytes) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text, each with the number of its last words that belong to the next one."""
    for piece in value.lower().translate(_BREAKS).split(b"\n"):
        words = piece.split()
        start = 0
        for at in range(1, len(words)):
            if not zlib.crc32(words[at]) % _EVERY:
                yield b" ".join(words[start:at + LONGEST - 1]), min(LONGEST - 1, len(words) - at)
                start = at
        if words:
            yield b" ".join(words[start:]), 0


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, shared, n) of all texts: how often each different chunk occurs."""
    def rows(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            if counts:
                chunks, shared = zip(*counts, strict=True)
                columns = [pa.array([lang] * len(chunks)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(shared, pa.int32()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "shared", "n"])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for part in text.slices(batches, "text"):
            for lang, value in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                held[lang].update(parse(value))
            if sum(map(len, held.values())) >= _HELD:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(parsed, "lang string, chunk string, shared int, n bigint").groupBy("lang", "chunk", "shared").agg(F.sum("n").alias("n"))


def _count(chunks: pa.RecordBatch, sizes: Sequence[int], known: bytes | None) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, size, n) of the phrases that begin in some chunks.

    With a filter, only those whose phrases of one word less pass it.
    """
    split = pc.split_pattern(chunks["chunk"], " ")
    lengths = pc.list_value_length(split).to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(row))  # words from each one to the end of its chunk
    words, langs = pc.list_flatten(split).dictionary_encode(), chunks["lang"].dictionary_encode()
    word, lang = words.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)[row]
    begins, n = left > chunks["shared"].to_numpy()[row], chunks["n"].to_numpy()[row]
    for size in sizes:
        at = np.flatnonzero(begins & (left >= size))
        if known is not None:
            crc = [np.array([zlib.crc32(x.encode()) for x in d.dictionary.to_pylist()], np.int64) for d in (langs, words)]
            inner = np.flatnonzero(left >= size - 1)
            value = crc[0][lang[inner]]
            for k in range(size - 1):
                value = filters.chained(value, crc[1][word[inner + k]])
            passed = np.zeros(len(word) + 1, bool)
            passed[inner] = filters.has(known, value)
            at = at[passed[at] & passed[at + 1]]
        if not len(at):
            continue
        key = lang[at]
        for k in range(size):
            _, first, key = np.unique(key * len(words.dictionary) + word[at + k], return_index=True, return_inverse=True)
        found = at[first]
        phrase = pc.binary_join_element_wise(*(words.dictionary.take(pa.array(word[found + k])) for k in range(size)), " ")
        total = np.bincount(key, n[at]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[found])), phrase, pa.array(np.full(len(found), size, np.int32)), pa.array(total)],
                                         names=["lang", "phrase", "size", "n"])


def frequent_phrases(dictionary: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of up to LONGEST words with ``min_count`` occurrences."""
    spark, written = dictionary.sparkSession, []

    def write(sizes: Sequence[int], known: Broadcast | None = None) -> None:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunks in text.gathered(batches, "chunk"):
                yield from _count(chunks, sizes, known and known.value)

        counts = dictionary.mapInArrow(count, "lang string, phrase string, size int, n bigint").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
        written.append(fresh_dir(spark, "phrases", "frequent"))
        counts.where(F.col("n") >= min_count).write.parquet(written[-1])

    write((1, 2))
    for size in range(3, LONGEST + 1):
        inner = spark.read.parquet(written[-1]).where(F.col("size") == size - 1)
        value = F.aggregate(F.split("phrase", " "), F.crc32("lang"), lambda h, word: filters.chained(h, F.crc32(word)))
        write((size,), spark.sparkContext.broadcast(filters.to_array(filters.build(inner.select(value.alias("h")))).tobytes()))
    return spark.read.parquet(*written)


def _words(phrase: Column, first: int, n: int) -> Column:
    """So many words of a phrase, from a place on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, cut) of phrases of two words or more; the cut has score, k, l and r.

    The counts (lang, phrase, size, a) hold all parts of a phrase.
    """
    found = counts.where("size > 1")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", _words(F.col("phrase"), 1, F.col("k")).alias("left"), _words(F.col("phrase"), F.col("k") + 1, F.col("size")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    # decimals of 38 digits hold the products, which may pass 64 bits
    exact = "cast({} as decimal(38,0))".format
    score = F.expr(f"{_SCALE} * {exact('a')} * {exact('a')} div ({exact('l')} * {exact('r')})")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Reads lang and text.  A phrase that occurs a times falls into two parts with
    l and r occurrences, at the cut where a * a / (l * r) is lowest; the score
    is this share in millionths.  n is the number of words of the language.  Ties go to
    the more frequent phrase, then to the first in byte order.  Phrases that mostly
    occur within one longer phrase are left out.  Null and empty texts hold no
    phrases; a null language is UNKNOWN; repeated rows count as often as they occur.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "phrases", "chunks")
    chunk_dictionary(docs).write.option("compression", "zstd").parquet(path)
    dictionary = spark.read.parquet(path)
    own_words = F.size(F.split("chunk", " ")) - F.col("shared")
    totals = dictionary.groupBy("lang").agg(F.sum(own_words * F.col("n")).alias("total"))
    counts = frequent_phrases(dictionary, min_count).select("lang", "phrase", "size", F.col("n").alias("a"))

    scored, found = scored_phrases(counts), counts.where("size > 2")
    inside = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: _words(F.col("phrase"), at, n)))))
    longer = found.select("lang", "a", inside.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(text.read(spark, data_dir, "documents"))
