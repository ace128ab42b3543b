"""Modified Kneser-Ney models over the characters of words, counted by Spark.

A model holds the n-grams of ORDER characters inside words, with spaces around
each word, for one or more groups of texts (languages, or a target and its
background) that share one vocabulary.  Tasks first sum up the words of their
own rows, then the n-grams of those words, so that only n-gram counts are
shuffled.

The estimates go into arrays sorted by key, one for each order.  A key has 64
bits, so that each n-gram has its own and unseen ones are known as such; the
arrays, and what is broadcast, grow with the number of different n-grams.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whospoke.llm.text import slices
from whospoke.session import checkpoint

ORDER = 5
_HELD = 300_000  # distinct words that a task sums up before it passes their n-grams on
_CUT = 50_000    # words that are cut into n-grams at once, which takes some hundred bytes a word
TEXTS = 2_000    # texts whose new words are worked out at once
_GRAMS = "part string, gram string, n bigint"


def split(text: str | None) -> list[bytes]:
    """Words: runs of characters other than the space and the ASCII controls tab to return."""
    return text.encode().split() if text else []


def _padded(words: Sequence[bytes]) -> tuple[str, np.ndarray, np.ndarray]:
    """All words with spaces around them, their characters, and where an n-gram ends."""
    pad = b" " * (ORDER - 1)
    joined = (pad + (b" " + pad).join(words) + b" ").decode()
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero((codes[1:] != 32) | (codes[:-1] != 32)) + 1
    return joined, codes.astype(np.uint64), ends


def _keys(codes: np.ndarray, ends: np.ndarray, order: int, part: str, skip_last: bool = False) -> np.ndarray:
    """Keys of the n-grams (or of their contexts) of one group of texts."""
    key = np.full(len(ends), zlib.crc32(part.encode()), np.uint64)
    for back in range(int(skip_last), order):
        key = (key ^ codes[ends - back]) * np.uint64(0xFF51AFD7ED558CCD)
        key ^= key >> np.uint64(32)
    return key


def cut_words(part: str, counts: Counter) -> Iterator[pa.RecordBatch]:
    """(part, gram, n) of counted words, for _CUT of them at a time."""
    for some in batched(counts.items(), _CUT):
        words, times = zip(*some, strict=True)
        joined, codes, ends = _padded(words)
        key = np.zeros(len(ends), np.uint64)
        for back in range(ORDER):
            key = (key ^ codes[ends - back]) * np.uint64(0xFF51AFD7ED558CCD)
            key ^= key >> np.uint64(32)
        lengths = np.diff(np.flatnonzero(np.r_[True, (codes[ends] == 32)[:-1], True]))
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
        n = np.bincount(group, weights=np.repeat(np.array(times), lengths)).astype(np.int64)
        grams = [joined[i - ORDER + 1:i + 1] for i in ends[first].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(n)), pa.array(grams), pa.array(n)], names=["part", "gram", "n"])


def gram_counts(texts: DataFrame) -> DataFrame:
    """(part, gram, n) over all words of the string columns (part, text)."""
    def counted(words: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for part, counts in words.items():
            yield from cut_words(part, counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in slices(batches, "text"):
            for part, text in zip(batch["part"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if found := split(text):
                    words[part].update(found)
                    if sum(map(len, words.values())) >= _HELD:
                        yield from counted(words)
                        words.clear()
        yield from counted(words)

    return texts.select("part", "text").mapInArrow(count, _GRAMS).groupBy("part", "gram").agg(F.sum("n").alias("n"))


def estimate(counts: DataFrame) -> DataFrame:
    """Modified Kneser-Ney estimates: (part, order, gram, n, p, weight, total).

    The weight and total count of a context stand in the row of its first gram
    only; the total is null in the others.

    The highest order uses the counts, lower ones the number of different
    characters in front, or the counts where only a word's start can be in front.  Each order has discounts for counts of 1, 2 and more,
    from the numbers of n-grams seen once to four times.  Where too few are seen
    for that, the discounts are 0.5, 1 and 1.5.
    """
    tables = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        gram = F.substring("gram", 2, order)
        in_front = F.when(gram.startswith(" ") & F.lit(order > 1), F.sum("n")).otherwise(F.count(F.lit(1)))
        tables[order] = tables[order + 1].groupBy("part", gram.alias("gram")).agg(in_front.alias("n"))
    # all groups share one vocabulary: what any of them has seen, and one unseen character
    base = tables[1].select(F.lit(1.0) / (F.countDistinct("gram") + 1))
    lower, out = None, None
    for order in range(1, ORDER + 1):
        table, seen = tables[order], [F.sum(F.when(F.col("n") == k, 1).otherwise(0)).cast("double") for k in range(1, 5)]
        n1, n2, n3, n4 = seen
        y = n1 / (n1 + 2 * n2)
        enough = (n1 > 0) & (n2 > 0) & (n3 > 0) & (n4 > 0)

        def discount(k: int, low: Any, high: Any, y: Any = y, enough: Any = enough) -> Any:
            value = k - (k + 1) * y * high / low
            return F.when(enough & (value > 0), value).otherwise(0.5 * k).alias(f"d{k}")

        cuts = table.groupBy("part").agg(discount(1, n1, n2), discount(2, n2, n3), discount(3, n3, n4))
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        held = table.join(F.broadcast(cuts), "part").withColumn("cut", cut).withColumn("context", F.substring("gram", 1, order - 1))
        same = Window.partitionBy("part", "context")
        held = held.withColumns({"total": F.sum("n").over(same), "saved": F.sum("cut").over(same), "first": F.min("gram").over(same)})
        held = held.withColumn("weight", F.col("saved") / F.col("total"))
        if lower is None:
            below = held.crossJoin(F.broadcast(base.toDF("below")))
        else:
            below = held.join(lower.select("part", F.col("gram").alias("suffix"), F.col("p").alias("below")),
                              (held["gram"].substr(2, order - 1) == F.col("suffix")) & (held["part"] == lower["part"])).drop(lower["part"])
        lower = checkpoint(below.select(
            "part", F.lit(order).alias("order"), "gram", "n",
            ((F.col("n") - F.col("cut")) / F.col("total") + F.col("weight") * F.col("below")).alias("p"),
            "weight", F.when(F.col("first") == F.col("gram"), F.col("total")).alias("total")))
        out = lower if out is None else out.union(lower)
    return out


def hash_arrays(estimates: DataFrame) -> dict[Any, Any]:
    """The model: for each order sorted keys with log2 probabilities, and with context weights."""
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for (part, order), grams in rows.groupby(["part", "order"]):
                for context, x, value, n in ((False, grams, "p", "n"), (True, grams[grams["total"].notna()], "weight", "total")):
                    codes = np.frombuffer("".join(x["gram"]).encode("utf-32-le"), np.uint32).astype(np.uint64)
                    keys = _keys(codes, np.arange(1, len(x) + 1) * order - 1, order, part, skip_last=context)
                    yield pd.DataFrame({"place": 2 * order + context, "key": keys.view(np.int64), "value": np.log2(x[value]), "n": x[n].astype("int64")})

    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    few = estimates.coalesce(estimates.sparkSession.sparkContext.defaultParallelism)  # so that tasks sum up more before the shuffle
    rows = few.mapInPandas(keyed, "place int, key bigint, value double, n bigint").groupBy("place", "key").agg(mean.cast("float").alias("value")).toArrow()
    place, key, value = (rows[c].to_numpy() for c in ("place", "key", "value"))
    key, model = key.view(np.uint64), {}
    for n in range(1, ORDER + 1):
        for context in (False, True):
            at = np.flatnonzero(place == 2 * n + context)
            at = at[np.argsort(key[at])]
            model[n, context] = key[at], value[at]
    least = estimates.where("order = 1").agg(F.countDistinct("gram")).first()[0]
    return model | {"unseen": -np.log2(least + 1.0)}


def _look_up(model: dict[Any, Any], order: int, context: bool, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of some keys, and which of them the model has."""
    known, values = model[order, context]
    if not len(known):
        return np.zeros(len(keys), np.float32), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return values[at], known[at] == keys


def word_bits(model: dict[Any, Any], part: str, words: list[bytes]) -> np.ndarray:
    """Bits that each word, with the space behind it, takes under one group's model."""
    if not words:
        return np.zeros(0)
    _, codes, ends = _padded(words)
    bits, left = np.zeros(len(ends)), np.arange(len(ends))
    for order in range(ORDER, 0, -1):
        value, found = _look_up(model, order, False, _keys(codes, ends[left], order, part))
        bits[left[found]] -= value[found]
        left = left[~found]
        if not len(left):
            break
        weight, known = _look_up(model, order, True, _keys(codes, ends[left], order, part, skip_last=True))
        bits[left] -= np.where(known, weight, 0)
    else:
        bits[left] -= model["unseen"]
    starts = np.r_[0, np.flatnonzero(codes[ends] == 32)[:-1] + 1]
    return np.add.reduceat(bits, starts)


class WordBits(dict):
    """Remembered bits of words under one group's model."""

    def __init__(self, model: dict[Any, Any], part: str):
        self.model, self.part = model, part

    def learn(self, texts: Sequence[Sequence[bytes]]) -> None:
        """Work out the words of some texts that aren't known yet, all at once."""
        if len(self) >= _HELD:
            self.clear()
        if new := [w for w in set().union(*texts) if w not in self]:
            self.update(zip(new, word_bits(self.model, self.part, new).tolist(), strict=True))

    def of(self, words: Sequence[bytes]) -> float:
        """Bits that some learned words take together."""
        return sum(map(self.__getitem__, words))
