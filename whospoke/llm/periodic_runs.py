"""Periodic runs of words, found with a dictionary of basic factors.

A run is a stretch of words that repeats with some smallest period, at least
REPEATS times and over at least MIN_LENGTH words, and that no neighbouring word
extends.  Generated text that has got stuck and copied lists consist of them.

Every stretch of 1, 2, 4, ... words gets a number, equal for equal stretches; the
numbers of one length come from pairs of those of half the length.  Three
occurrences in equal steps of at most twice their length propose the step as a
period.  The same numbers then tell how far each proposal extends, and
proposals that grow into the same run count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whospoke.llm import text

REPEATS = 4
MIN_LENGTH = 6
_BLANKS = "[ \t\n\v\f\r]+"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each pair, equal for equal pairs."""
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the numbers of the stretches of so many words, by their start.

    It ends where no stretch occurs twice, or where none fits in any more.
    """
    out = [words]
    while (n := len(out[-1]) - (1 << len(out) - 1)) > 0:
        last = out[-1]
        out.append(_numbered(last[:n], last[-n:]))
        if int(out[-1].max()) == n - 1:
            break
    return out


def _extension(factors: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from places a and b on, or before them; a lies before b."""
    a, b = a.copy(), b.copy()
    begin = a.copy()

    def step(level: int, active: np.ndarray) -> np.ndarray:
        names, size = factors[level], 1 << level
        x, y = (a[active], b[active]) if forward else (a[active] - size, b[active] - size)
        inside = (y < len(names)) if forward else (x >= 0)
        active, x, y = active[inside], x[inside], y[inside]
        active = active[names[x] == names[y]]
        a[active] += size if forward else -size
        b[active] += size if forward else -size
        return active

    active = np.arange(len(a))
    while len(active):  # the longest stretches may agree more than once
        active = step(len(factors) - 1, active)
    for level in range(len(factors) - 2, -1, -1):
        step(level, np.arange(len(a)))
    return np.abs(a - begin)


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs of a sequence of numbers, by start and period."""
    none = np.zeros((0, 3), np.int64)
    if len(words) < MIN_LENGTH:
        return none
    factors, found = basic_factors(np.unique(words, return_inverse=True)[1]), []
    for level, names in enumerate(factors):
        order = np.argsort(names, kind="stable")
        near = np.diff(order)
        near[(names[order[1:]] != names[order[:-1]]) | (near > 2 << level)] = 0
        step = np.zeros(len(names) + (2 << level), np.int64)  # to the next occurrence, if it lies near
        step[order[:-1]] = near
        at = np.flatnonzero(step[:len(names)])
        at = at[step[at + step[at]] == step[at]]
        # neighbours with equal steps lie in the same run
        at = at[np.r_[True, (np.diff(at) > 1) | (np.diff(step[at]) != 0)][:len(at)]]
        found.append(np.stack([at, step[at]], 1))
    proposed = np.concatenate(found)
    if not len(proposed):
        return none
    at, period = proposed.T
    start = at - _extension(factors, at, at + period, forward=False)
    end = at + period + _extension(factors, at, at + period, forward=True)
    long = end - start >= np.maximum(MIN_LENGTH, REPEATS * period)
    runs = np.unique(np.stack([start, end - start, period], 1)[long], axis=0)
    # a run also repeats with multiples of its period; sorted rows have the smallest first
    smallest = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of n words lie in no run behind its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def mark_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with n_words, ``runs`` and ``collapsed``.

    ``collapsed`` has the words outside runs and each run's first period, joined
    by single spaces.  A null or empty text has no words or runs.  Each row
    is worked on alone, so repeated rows get equal results.
    """
    schema = T.StructType([*docs.select(*keep).schema, *T.StructType.fromDDL(
        "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "_text"):
            split = pc.split_pattern_regex(pc.fill_null(batch["_text"], ""), _BLANKS)
            sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
            words = pc.list_flatten(split)
            filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)[filled]
            words = words.filter(pa.array(filled))
            n = np.bincount(row, minlength=len(sizes))
            begin = np.cumsum(n) - n
            # words of different rows are different, so no run goes across their border
            numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            runs = find_runs(numbers * len(sizes) + row)
            of = row[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
            stays = _kept(len(row), runs)
            place = np.cumsum(np.r_[0, np.bincount(row[stays], minlength=len(sizes))]).astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(place), words.filter(pa.array(stays))), " ")
            ends = np.cumsum(np.r_[0, np.bincount(of, minlength=len(sizes))]).astype(np.int32)
            fields = [pa.array(x) for x in (runs[:, 0] - begin[of], runs[:, 1], runs[:, 2])]
            found = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([*(batch[i] for i in range(len(keep))), pa.array(n), found, collapsed], names=schema.names)

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(mark, schema)


def summarise_runs(marked: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    def ranked(r: Column) -> Column:
        return F.struct((-r["length"]).alias("first"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))

    def line(r: Column) -> Column:
        return F.concat(F.concat_ws(",", *(r[x].cast("string") for x in ("start", "length", "period"))), F.lit("\n"))

    listed = F.array_join(F.transform("runs", line), "")
    out = marked.withColumn("_longest", F.array_min(F.transform("runs", ranked)))
    start, period, length = (F.col("_longest")[f] for f in ("start", "period", "length"))
    return out.select(
        *keep, F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
