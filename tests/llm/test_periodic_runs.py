"""Periodic runs beside a brute-force search, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from whospoke.llm import periodic_runs


def brute_force(words):
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_brute_force():
    pick = random.Random(7)
    for _ in range(1500):
        words = []
        while len(words) < pick.choice((3, 20, 90)):  # made-up words: repeated passages between random ones
            words += [pick.randrange(pick.choice((1, 2, 4)) + 1) for _ in range(pick.randint(1, 9))] * pick.choice((1, 1, 3, 4, 5, 9))
        runs = periodic_runs.find_runs(np.array(words))
        assert [tuple(r) for r in runs.tolist()] == sorted(brute_force(words), key=lambda r: (r[0], r[2]))


def test_each_row_is_marked_on_its_own(spark):
    rows = [(1, "a b " * 5, 1), (2, "a b\v" * 3 + " c", 2), (3, None, 3), (4, "", 4), (5, " ", 5), (1, "a b " * 5, 1), (6, "x " + "la " * 30_000 + "y", 6), (None, "1 1 1 1 1 1\n2", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int").coalesce(1)
    marked = periodic_runs.mark_runs(docs.drop("runs"))
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in marked.collect()]
    assert found == [(1, 10, [(0, 10, 2)], "a b"), (2, 7, [], "a b a b a b c"), (3, 0, [], ""), (4, 0, [], ""), (5, 0, [], ""),
                     (1, 10, [(0, 10, 2)], "a b"), (6, 30_002, [(1, 30_000, 1)], "x la y"), (None, 7, [(0, 6, 1)], "1 2")]
    first = periodic_runs.summarise_runs(marked).first()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (1, 0, 10, 2, 5000)
    assert periodic_runs.mark_runs(docs.where("false")).count() == 0
