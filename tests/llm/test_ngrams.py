"""N-gram models beside a brute-force model, and scores of texts under them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log2

import pytest

from whospoke.llm import domain_scores, ngrams


def plain_model(texts):
    """A function that gives the bits of a word under a modified Kneser-Ney model of some texts of each group."""
    tables = {5: defaultdict(Counter)}
    for part, text in texts:
        for word in text.split():
            padded = "    " + word + " "
            tables[5][part].update(padded[i:i + 5] for i in range(len(word) + 1))
    for order in (4, 3, 2, 1):
        tables[order] = {part: Counter() for part in tables[5]}
        for part, grams in tables[order + 1].items():
            for gram, n in grams.items():  # only a word's start can stand before a leading space
                tables[order][part][gram[1:]] += n if order > 1 and gram[1] == " " else 1
    base = 1 / (len({g for grams in tables[1].values() for g in grams}) + 1)

    def probability(part, gram):
        if not gram:
            return base
        grams = tables[len(gram)][part]
        below, seen = probability(part, gram[1:]), Counter(grams.values())
        cuts = [0, 0.5, 1.0, 1.5]
        if all(seen[k] for k in (1, 2, 3, 4)):
            y = seen[1] / (seen[1] + 2 * seen[2])
            cuts = [0, *((k - (k + 1) * y * seen[k + 1] / seen[k]) for k in (1, 2, 3))]
            cuts = [c if c > 0 else 0.5 * k for k, c in enumerate(cuts)]
        same = [n for g, n in grams.items() if g[:-1] == gram[:-1]]
        if not same:
            return below
        return (grams[gram] - cuts[min(grams[gram], 3)] + sum(cuts[min(n, 3)] for n in same) * below) / sum(same)

    return lambda part, word: -sum(log2(probability(part, ("    " + word + " ")[i:i + 5])) for i in range(len(word) + 1))


def made_up_texts(seed, n, letters):
    pick = random.Random(seed)
    return [" ".join("".join(pick.choices(letters, k=pick.randint(1, 6))) for _ in range(30)) for _ in range(n)]


def test_word_bits_match_a_plain_model(spark):
    texts = [("a", x) for x in made_up_texts(1, 12, "abcdé")] + [("b", x) for x in made_up_texts(2, 5, "cdeo")]
    model = ngrams.hash_arrays(ngrams.estimate(ngrams.gram_counts(spark.createDataFrame(texts, "part string, text string"))))
    bits = plain_model(texts)
    for part in ("a", "b"):
        words = [*{w for x, text in texts if x == part for w in text.split()}, "dodo", "日本abc", "x"]
        assert ngrams.word_bits(model, part, [w.encode() for w in words]).tolist() == pytest.approx([bits(part, w) for w in words], rel=1e-5)


def test_few_words_are_cut_into_ngrams_at_once(monkeypatch):
    words = Counter({b"abab": 2, b"ab": 3, b"cab": 1, b"b": 5, b"ba": 1})

    def total():
        batches = list(ngrams.cut_words("x", words))
        return len(batches), sum((Counter(dict(zip(b["gram"].to_pylist(), b["n"].to_pylist(), strict=True))) for b in batches), Counter())

    at_once = total()
    monkeypatch.setattr(ngrams, "_CUT", 2)
    assert at_once[0] == 1 and total() == (3, at_once[1])


def test_models_tell_texts_apart(spark):
    target = spark.createDataFrame([("banana cabana " * 40,), (None,)], "text string")
    other = spark.createDataFrame([("zyx wvu tsr " * 40,), ("banana",)], "text string")
    docs = spark.createDataFrame([(1, "cabana banana"), (2, "wvu zyx"), (3, None), (1, "cabana banana"), (4, "new")], "doc_id int, text string")
    model = domain_scores.train(target, other)
    score = {r["doc_id"]: r["score"] for r in domain_scores.score(docs, model).collect()}
    assert score[1] < 0 < score[2] and score[3] is None and score[4] is not None
    assert domain_scores.score(docs.where("false"), model).count() == 0
