"""Collocations beside brute-force counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from whospoke.llm import filters, phrases


def brute_force(rows, min_count, covered, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for x, a in f.items():
            if len(x) > 1 and a >= min_count:
                score, k = min((1_000_000 * a * a // (f[x[:k]] * f[x[k:]]), k) for k in range(1, len(x)))
                longer = [n for y, n in f.items() if len(y) == 3 and len(x) == 2 and n >= min_count and x in (y[:2], y[1:])]
                if not any(100 * n >= covered * a for n in longer):
                    found.append((-score, -a, " ".join(x).encode(), f[x[:k]], f[x[k:]]))
        out += [(lang, rank, x.decode(), -a, l, r, total[lang], -score) for rank, (score, a, x, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    pick, rows = random.Random(8), []
    words = [f"W{i}" for i in range(60)] + ["é", "É", "\x1c", "a\xa0b"]
    passage = " ".join(pick.choices(words, k=40))
    for i in range(300):  # made-up texts with common words, shared passages and odd white space
        text = "".join(pick.choice(words[:pick.choice((5, 64))]) + pick.choice("       \t\t,.\n\v") for _ in range(pick.randint(0, 80)))
        rows.append((text + passage * (i % 3 == 0), pick.choice(("en", "en", "de", None))))
    rows += [(None, "en"), ("", "fr"), ("! ?", None), ("so on " * 5000, "en")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string")
    for min_count, top in ((10, 2000), (3, 7)):
        found = phrases.collocations(docs, min_count, 50, top).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, min_count, 50, top)


def test_products_beyond_64_bits_stay_exact(spark):
    a, l, r = 3_000_000_019, 3_000_000_021, 4_000_000_007
    counts = spark.createDataFrame([("en", "a", 1, l), ("en", "b", 1, r), ("en", "a b", 2, a)], "lang string, phrase string, size int, a bigint")
    assert phrases.scored_phrases(counts).first()["cut"]["score"] == 1_000_000 * a * a // (l * r)


def test_no_texts_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_filters_let_all_partners_pass(spark):
    rows = spark.range(-500, 500, 1)
    built = filters.build(rows.where("id % 5 = 0"))
    assert {r["id"] for r in filters.may_match(rows, rows["id"], built).collect()} == set(range(-500, 500, 5))
    assert np.flatnonzero(filters.has(filters.to_array(built).tobytes(), np.arange(500))).tolist() == list(range(0, 500, 5))
