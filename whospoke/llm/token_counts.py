"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word by its end.
For each end the best path's score and number of pieces are carried on; nothing
else is kept.  Ties go to the piece that starts first, and a character without a
piece of its own scores 10 below the worst piece and counts as its UTF-8 bytes:
the rules of the unigram model in the ``tokenizers`` library.

Pieces never span words, so a word's count holds wherever it stands, and each
worker remembers the words it has counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.llm import pieces, text

UNKNOWN_PENALTY = 10.0


def word_counter(vocabulary: pieces.Vocabulary) -> Callable[[str], int]:
    """A function that counts the pieces on the best path through one word."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    single = {piece for piece in vocabulary.scores if len(piece) == 1}
    unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        word = word.replace(" ", pieces.SPACE)
        best: list[float | None] = [None] * (len(word) + 1)
        best[0] = 0.0
        tokens = [0] * (len(word) + 1)
        done = 0  # ends up to here are settled

        def settle(end: int) -> None:
            # a character without a piece of its own may also stand alone, as bytes
            for i in range(done, end):
                if word[i] not in single and (best[i + 1] is None or best[i] + unknown > best[i + 1]):
                    best[i + 1], tokens[i + 1] = best[i] + unknown, tokens[i] + len(word[i].encode())

        known = single.issuperset(word)
        for last, (length, score) in automaton.iter(word):
            if not known and last > done:
                settle(last)
                done = last
            start, end = last + 1 - length, last + 1
            score += best[start]
            if best[end] is None or score > best[end]:
                best[end], tokens[end] = score, tokens[start] + 1
        settle(len(word))
        return tokens[-1]

    return count


def text_counter(vocabulary: pieces.Vocabulary) -> Callable[[str | None], int]:
    """A function that counts the tokens of whole texts; 0 for a null or empty one."""
    count, seen = word_counter(vocabulary), {}

    def total(value: str | None) -> int:
        if not value:
            return 0
        n = 0
        for unit in pieces.UNITS(" " + value.replace(pieces.SPACE, " ")):
            known = seen.get(unit)
            if known is None:
                if len(seen) >= pieces.REMEMBERED:
                    seen.clear()
                known = seen[unit] = count(unit)
            n += known
        return n

    return total


def count_tokens(docs: DataFrame, model_file: str, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` as ``name``, which replaces a column of that name.

    A null or empty text has none.  Equal texts have equal counts; texts of any
    length take memory in proportion to their longest word.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces.load(model_file)))

    @F.pandas_udf("bigint")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        total = text_counter(pieces.Vocabulary(*vocabulary.value))
        for batch in texts:
            yield pd.Series([total(x) for x in batch], dtype="int64")

    return docs.withColumn(name, n_tokens("text"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens and characters of every document."""
    docs = text.read(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"))
    return count_tokens(docs, pieces.default_model()).drop("text")
