"""SentencePiece BPE encoding with seeded merge-dropout, and decoding.

An agenda holds the candidate merges of a word, best score first.  A hash of the
word's key and the number of turns before decides whether a candidate is skipped
when its turn comes.  Document, copy and the word's position make up the key, so
each occurrence of a word is segmented on its own, while reruns and retried
tasks give the same ids.  Without dropout the ids are those of the SentencePiece library.

Characters outside the vocabulary are written as byte pieces, as is a literal
U+2581, which would else decode to a space.  So every text decodes to itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whospoke.llm import pieces, text

DROPOUT = 0.1
_NEVER = 1 << 40
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _skips(keys: np.ndarray, turn: np.ndarray, dropout: float) -> np.ndarray:
    """Whether words with these keys skip the merge whose turn it is."""
    return _mix(keys + (turn + np.uint64(1)) * _STEP) >> np.uint64(48) < round(dropout * 65536)


class Merges:
    """Which two pieces merge into which, as sorted pairs of ids."""

    def __init__(self, vocabulary: pieces.Vocabulary):
        ids = vocabulary.ids
        pairs = sorted((ids[p[:at]] << 32 | ids[p[at:]], i) for p, i in ids.items() for at in range(1, len(p)) if p[:at] in ids and p[at:] in ids)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # pieces in the order in which they merge: the best score first
        order = np.argsort([-vocabulary.scores[p] for p in ids], kind="stable")
        self.rank = np.full(len(vocabulary.surface) + 1, _NEVER, np.int64)
        self.rank[np.fromiter(ids.values(), np.int64)[order]] = np.arange(len(ids))
        # the symbol of each character: its piece, or a number below -1 that names it
        self.single = -2 - np.arange(0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        self.single[ord(" ")] = self.single[ord(pieces.SPACE)]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What the pieces merge into; -1, with rank _NEVER, for nothing."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.merged[at], -1)


def encode_words(words: Sequence[str], keys: np.ndarray, vocabulary: pieces.Vocabulary, merges: Merges, dropout: float) -> tuple[list[bytes], np.ndarray]:
    """Ids of each word, as bytes of 32-bit numbers, and how many turns it had; many words take their next merge at once.

    The agenda is an array with the candidate merge of each symbol and the one
    behind it.  In every round each word takes its best candidates, which are all
    places of one merge: each is merged, or skipped and taken off until a
    neighbour changes.
    """
    out, turns = [b""] * len(words), np.zeros(len(words), np.int64)
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    literal = np.fromiter((w == pieces.SPACE for w in words), bool, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    symbol = merges.single[chars]
    symbol[literal[word]] = -2 - ord(pieces.SPACE)

    def candidates(at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(word) - 1)
        return np.where((at < after) & (word[at] == word[after]), merges.of(symbol[at], symbol[after]), -1)

    merge = candidates(np.arange(len(word)))
    while len(word):
        rank = merges.rank[merge]
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        best = np.minimum.reduceat(rank, starts)
        ended = np.repeat(best == _NEVER, sizes)
        if ended.any():
            _write(out, word[ended], symbol[ended], vocabulary)
            word, symbol, merge, rank = (x[~ended] for x in (word, symbol, merge, rank))
            best, sizes = best[best != _NEVER], sizes[best != _NEVER]
            if not len(word):
                break
        at = np.flatnonzero(rank == np.repeat(best, sizes))
        asking = word[at]
        first = np.flatnonzero(np.r_[True, asking[1:] != asking[:-1]])
        taken = np.diff(np.r_[first, len(at)])
        before = turns[asking[first]]
        turns[asking[first]] += taken
        if dropout:
            turn = np.repeat(before - first, taken) + np.arange(len(at))
            skipped = _skips(keys[asking], turn.astype(np.uint64), dropout)
            merge[at[skipped]] = -1
            at = at[~skipped]
        # of candidates that overlap, as in "aaaa", every other one from the left
        runs = np.flatnonzero(np.r_[True, np.diff(at) != 1]) if len(at) else at
        at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.r_[runs, len(at)]))) % 2 == 0]
        symbol[at] = merge[at]
        stays = np.ones(len(word), bool)
        stays[at + 1] = False
        at = at - np.arange(len(at))  # one symbol has gone for each merge before
        word, symbol, merge = (x[stays] for x in (word, symbol, merge))
        near = np.r_[at, at[at > 0] - 1]
        merge[near] = candidates(near)
    return out, turns


def _write(out: list[bytes], word: np.ndarray, symbol: np.ndarray, vocabulary: pieces.Vocabulary) -> None:
    """Store the ids of ended words, with characters outside the vocabulary as byte pieces."""
    if (symbol < 0).any():
        spelled = [[s] if s >= 0 else [vocabulary.byte_ids[b] for b in chr(-2 - s).encode()] for s in symbol.tolist()]
        word, symbol = np.repeat(word, list(map(len, spelled))), np.array([i for x in spelled for i in x])
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    ids = symbol.astype(np.int32).tobytes()
    for w, a, b in zip(word[starts].tolist(), (starts * 4).tolist(), np.r_[starts[1:] * 4, len(ids)].tolist(), strict=True):
        out[w] = ids[a:b]


class TextEncoder:
    """Encodes texts; remembers each word's ids without dropout, and its number of turns.

    An occurrence that skips none of those turns has these ids.  The others are
    encoded anew each time, so that memory grows with the different words only.
    """

    def __init__(self, vocabulary: pieces.Vocabulary, dropout: float = DROPOUT, seed: int = 0):
        self.vocabulary, self.merges, self.dropout = vocabulary, Merges(vocabulary), dropout
        self.seed = np.random.default_rng(seed).integers(1 << 62, dtype=np.uint64)
        self.seen: dict[str, tuple[bytes, int]] = {}

    def encode(self, texts: Sequence[str | None], keys: Sequence[int]) -> list[np.ndarray]:
        """Ids of each text; each of its words draws by the text's key and its own position.

        A null or empty text has no ids.
        """
        if len(self.seen) >= pieces.REMEMBERED:
            self.seen = {}
        units = [pieces.UNITS(" " + x) if x else [] for x in texts]
        words, sizes = list(chain.from_iterable(units)), np.fromiter(map(len, units), np.int64, len(units))
        ends = np.cumsum(sizes)
        if new := [w for w in set(words) if w not in self.seen]:
            ids, turns = encode_words(new, np.zeros(len(new), np.uint64), self.vocabulary, self.merges, 0.0)
            self.seen.update(zip(new, zip(ids, turns.tolist(), strict=True), strict=True))
        plain = list(map(self.seen.__getitem__, words))
        found = [ids for ids, _ in plain]
        if round(self.dropout * 65536):
            position = (np.arange(len(words)) - np.repeat(ends - sizes, sizes)).astype(np.uint64)
            own = _mix(np.repeat(_mix(np.array(keys, np.int64).view(np.uint64) ^ self.seed), sizes) + position * _STEP)
            varied = self._skipping(own, np.fromiter((n for _, n in plain), np.int64, len(plain)))
            ids, _ = encode_words([words[i] for i in varied.tolist()], own[varied], self.vocabulary, self.merges, self.dropout)
            for i, x in zip(varied.tolist(), ids, strict=True):
                found[i] = x
        return [np.frombuffer(b"".join(found[end - n:end]), np.int32) for end, n in zip(ends.tolist(), sizes.tolist(), strict=True)]

    def _skipping(self, own: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Places of the words that skip at least one of so many turns."""
        left, out = np.flatnonzero(turns), []
        turn = 0
        while len(left):
            skips = _skips(own[left], np.array([turn], np.uint64), self.dropout)
            out.append(left[skips])
            turn += 1
            left = left[~skips]
            left = left[turns[left] > turn]
        return np.sort(np.concatenate(out)) if out else left


def decode(ids: np.ndarray, surface: list[bytes]) -> str:
    """The text of some ids, without the space that encoding puts before it."""
    return b"".join([surface[i] for i in ids.tolist()]).decode()[1:]


def encode_texts(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",), dropout: float = DROPOUT,
                 seed: int = 0, copy: str | None = None) -> DataFrame:
    """The ``keep`` columns with ``ids`` and ``lossless``: whether the ids decode to the text.

    Reads text, and doc_id and the column ``copy``, if named, to vary the ids
    between documents and between copies of one.  A null or empty text has no
    ids.  Rows with equal doc_id, copy and text get equal ids.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces.load(model_file)))
    schema = T.StructType([*docs.select(*keep).schema, T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("lossless", T.BooleanType())])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces.Vocabulary(*vocabulary.value)
        encoder, surface = TextEncoder(known, dropout, seed), known.surface
        for batch in text.slices(batches, "_text"):
            texts = batch["_text"].to_pylist()
            ids = encoder.encode(texts, batch["_key"].to_pylist())
            lossless = [decode(i, surface) == (x or "") for i, x in zip(ids, texts, strict=True)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*(batch[i] for i in range(len(keep))), lists, pa.array(lossless)], names=schema.names)

    key = F.xxhash64("doc_id", *([copy] if copy else []))
    return docs.select(*keep, F.col("text").alias("_text"), key.alias("_key")).mapInArrow(encode_batches, schema)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Varied token ids of every document, with the check that they decode to its text."""
    docs = text.read(spark, data_dir, "documents")
    return encode_texts(docs, pieces.default_model()).select("doc_id", F.size("ids").alias("n_ids"), "ids", "lossless")
