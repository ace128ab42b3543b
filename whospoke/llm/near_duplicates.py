"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. A document is the set of its word shingles.  Equal sets are one node, so any
   number of copies costs one comparison.
2. MinHash signatures are cut into bands.  Nodes that share a band are
   candidates, but their pairs aren't listed: each node is compared with the
   smallest it shares a band with, then those still apart in a band with a few
   member of its largest component.  Only what is left apart is compared with
   every node of its bands, so that each pair is either compared or known to be
   connected.  The nodes are held in blocks for that, each text once, and the
   ones left apart are sent past them, so that no pairs are listed there either.
3. A candidate pair's signatures are compared batch by batch.  The pair is
   dropped once the probability that it is similar enough, given the matches so
   far, is below ``MISS``.
4. The survivors' full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.llm import text
from whospoke.llm.components import connected_components, extend_components
from whospoke.session import checkpoint

BANDS, ROWS = 36, 6   # a pair of similarity 0.8 shares no band once in 50,000 cases
BATCH = 24            # values of a signature compared at once
MISS = 1e-6           # probability at which a candidate pair is given up
BLOCK_NODES, BLOCK_BYTES = 256, 8 << 20   # nodes and bytes of text that a block holds, on average
_HELD = 50_000        # words whose hashes a task remembers; most others don't come again soon
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SIGNED = "doc_id bigint, n_shingles bigint, set_key binary, signature binary, bands array<bigint>"


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= _HELD:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out


def shingles(value: str | None, width: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = (value or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    out = np.full(n, len(words) if len(words) < width else width, np.uint64)
    for at in range(min(width, len(words))):
        out = (out ^ each[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def minhash(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor the smallest product with any shingle."""
    blocks = (found[at:at + 4096] for at in range(0, len(found), 4096))
    return np.minimum.reduce([(factors[:, None] * block).min(axis=1) for block in blocks])


def sign(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, bands) of every document."""
    factors = np.random.default_rng(7).integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixer = np.random.default_rng(8).integers(1 << 62, size=(BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        hashes = _Hashes()
        for batch in text.slices(batches, "text"):
            sizes, keys, signatures, bands = [], [], [], []
            for value in batch["text"]:
                found = shingles(value.as_py(), width, hashes)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                if not len(found):
                    signatures.append(b"")
                    bands.append([])
                    continue
                least = minhash(found, factors)
                signatures.append((least * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(56)).astype(np.uint8).tobytes())
                parts = ((least.reshape(BANDS, ROWS) >> np.uint64(7)) * mixer).sum(axis=1)
                bands.append((parts ^ parts >> np.uint64(31)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "signature", "bands"])

    return docs.select("doc_id", "text").mapInArrow(signed, _SIGNED)


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """After each batch, the fewest matches at which a pair may still be similar enough.

    Similarities are uniform beforehand; two different values match once in 256.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    match, enough, out = s + (1 - s) / 256, s >= percent / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(match) + (n - m) * np.log1p(-match)
            weight = np.exp(log - log.max())
            if weight[enough].sum() >= miss * weight.sum():
                out.append(m)
                break
    return out


def may_link(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray, percent: int, least: list[int]) -> np.ndarray:
    """Places of the pairs of signatures (rows of x and y) that survive all batches."""
    left = np.flatnonzero(100 * np.minimum(n_x, n_y) >= percent * np.maximum(n_x, n_y))
    matches = np.zeros(len(y), int)
    for k, enough in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches[left] += (x[left, part] == y[left, part]).sum(axis=1)
        left = left[matches[left] >= enough]
    return left


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share enough of all their shingles."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _matrix(signatures: Iterable[bytes], n: int) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(n, BANDS * ROWS)


def verify(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""
    least = least_matches(percent)

    @F.pandas_udf("boolean")
    def possible(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for a, b, n_a, n_b in batches:
            out = np.zeros(len(a), bool)
            out[may_link(_matrix(a, len(a)), _matrix(b, len(b)), n_a.to_numpy(), n_b.to_numpy(), percent, least)] = True
            yield pd.Series(out)

    @F.arrow_udf("boolean")
    def linked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes = _Hashes()
        sets = lru_cache(32)(lambda value: shingles(value, width, hashes))
        for a, b in batches:  # texts are taken out one by one, not copied all at once
            yield pa.array([similar(sets(x.as_py()), sets(y.as_py()), percent) for x, y in zip(a, b, strict=True)], pa.bool_())

    def side(table: DataFrame, end: str) -> DataFrame:
        return table.select(*(F.col(c).alias(end if c == "node" else f"{end}_{c}") for c in table.columns))

    signed = pairs.join(side(nodes, "a"), "a").join(side(nodes, "b"), "b")
    left = signed.where(possible("a_signature", "b_signature", "a_n_shingles", "b_n_shingles")).select("a", "b")
    full = left.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    return full.where(linked("a_text", "b_text")).select("a", "b")


class Block:
    """Nodes held in memory, which others are compared with one after the other."""

    def __init__(self, nodes: list[dict], width: int, percent: int, least: list[int], hashes: dict[bytes, int]):
        self.nodes, self.width, self.percent, self.least, self.hashes = nodes, width, percent, least, hashes
        self.bands = np.array([n["bands"] for n in nodes], np.int64)
        self.signatures = _matrix((n["signature"] for n in nodes), len(nodes))
        self.sizes = np.array([n["n_shingles"] for n in nodes])
        self.components = np.array([n["component"] for n in nodes])
        self.sets: dict[int, np.ndarray] = {}

    def _set(self, at: int) -> np.ndarray:
        if at not in self.sets:
            self.sets[at] = shingles(self.nodes[at]["text"], self.width, self.hashes)
        return self.sets[at]

    def links(self, node: dict) -> Iterator[int]:
        """One similar node of each other component that has some among those that share a band."""
        near = np.flatnonzero((self.bands == np.array(node["bands"])).any(axis=1) & (self.components != node["component"]))
        signature = np.broadcast_to(np.frombuffer(node["signature"], np.uint8), (len(near), BANDS * ROWS))
        left = near[may_link(signature, self.signatures[near], node["n_shingles"], self.sizes[near], self.percent, self.least)]
        if not len(left):
            return
        own, joined = shingles(node["text"], self.width, self.hashes), set()
        for at in left:
            if self.components[at] not in joined and similar(own, self._set(at), self.percent):
                joined.add(self.components[at])
                yield self.nodes[at]["node"]


def search_blocks(placed: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes outside their band's main component and all nodes of their bands.

    ``placed`` has (band, node, component, main), ``nodes`` the signature, bands
    and text of each node.
    """
    members = placed.select("node", "component").distinct()
    held = members.join(nodes, "node").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    block = F.pmod(F.xxhash64("node"), F.lit(1 + max(held["n"] // BLOCK_NODES, held["bytes"] // BLOCK_BYTES))).alias("block")
    asking = (placed.where("component != main").select("band", "node", "component")
              .join(placed.select("band", block).distinct(), "band").select("node", "component", "block").distinct())
    rows = members.select("node", "component", block, F.lit(False).alias("asks")).union(asking.withColumn("asks", F.lit(True)))
    least = least_matches(percent)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, at, waiting, block = _Hashes(), None, [], None
        for batch in text.slices(batches, "text"):
            found = []
            for row in batch.to_pylist():
                if row["block"] != at:
                    at, waiting, block = row["block"], [], None
                if not row["asks"]:
                    waiting.append(row)
                    continue
                block = block or Block(waiting, width, percent, least, hashes)
                found += ((row["node"], other) for other in block.links(row))
            yield pa.RecordBatch.from_arrays([pa.array([link[end] for link in found], pa.int64()) for end in (0, 1)], names=["a", "b"])

    dealt = rows.join(nodes, "node").repartition("block").sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Reads doc_id and text.  Documents are linked if 100 * shared >= percent *
    all of their distinct shingles of ``width`` words, A-Z in lower case.  A
    component is known by its smallest doc_id, the document that is kept.

    A text without words, or null, is linked with nothing.  Rows that repeat a
    doc_id are one document with several texts, so each keeps its row and all
    share a component.  A null doc_id is kept with a null component.
    """
    docs = docs.select("doc_id", "text")
    signed = checkpoint(sign(docs, width))
    some = signed.where("n_shingles > 0 and doc_id is not null")
    sets = checkpoint(some.groupBy("set_key").agg(F.min("doc_id").alias("node")))
    nodes = some.join(sets, "set_key").where("doc_id = node").dropDuplicates(["set_key"])
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    members = checkpoint(buckets.join(shared, "band").select("band", "node", "hub").distinct())
    met = members.select("node").distinct()
    compared = checkpoint(nodes.join(met, "node", "left_semi").select("node", "n_shingles", "signature", "bands"))
    texts = checkpoint(docs.withColumnRenamed("doc_id", "node").join(met, "node", "left_semi"))

    # the sets of a document whose doc_id is repeated belong together
    own = checkpoint(some.join(sets, "set_key").select("doc_id", "node").distinct())
    together = own.join(own.groupBy("doc_id").agg(F.min("node").alias("a")), "doc_id").where("a != node").select("a", F.col("node").alias("b"))
    first = members.groupBy(F.col("node").alias("b")).agg(F.min("hub").alias("a")).where("a != b").select("a", "b")
    links = checkpoint(together.union(verify(first, compared.drop("bands"), texts, width, percent)))
    found = connected_components(links)
    for last in (False, True):
        # the first of these rounds compares the two nodes of a band of two with each other
        least = 3 if last else 2
        placed = members.select("band", "node").join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
        sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("hub"))
        main = sizes.groupBy("band").agg(F.max(F.struct("n", "component", "hub")).alias("largest"), F.sum("n").alias("n")).where(f"largest.n < n and n >= {least}")
        placed = checkpoint(placed.join(main.select("band", F.col("largest.component").alias("main"), F.col("largest.hub").alias("hub")), "band"))
        if last:
            links = search_blocks(placed, compared.join(texts, "node"), width, percent)
        else:
            pairs = placed.where("component != main").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
            links = verify(pairs, compared.drop("bands"), texts, width, percent)
        links = checkpoint(links)
        if not links.isEmpty():
            found = extend_components(found, links)

    own = own.join(found, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    lowest = own.groupBy("doc_id").agg(F.min("component").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(lowest, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of three words and a similarity of 0.85."""
    return near_duplicates(text.read(spark, data_dir, "documents"), width=3, percent=85)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """One document of each group, that of the smallest doc_id.

    Of rows that repeat its doc_id the first by text, then by the other columns,
    stays.  Rows without a doc_id all stay.
    """
    kept = docs.join(near_duplicates(docs, **options).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = checkpoint(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return kept
    first = F.min(F.struct("text", *(c for c in docs.columns if c not in ("doc_id", "text")))).alias("row")
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("doc_id", "row.*").select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)
