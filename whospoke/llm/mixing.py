"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  Every document of a source then has
the same expected number of copies (target / size of the source).  The running
sum of expected copies, plus one random offset per source, crosses an integer
boundary once for each copy that the mix takes.

The running sum needs a document's rank within its source.  A source may hold a
third of all rows, so ranks come from small groups: documents are ordered by
size class, then by a hash bucket within the class, and the group sizes are
summed up in two steps.  Ordering by size makes the taken words of a source
follow its target closely, because long documents are sampled evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whospoke.llm import text
from whospoke.session import checkpoint

WEIGHTS = (3, 1, 2)
SHARE = 1.5       # words of the mix / words of all sources
MAX_REPEAT = 2    # a source's target never exceeds this many times its size
SALTS = 256       # hash buckets of a size class
_UNIT = 1 << 24   # copies are counted in fixed point, so that neighbours agree on every boundary


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to (source, source_size): words that the mix takes of each source.

    Sources, by code point and null last, get the weights in turn.  Targets are
    proportional to weight but stop at ``max_repeat`` times the source's size;
    what is left over goes to the other sources by weight until none is above.
    All of it is found in one pass: with sources ordered by the level at which
    they fill up, the first one that does not fill sets the common level.
    """
    if share > max_repeat:
        raise ValueError("the mix can't be larger than max_repeat times all sources")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_repeat))
               .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = (weighed.withColumn("place", F.row_number().over(order)).withColumn("level", level)
              .withColumn("common", F.min(F.when(F.col("level") < F.col("full_at"), F.struct("place", "level"))).over(everything)))
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("limit"), F.col("common.level") * F.col("weight")), F.col("limit")).alias("target"))


def mix_sources(docs: DataFrame, keep: Sequence[str] = ("doc_id",), seed: int = 17,
                weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                max_repeat: int = MAX_REPEAT) -> DataFrame:
    """One row per document with the number of copies that the mix takes.

    Reads doc_id, text and source; other columns pass through when named in
    ``keep``.  Returns row (a struct of the ``keep`` columns), size,
    source_size, target and copies.

    A null or empty text has size 0 and never changes the words taken.  A null
    source is a source of its own.  Repeated rows count as documents of their
    own.  An empty table gives an empty result.
    """
    size = text.word_count(F.col("text"))
    sized = docs.select(F.struct(*keep).alias("row"), "doc_id", "source", size.alias("size")).withColumns({
        # a null source needs a key that no name can take
        "origin": F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")),
        "class": F.when(F.col("size") > 0, F.floor(F.log2("size") * 8) + 1).otherwise(0),
        "salt": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SALTS)),
    })
    group = ["origin", "class", "salt"]
    # small, and read several times: the texts are scanned once for it
    groups = checkpoint(sized.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"), F.first("source").alias("source")))

    def earlier(partition: Sequence[str], order: str):
        return F.coalesce(F.sum("n").over(Window.partitionBy(*partition).orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))

    classes = groups.groupBy("origin", "class").agg(F.sum("n").alias("n")).select(
        "origin", "class", earlier(["origin"], "class").alias("class_start"))
    sources = groups.groupBy("origin").agg(F.sum("words").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, max_repeat).withColumn(
        "origin", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))).drop("source")
    starts = (groups.select(*group, earlier(["origin", "class"], "salt").alias("start"))
              .join(classes, ["origin", "class"]).join(targets, "origin"))

    place = F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id")) - 1
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * _UNIT)).otherwise(0).cast("bigint")
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(_UNIT))

    def crossed(rank):
        return F.shiftright(rank * F.col("rate") + F.col("offset"), 24)

    rank = F.col("class_start") + F.col("start") + F.col("place")
    return (sized.withColumn("place", place).join(starts, group)
            .withColumns({"rate": rate, "offset": offset})
            .select("row", "size", "source_size", "target", (crossed(rank + 1) - crossed(rank)).alias("copies")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    return mix_sources(text.read(spark, data_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeat_documents(docs: DataFrame, number: str, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns and the copy's number.

    A column that already has the number's name is replaced.
    """
    own = [x for x in docs.columns if x.lower() != number.lower()]
    mixed = mix_sources(docs, keep=own, **options)
    return mixed.select("row", F.posexplode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias(number, "one")).select("row.*", number)
