"""Document fingerprints: a Merkle tree over clauses, paragraphs and sections.

Lines are paragraphs.  A section ends at an empty paragraph or at one whose
digest begins with 0 or 1, so an inserted paragraph changes its own section and
leaves the others alone.  Each node's digest covers its children's, and equal
roots mean equal texts.  A fingerprint is written as

    <root, 64 digits>/<8 digits a section, dot between>/<8 digits a clause, dot between>

so two stored fingerprints show whether texts are equal, which sections differ
and how much of them is shared, without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whospoke.llm import text
from whospoke.session import checkpoint

# Clauses keep the punctuation that ends them; the end of a line begins no further clause.
CLAUSE_END = r"(?<=[.,;:!?|])(?=.)"
_NO_ID = -(1 << 63)  # stands for a null doc_id in joins, and sorts last


def _digits(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: F.substring(x, 1, 8)), ".")


def with_fingerprint(df: DataFrame, source: str, name: str) -> DataFrame:
    """Add the fingerprint of string column ``source`` as ``name``; null counts as empty."""
    def paragraph(line: Column) -> Column:
        return F.transform(F.split(line, CLAUSE_END, -1), lambda clause: F.md5(clause))

    def ended(leaves: Column) -> Column:
        digest = F.md5(F.array_join(leaves, ""))
        last = (leaves == F.array(F.md5(F.lit("")))) | (F.substring(digest, 1, 1) < "2")
        return F.concat(digest, F.when(last, ";").otherwise(","))

    leaves, sections = f"{name}_leaves", f"{name}_sections"
    return (df.withColumn(leaves, F.transform(F.split(F.coalesce(F.col(source), F.lit("")), "\n", -1), paragraph))
            .withColumn(sections, F.transform(F.split(F.array_join(F.transform(leaves, ended), ""), ";", -1), lambda x: F.md5(x)))
            .withColumn(name, F.concat_ws("/", F.sha2(F.array_join(sections, ""), 256), _digits(F.col(sections)), _digits(F.flatten(leaves))))
            .drop(leaves, sections))


def likeness(a: Column, b: Column) -> Column:
    """Share of clauses, 0 to 1, that two fingerprints have in common (1 for equal roots)."""
    x, y = (F.array_distinct(F.split(F.substring_index(f, "/", -1), r"\.")) for f in (a, b))
    shared = 2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y))
    return F.when(F.substring_index(a, "/", 1) == F.substring_index(b, "/", 1), 1.0).otherwise(F.least(shared, F.lit(1.0)))


def changed_sections(a: Column, b: Column) -> Column:
    """Positions, from 1, of the sections of fingerprint ``a`` that ``b`` doesn't have."""
    x, y = (F.split(F.split(f, "/")[1], r"\.") for f in (a, b))
    return F.filter(F.transform(x, lambda s, i: F.when(~F.array_contains(y, s), i + 1)), lambda i: i.isNotNull())


def previous_documents(docs: DataFrame) -> DataFrame:
    """Link each (id, digest) to the document before it by descending id.

    The first document follows the last.  Only ids, digests and lengths are
    sorted.  They are dealt out by ranges of ids; neighbours across two ranges
    meet in a table of one row for each range.
    """
    ids = docs.select("id", "digest", F.length("text").alias("n_chars")).distinct()
    own, order = F.struct("id", "digest", "n_chars"), [F.desc("id"), F.asc("digest")]
    dealt = checkpoint(ids.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    inside = Window.partitionBy("part").orderBy(*order)
    linked = dealt.withColumn("before", F.lag(own).over(inside)).withColumn("at", F.row_number().over(inside))
    size = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("at"))
    last = linked.join(size, ["part", "at"]).select("part", own.alias("last"))
    parts = Window.orderBy("part")
    everything = parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    borders = last.select("part", F.coalesce(F.lag("last").over(parts), F.last("last").over(everything)).alias("border"))
    return linked.join(borders, "part").select("id", "digest", F.coalesce("before", "border").alias("before"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a version of it whose second half is another document's start.

    Reads doc_id and text.  The last half of the code points is replaced by as
    many (or all) of the next document's, by descending doc_id; after the last
    comes the first.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next and changed_sections (those of
    the text that the edited text lacks).

    A null text counts as empty.  A single document follows itself.  Rows that
    repeat one doc_id keep a row each; those with equal texts share one place
    in the order.  An empty table gives an empty result.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    sent = rows.join(previous_documents(rows), ["id", "digest"]).select(
        "before.id", "before.digest", "text", F.expr("left(text, cast(floor(before.n_chars / 2) as int))").alias("start"))
    sent = with_fingerprint(sent, "text", "next_fingerprint").drop("text").dropDuplicates(["id", "digest"])
    edited = rows.join(sent, ["id", "digest"]).select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "text", "next_fingerprint", F.length("text").cast("bigint").alias("n_chars"),
        F.expr("concat(left(text, length(text) - cast(floor(length(text) / 2) as int)), start)").alias("edited"))
    both = with_fingerprint(with_fingerprint(edited, "text", "fingerprint"), "edited", "edited_fingerprint")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        changed_sections(F.col("fingerprint"), F.col("edited_fingerprint")).alias("changed_sections"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, beside those of an edited version of each."""
    return compare_edits(text.read(spark, data_dir, "documents"))
