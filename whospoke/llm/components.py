"""Connected components of links, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whospoke.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Each round every node takes the smallest component among its neighbours',
    then that component's own, so long chains shorten quickly.
    """
    both = checkpoint(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                      .union(links.select("b", "a")).where("node != other").distinct())
    found = checkpoint(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = (both.join(found.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = found.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        further = lower.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = checkpoint(lower.join(further, "component").select("node", "was", F.least("component", "further").alias("component")))
        found = new.drop("was")
        if new.where("component != was").isEmpty():
            return found


def extend_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components of earlier links (node, component) after some more links (a, b)."""
    def component_of(end: str) -> DataFrame:
        return found.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))

    named = links.join(component_of("a"), "a", "left").join(component_of("b"), "b", "left").select(
        F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    merged = connected_components(named)
    lower = merged.select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    moved = found.join(lower, "component", "left").select("node", F.coalesce("lowest", "component").alias("component"))
    return checkpoint(moved.union(merged.join(found, "node", "left_anti")))
