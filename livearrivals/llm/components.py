"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livearrivals.llm.columns import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``, in any order, repeats
    allowed. Returns (node, component). Every pass links each node's
    neighbours to the smallest one (first the larger neighbours, then the
    smaller), which keeps components whole and turns them into stars after a
    few passes. All joins shuffle both sides, so that no table of nodes passes
    through the driver. Loops and edges with a null end are ignored; no edges give no rows.
    """
    spark = edges.sparkSession
    links = edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = checkpointed(spark, links.distinct())
    before = _digest(links)
    while before[0]:
        links = checkpointed(spark, _link_smaller(_link_larger(links)))
        now = _digest(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low.hint("merge"), "a").select(F.col("low").alias("a"), "b").distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    low = links.groupBy("b").agg(F.min("a").alias("low"))
    others = links.join(low.hint("merge"), "b").where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.unionByName(low.select(F.col("low").alias("a"), "b")).distinct()


def _digest(links: DataFrame) -> tuple[int, int | None]:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]
