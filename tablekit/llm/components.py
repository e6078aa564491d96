"""Connected components of a graph too large for one machine, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablekit.session import materialize


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them: those above the node, or those below it."""
    both = links if larger_only is False else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(least, "a")
    if larger_only:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return out.where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round ties all neighbours of a node to the smallest one, first those above it, then those below,
    until every node hangs on its component's smallest node.  Nodes with very many links are aggregated
    before the shuffle and their neighbours stay spread over tasks.  Every round is a written table, so a
    lost executor costs no more than that round.  Links to oneself are ignored; no links give no rows.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        edges = materialize(_hook(_hook(edges, True), False))
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        tops.withColumn("component", F.col("node")))
