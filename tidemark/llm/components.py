"""Connected components of a graph given as pairs of node keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has a link.

    ``edges`` holds two columns ``a`` and ``b`` of one ordered type; loops,
    repeats, nulls and either direction are fine. Returns ``node`` and
    ``component`` for every linked node but the smallest of each component,
    which is its own.

    Every round lets each node hand its neighbours the smallest node it knows
    (first the larger neighbours, then the smaller ones), which turns any graph
    into stars around the smallest nodes in a logarithmic number of rounds. A
    node's neighbours are only ever aggregated or joined, never gathered.
    """
    stars = materialize(
        edges.where("a < b or a > b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    mark = None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if found == mark:
            return stars
        mark = found
        stars = materialize(_to_smaller(_to_larger(stars)))


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it can see."""
    both = edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    inner = edges.join(least, "node").where(F.col("component") > F.col("least"))
    return (
        inner.select(F.col("component").alias("node"), F.col("least").alias("component"))
        .unionAll(least.select("node", F.col("least").alias("component")))
        .distinct()
    )
