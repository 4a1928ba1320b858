"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of the links ``a``, ``b`` (bigint).

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. The links become stars around the roots in few rounds, also for long chains. Nodes without
    a link to another node are not listed.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = stored(_smaller_to_root(_larger_to_root(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _larger_to_root(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    roots = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
    return both.where("b > a").join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _smaller_to_root(edges: DataFrame) -> DataFrame:
    roots = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(roots).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
