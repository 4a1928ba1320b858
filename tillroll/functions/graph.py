"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def group_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of the links ``a``, ``b``.

    In each step a node takes the smallest root among its neighbours, then the root of that root, so that a long chain
    needs few steps. Each step's result is kept in the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = roots.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        stepped = closer.join(further, "root").select("node", "before", F.least("root", "next").alias("root")).checkpoint()
        roots = stepped.select("node", "root")
        if stepped.where("root <> before").isEmpty():
            return roots
