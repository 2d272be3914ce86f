"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``links``: columns a and b (bigint). Returns ``node`` and ``root``, the
    least node that can be reached, for every node that isn't its own root.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to its least neighbour. The number of
    rounds grows with the logarithm of the graph. Joins start from saved
    tables, so that Spark can split those on much-linked nodes."""
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")), "least")
        # b is the smaller end here: a's link moves from b to b's least neighbour.
        large = edges.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b")).distinct()
        large = saved(large, "links")
        least = saved(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = saved(small.distinct(), "links")
        if after.count() == edges.count() and after.join(edges, ["a", "b"], "left_anti").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after
