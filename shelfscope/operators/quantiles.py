"""Exact quantiles of groups of any size.

Equal values are counted first, then spread over tasks by range. The counts of
the ranges tell which range holds a rank, and only those ranges are looked
through for it. So no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import materialize


def exact_quantiles(rows: DataFrame, group: list[str], shares: list[float], value: str = "value") -> DataFrame:
    """``group`` and ``q``, an array with the quantile of each share.

    The quantile at share p of n sorted values lies at position p (n - 1), between
    two values if need be. Nulls don't count; groups without values have no row."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("v")).agg(F.count("*").alias("times"))
    # Kept, as the number of a range must not change between its uses.
    counts = materialize(counts.repartitionByRange(*group, "v").withColumn("part", F.spark_partition_id()))

    of_group = Window.partitionBy(*group)  # as many rows as a group has ranges
    parts = counts.groupBy(*group, "part").agg(F.sum("times").alias("size"))
    parts = parts.select(*group, "part", "size", F.sum("size").over(of_group).alias("n"), (F.sum("size").over(of_group.orderBy("part")) - F.col("size")).alias("before"))
    at = F.col("share") * (F.col("n") - 1)
    wanted = parts.select("*", F.posexplode(F.array(*map(F.lit, shares))).alias("i", "share")).withColumn("at", at)
    wanted = wanted.withColumn("rank", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at"))))).withColumn("rank", F.col("rank") - F.col("before"))
    wanted = wanted.filter((F.col("rank") >= 0) & (F.col("rank") < F.col("size"))).select(*group, "part", "i", "at", "rank")

    searched = counts.join(wanted.select(*group, "part").distinct(), [*group, "part"], "left_semi")
    searched = searched.withColumn("upto", F.sum("times").over(Window.partitionBy(*group, "part").orderBy("v")))
    found = searched.join(wanted, [*group, "part"]).filter((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("times")))
    ends = found.groupBy(*group, "i").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.max("at").alias("at"))
    between = (F.ceil("at") - F.col("at")) * F.col("low") + (F.col("at") - F.floor("at")) * F.col("high")
    ends = ends.select(*group, "i", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between).alias("q"))
    return ends.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("i", "q")))["q"].alias("q"))
