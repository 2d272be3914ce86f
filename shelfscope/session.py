"""Session helpers: where to materialize intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a table reused by many reports: a reliable checkpoint in
    the shared checkpoint folder when one is configured, else a cache."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.cache()


def spread(rows: DataFrame, *keys: str, each: int = 1_000_000) -> DataFrame:
    """``rows`` dealt by ``keys`` over so many tasks that one gets about ``each``
    rows or fewer. Left to itself, Spark sizes tasks by compressed bytes, and a
    task that sorts or groups short repetitive values then holds gigabytes of them.
    What fits in one task stays as it is."""
    size = rows.count()
    if size <= each:
        return rows
    return rows.repartition(max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // each)), *keys)


def output_dir(spark: SparkSession, name: str = "shelfscope") -> str | None:
    """Folder for report tables: ``shelfscope.output.dir``, else a folder under
    the checkpoint folder; None when neither is set (reports are then only
    returned, not written)."""
    d = spark.conf.get("shelfscope.output.dir", None)
    if d:
        return d
    c = checkpoint_dir(spark)
    return f"{c.rstrip('/')}/{name}" if c else None
