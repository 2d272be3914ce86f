"""Loading the drop-zone tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("drop_files", "drop_lines", "vendor_map", "review_history")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the four drop-zone tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def files(self) -> DataFrame:
        return load(self.spark, self.root, "drop_files")

    @property
    def lines(self) -> DataFrame:
        return load(self.spark, self.root, "drop_lines")

    @property
    def vendor_map(self) -> DataFrame:
        return load(self.spark, self.root, "vendor_map")

    @property
    def history(self) -> DataFrame:
        return load(self.spark, self.root, "review_history")
