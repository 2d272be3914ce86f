"""Header catalog, audit, statistics and the parse-quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import headers as hf
from shelfscope.sources.dropzone import header_fields

KEY_COLUMNS = ["Ordered_Revenue", "Ordered_Units", "Glance_Views", "Net_PPM", "Average_Selling_Price"]


def decode_headers(fields: DataFrame) -> DataFrame:
    """Decode (file_id, col_pos, raw_header) rows into the catalog columns."""
    return hf.decode_header_columns(fields.select("file_id", "col_pos", "raw_header"))


def header_catalog(files: DataFrame, lines: DataFrame) -> DataFrame:
    return decode_headers(header_fields(files, lines))


def audit_headers(catalog: DataFrame, added: dict[str, str] | None = None) -> DataFrame:
    """Add mapped_column, confidence and flag_status to decoded headers.
    ``added`` maps more metric names to columns, besides the known ones."""
    known = hf.KNOWN_METRICS | (added or {})
    conf = hf.confidence(F.col("metric_name"), F.col("matched_pattern"), known)
    out = catalog.select(
        "*", hf.mapped_column(F.col("metric_name"), F.col("currency_unit"), F.col("matched_pattern"), known).alias("mapped_column"),
        conf.alias("confidence"),
    )
    return out.select("*", hf.flag_status(F.col("confidence")).alias("flag_status"))


def header_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    return audit_headers(header_catalog(files, lines))


def header_statistics(audit: DataFrame) -> DataFrame:
    """Per file and overall (file_id null): header counts by confidence and flag."""
    def cnt(c, v):
        return F.count_if(F.col(c) == v)

    aggs = [
        F.count("*").alias("headers"),
        (100.0 * F.count_if(F.col("confidence") != "ERROR") / F.count("*")).alias("success_pct"),
        cnt("confidence", "HIGH").alias("high"), cnt("confidence", "MEDIUM").alias("medium"),
        cnt("confidence", "LOW").alias("low"), cnt("confidence", "ERROR").alias("error"),
        cnt("flag_status", "OK").alias("ok"), cnt("flag_status", "WARNING").alias("warning"),
        cnt("flag_status", "ERROR").alias("error_flags"),
        F.array_sort(F.collect_set(F.when(F.col("confidence") == "ERROR", F.col("raw_header")))).alias("failed_headers"),
    ]
    # rollup gives the per-file rows and the overall row in one aggregation
    out = audit.rollup("file_id").agg(*aggs, F.grouping("file_id").alias("g"))
    return out.drop("g")


def header_gate(audit: DataFrame, min_success_pct: float = 95.0) -> DataFrame:
    """Per file: success_pct, missing key columns (not mapped at HIGH/MEDIUM), passed."""
    per_file = audit.groupBy("file_id").agg(
        (100.0 * F.count_if(F.col("confidence") != "ERROR") / F.count("*")).alias("success_pct"),
        F.collect_set(F.when(F.col("confidence").isin("HIGH", "MEDIUM"), F.col("mapped_column"))).alias("found"),
    )
    required = F.array(*[F.lit(c) for c in KEY_COLUMNS])
    return per_file.select(
        "file_id", "success_pct",
        F.array_sort(F.array_except(required, F.col("found"))).alias("missing"),
    ).withColumn("passed", (F.col("success_pct") >= min_success_pct) & (F.size("missing") == 0))
