"""Audit and profitability report runs that write their tables.

Each run returns its main table; when ``out`` is given it also writes every
table of the report to a new folder there as Parquet and returns the main table
read back from disk, so later use does not recompute the plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfscope.operators import audit, headers, profitability, sales, vendors

from shelfscope.session import materialize
from shelfscope.sources.dropzone import csv_export_files, scan_csv


def _write(tables: dict[str, DataFrame], out: str | None, main: str) -> DataFrame:
    if not out:
        return tables[main]
    spark = tables[main].sparkSession
    folder = f"{out.rstrip('/')}/{main}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{main}")


def run_asin_validation(files: DataFrame, lines: DataFrame, out: str | None) -> DataFrame:
    return _write({
        "asin_overlap_by_file": audit.overlap_by_file(files, lines),
        "asin_recurring_orphans": audit.recurring_orphans(files, lines),
    }, out, "asin_overlap_by_file")


def run_header_validation(files: DataFrame, lines: DataFrame, out: str | None) -> DataFrame:
    aud = materialize(headers.header_audit(files, lines))  # three tables come from it
    return _write({
        "header_gate": headers.header_gate(aud),
        "header_audit": aud,
        "header_statistics": headers.header_statistics(aud),
    }, out, "header_gate")


def run_data_quality(files: DataFrame, lines: DataFrame, out: str | None) -> DataFrame:
    """File summary for every CSV export; files that yield no cells appear
    with zero rows and are also listed as rejects."""
    from pyspark.sql import functions as F

    prof = materialize(audit.column_profile(scan_csv(files, lines)))  # all tables come from it
    fp = audit.file_profile(prof, files)
    exports = csv_export_files(files).select("file_id", F.col("file_name").alias("__name"), "size_bytes")
    j = exports.join(fp.drop("file", "file_size_kb"), "file_id", "left")
    summary = j.select(
        "file_id", F.col("__name").alias("file"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("columns", F.lit(0)).cast("bigint").alias("columns"), (F.col("size_bytes") / 1024.0).alias("file_size_kb"),
        "overall_null_percentage", F.coalesce("critical_issues_count", F.lit(0)).cast("bigint").alias("critical_issues_count"),
        F.coalesce("critical_issues", F.lit("")).alias("critical_issues"),
    )
    rejects = j.filter(F.col("rows").isNull()).select("file_id", F.col("__name").alias("file"), F.lit("no readable rows").alias("reason"))
    return _write({
        "file_summary": summary,
        "column_profile": prof,
        "profile_rollup": audit.profile_rollup(fp, prof),
        "rejects": rejects,
    }, out, "file_summary")


def run_fiscal_margin_report(files: DataFrame, lines: DataFrame, out: str | None, as_of: str) -> DataFrame:
    s = profitability.filter_listed(sales.scan_dropzone(files, lines, as_of), vendors.selection_union(files, lines))
    return _write({
        "fiscal_margin_weekly": profitability.fiscal_margin_report(s),
        "rejects": sales.load_rejects(files, lines),
    }, out, "fiscal_margin_weekly")
