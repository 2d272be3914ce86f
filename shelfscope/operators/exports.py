"""Per-file export read status: rows, columns, required columns, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.dropzone import (
    EXCEL_SUFFIXES, data_lines, file_manifest, header_layout, scan_json_with_rejects, with_file_columns,
)


def scan_export(files: DataFrame, lines: DataFrame, required=("ASIN",)) -> DataFrame:
    """One row per export (.csv, .json, .jsonl, spreadsheets) with row and
    column counts, size and a status: ok, missing_columns, unreadable, empty."""
    m = file_manifest(files).select("file_id", "path", "file_name", "modified", "size_bytes", "suffix")
    extra = with_file_columns(files).filter(F.col("suffix") == ".jsonl").select("file_id", "path", "file_name", "modified", "size_bytes", "suffix")
    m = m.unionByName(extra)
    csv = m.filter(F.col("suffix") == ".csv")
    hl = header_layout(csv, lines).select("file_id", "header_fields")
    dl = data_lines(csv, lines).filter(F.exists("fields", lambda x: x != ""))
    csv_rows = dl.groupBy("file_id").agg(F.count("*").alias("file_rows"))
    csv_info = hl.select(
        "file_id", F.size("header_fields").cast("bigint").alias("file_columns"),
        F.transform("header_fields", lambda h: F.trim(h)).alias("cols"),
    ).join(csv_rows, "file_id", "left")
    records, rejects = scan_json_with_rejects(m.filter(F.col("suffix").isin(".json", ".jsonl")), lines)
    json_info = records.groupBy("file_id").agg(
        F.count_distinct(F.when(F.col("value").isNotNull() & (F.col("value") != ""), F.col("record_no"))).alias("file_rows"),
        F.count_distinct("key").alias("file_columns"), F.collect_set(F.trim("key")).alias("cols"),
    )
    info = csv_info.select("file_id", "file_rows", "file_columns", "cols").unionByName(json_info)
    j = m.join(info, "file_id", "left").join(rejects.select("file_id", F.lit(True).alias("bad_json")), "file_id", "left")
    req = F.array(*[F.lit(r.strip()) for r in required])
    missing = F.filter(req, lambda r: ~F.array_contains(F.coalesce(F.col("cols"), F.array().cast("array<string>")), r))
    rows = F.coalesce(F.col("file_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("suffix").isin(*EXCEL_SUFFIXES) | F.col("bad_json").isNotNull(), "unreadable")
        .when(rows == 0, "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return j.select(
        "file_id", "file_name", rows.alias("file_rows"), F.coalesce(F.col("file_columns"), F.lit(0)).cast("bigint").alias("file_columns"),
        "modified", (F.col("size_bytes") / 1024.0).alias("file_size_kb"), status.alias("status"),
        F.when(status == "missing_columns", missing).otherwise(F.array().cast("array<string>")).alias("missing"),
    )
