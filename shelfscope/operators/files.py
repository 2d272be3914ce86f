"""Per-file attributes: name-derived vendor/week/year/date, file type, newest file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import filenames as fn
from shelfscope.sources.dropzone import WEEKLY_FOLDER, file_manifest, header_layout, in_folder


def filename_attributes(files: DataFrame) -> DataFrame:
    """file_id, vendor_code, week, year, file_date from each file's name (year
    falls back to the modification time)."""
    name = F.col("file_name")
    return files.select(
        "file_id",
        fn.vendor_code(name).alias("vendor_code"),
        fn.week_number(name).alias("week"),
        fn.file_year(name, F.col("modified")).alias("year"),
        fn.file_date(name).alias("file_date"),
    )


def classify_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """file_id, file_type in daily, historical, weekly, ratings, unknown.

    The name decides first; otherwise any header field mentioning ``week``
    means weekly and ``t12m`` historical."""
    return file_types(files, header_layout(files, lines))


def file_types(files: DataFrame, headers: DataFrame) -> DataFrame:
    """``classify_files`` for files with known headers (file_id, header_fields)."""
    hdr = headers.select(
        "file_id",
        F.exists("header_fields", lambda h: F.lower(h).contains("week")).alias("h_week"),
        F.exists("header_fields", lambda h: F.lower(h).contains("t12m")).alias("h_t12m"),
    )
    n = F.lower(F.col("file_name"))
    ftype = (
        F.when(n.contains("daily"), "daily")
        .when(n.contains("historical") | n.startswith("t12m_"), "historical")
        .when(n.contains("weekly"), "weekly")
        .when(n.contains("ratings"), "ratings")
        .when(F.coalesce(F.col("h_week"), F.lit(False)), "weekly")
        .when(F.coalesce(F.col("h_t12m"), F.lit(False)), "historical")
        .otherwise("unknown")
    )
    return files.select("file_id", "file_name").join(hdr, "file_id", "left").select("file_id", ftype.alias("file_type"))


def weekly_export_files(files: DataFrame) -> DataFrame:
    """Manifest files in the weekly-performance folder, with name attributes."""
    m = file_manifest(files).filter(in_folder(F.col("folder"), WEEKLY_FOLDER))
    return m.join(filename_attributes(files), "file_id")


def latest_file(files: DataFrame, by: str = "modified") -> DataFrame:
    """Newest weekly-performance export per vendor code, by modification time
    (ties: larger name, then larger id) or by name (ties: larger id)."""
    if by not in ("modified", "name"):
        raise ValueError("by must be 'modified' or 'name'")
    f = weekly_export_files(files).filter(F.col("vendor_code").isNotNull())
    order = (F.struct("modified", "file_name", "file_id") if by == "modified" else F.struct("file_name", "file_id"))
    best = f.groupBy("vendor_code").agg(F.max_by(F.struct("file_id", "file_name", "modified"), order).alias("b"))
    return best.select("vendor_code", "b.file_id", "b.file_name", "b.modified")
