"""Audits: product-key overlap with watch lists, and column/file profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.reshape import weekly_line_asins
from shelfscope.operators.vendors import selection_lines
from shelfscope.session import spread

OVERLAP_COLUMNS = ["total_raw_asins", "total_reference_asins", "matched_asins", "orphaned_asins", "missing_asins",
                   "duplicate_reference_asins", "match_percentage", "overlap_percentage"]


def _listed(files, lines):
    """Distinct listed keys, plus scalar subqueries for the number of listed
    lines and of distinct listed keys."""
    sl = selection_lines(files, lines)
    keys = sl.select("ASIN").distinct()
    stats = {
        "listed_lines": sl.select(F.count("*")).scalar(),
        "listed": sl.select(F.count_distinct("ASIN")).scalar(),
    }
    return keys, stats


def _pct(num, den):
    return F.when(den > 0, 100.0 * num / den).otherwise(0.0)


def key_overlap(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Matched, orphaned, missing and duplicate listed keys in one pass: a full
    outer join of the distinct data keys with the distinct listed keys."""
    data = weekly_line_asins(files, lines).select("ASIN").distinct().withColumn("d", F.lit(True))
    keys, stats = _listed(files, lines)
    j = data.join(keys.withColumn("l", F.lit(True)), "ASIN", "full")
    c = j.agg(
        F.count_if(F.col("d")).alias("total_raw_asins"), F.count_if(F.col("l")).alias("total_reference_asins"),
        F.count_if(F.col("d") & F.col("l")).alias("matched_asins"),
        F.count_if(F.col("d") & F.col("l").isNull()).alias("orphaned_asins"),
        F.count_if(F.col("l") & F.col("d").isNull()).alias("missing_asins"),
    )
    return c.select(
        "total_raw_asins", "total_reference_asins", "matched_asins", "orphaned_asins", "missing_asins",
        (stats["listed_lines"] - stats["listed"]).alias("duplicate_reference_asins"),
        _pct(F.col("matched_asins"), F.col("total_raw_asins")).alias("match_percentage"),
        _pct(F.col("matched_asins"), F.col("total_reference_asins")).alias("overlap_percentage"),
    )


def key_differences(files: DataFrame, lines: DataFrame, n: int = 20) -> DataFrame:
    """The n smallest orphaned and n smallest missing keys."""
    data = weekly_line_asins(files, lines).select("ASIN").distinct()
    keys, _ = _listed(files, lines)
    orphan = data.join(keys, "ASIN", "left_anti").withColumn("kind", F.lit("orphaned"))
    missing = keys.join(data, "ASIN", "left_anti").withColumn("kind", F.lit("missing"))
    both = orphan.unionByName(missing)
    w = Window.partitionBy("kind").orderBy("ASIN")
    return both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select("kind", "rank", "ASIN")


def overlap_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Key overlap per weekly export plus a TOTAL row."""
    per = weekly_line_asins(files, lines).select("file_id", "ASIN").distinct()
    keys, stats = _listed(files, lines)
    j = per.join(keys.withColumn("l", F.lit(1)), "ASIN", "left")
    f = j.groupBy("file_id").agg(F.count("*").alias("total_raw_asins"), F.count("l").alias("matched_asins"))
    f = f.withColumns(stats)
    f = f.join(files.select("file_id", F.col("file_name").alias("file")), "file_id")
    rows = f.select(
        "file", "total_raw_asins", F.col("listed").alias("total_reference_asins"), "matched_asins",
        (F.col("total_raw_asins") - F.col("matched_asins")).alias("orphaned_asins"),
        (F.col("listed") - F.col("matched_asins")).alias("missing_asins"),
        (F.col("listed_lines") - F.col("listed")).alias("duplicate_reference_asins"),
        _pct(F.col("matched_asins"), F.col("total_raw_asins")).alias("match_percentage"),
        _pct(F.col("matched_asins"), F.col("listed")).alias("overlap_percentage"),
    )
    total = rows.agg(
        F.sum("total_raw_asins").alias("total_raw_asins"), F.sum("matched_asins").alias("matched_asins"),
        F.sum("orphaned_asins").alias("orphaned_asins"), F.sum("missing_asins").alias("missing_asins"),
        F.avg("match_percentage").alias("match_percentage"),
    ).withColumns(stats).select(
        F.lit("TOTAL").alias("file"), "total_raw_asins", F.col("listed").alias("total_reference_asins"), "matched_asins",
        "orphaned_asins", "missing_asins", (F.col("listed_lines") - F.col("listed")).alias("duplicate_reference_asins"),
        F.coalesce(F.col("match_percentage"), F.lit(0.0)).alias("match_percentage"),
        _pct(F.col("matched_asins"), F.col("listed")).alias("overlap_percentage"),
    )
    return rows.unionByName(total)


def recurring_orphans(files: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    per = weekly_line_asins(files, lines).select("file_id", "ASIN").distinct()
    keys, _ = _listed(files, lines)
    orph = per.join(keys, "ASIN", "left_anti").groupBy("ASIN").agg(F.count("*").alias("files")).filter(F.col("files") > 1)
    w = Window.orderBy(F.desc("files"), "ASIN")
    # a global top-n: Spark plans this as a single TakeOrderedAndProject-style limit
    top = orph.orderBy(F.desc("files"), "ASIN").limit(n)
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "ASIN", "files")


# ---------------------------------------------------------------- profiles

# Cell text that counts as missing when profiling raw exports.
PROFILE_NULLS = ["", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]
_PLAIN_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$"


def column_profile(cells: DataFrame) -> DataFrame:
    """Per (file_id, col_pos) profile of raw cells before cleaning.

    A column's cells are sorted once, by number and text: their places then give
    the quartiles, and a text that differs from the one before is a new one. So a
    task holds one sort that can spill, and no cell is joined to its column's figures."""
    column = ["file_id", "col_pos"]
    c = spread(cells, *column, each=250_000).select(
        *column, "raw_header", "raw_value", F.trim("raw_value").isin(*PROFILE_NULLS).alias("is_null"),
    ).withColumn("num", F.when(~F.col("is_null") & F.trim("raw_value").rlike(_PLAIN_NUMBER), F.trim("raw_value").try_cast("double")))
    in_order = Window.partitionBy(*column).orderBy(F.asc_nulls_last("num"), "raw_value")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = c.select(
        "*", (F.row_number().over(in_order) - 1).alias("place"), (~F.lag("raw_value").over(in_order).eqNullSafe(F.col("raw_value"))).alias("is_new"),
        F.count("num").over(whole).alias("n"), F.avg("num").over(whole).alias("mean"), F.stddev_samp("num").over(whole).alias("std"))

    def quantile(share: float) -> Column:
        at = share * (F.col("n") - 1)
        low, high = (F.max(F.when(F.col("place") == end, F.col("num"))).over(whole) for end in (F.floor(at), F.ceil(at)))
        return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    c = c.select("*", quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))
    given, num, reach = ~F.col("is_null"), F.col("num"), 1.5 * (F.col("q3") - F.col("q1"))
    p = c.groupBy(*column).agg(
        F.first("raw_header").alias("raw_header"), F.count("*").alias("cells"), F.count_if("is_null").alias("nulls"),
        F.count_if(given & F.col("is_new")).alias("distinct"), F.bool_and(F.col("is_null") | num.isNotNull()).alias("numeric"),
        F.min("num").alias("min"), F.max("num").alias("max"), *[F.first(x).alias(x) for x in ("mean", "median", "std")],
        F.count_if((num < F.col("q1") - reach) | (num > F.col("q3") + reach)).alias("iqr_outliers"),
        F.count_if((F.col("std") > 0) & (F.abs(num - F.col("mean")) / F.col("std") > 3)).alias("z_outliers"),
        F.count_if(num < 0).alias("neg"),
        F.min(F.when(given, F.length("raw_value"))).alias("min_len"), F.max(F.when(given, F.length("raw_value"))).alias("max_len"),
        F.count_if(F.col("raw_value").rlike("^ +$")).alias("blanks"),
        F.count_if(given & ~F.col("raw_value").rlike("^[A-Z0-9]{10}$")).alias("bad_keys"),
    )
    num = F.col("numeric")
    h = F.col("raw_header")
    return p.select(
        "file_id", "col_pos", "raw_header", "cells", "nulls", (100.0 * F.col("nulls") / F.col("cells")).alias("null_pct"),
        "distinct",
        (F.col("cells") - F.col("distinct") - F.when(F.col("nulls") > 0, 1).otherwise(0)).alias("duplicates"),
        "numeric",
        *[F.when(num, F.col(x)).alias(x) for x in ("min", "max", "mean", "median", "std", "iqr_outliers", "z_outliers")],
        F.when(num & (h.contains("Revenue") | h.contains("GMS") | h.contains("Units")), F.col("neg")).alias("negatives"),
        F.when(~num, F.col("min_len")).alias("min_len"), F.when(~num, F.col("max_len")).alias("max_len"),
        F.when(~num, F.col("blanks")).alias("blanks"),
        F.when(h.contains("ASIN"), F.col("bad_keys")).alias("invalid_asins"),
    )


def file_profile(profile: DataFrame, files: DataFrame) -> DataFrame:
    crit = F.col("raw_header").contains("ASIN") | F.col("raw_header").contains("Revenue") | F.col("raw_header").contains("Units")
    per = profile.groupBy("file_id").agg(
        F.max("cells").alias("rows"), F.count("*").alias("columns"), F.sum("nulls").alias("nulls"),
        F.count_if(crit & (F.col("null_pct") > 10)).alias("critical_issues_count"),
        F.array_join(F.array_sort(F.collect_list(F.when(crit & (F.col("null_pct") > 10), F.col("raw_header")))), "; ").alias("critical_issues"),
    )
    j = per.join(files.select("file_id", "file_name", "size_bytes"), "file_id")
    return j.select(
        "file_id", F.col("file_name").alias("file"), "rows", "columns", (F.col("size_bytes") / 1024.0).alias("file_size_kb"),
        F.when(F.col("rows") * F.col("columns") > 0, 100.0 * F.col("nulls") / (F.col("rows") * F.col("columns"))).alias("overall_null_percentage"),
        "critical_issues_count", "critical_issues",
    )


def profile_rollup(fprof: DataFrame, profile: DataFrame) -> DataFrame:
    f = fprof.agg(
        F.count("*").alias("files"), F.sum("rows").alias("total_rows"), F.sum("columns").alias("total_columns"),
        F.avg("overall_null_percentage").alias("avg_null_pct"), F.count_if(F.col("critical_issues_count") > 0).alias("files_with_issues"),
    )
    c = profile.agg(
        F.sum(F.when(F.col("numeric"), F.col("nulls"))).alias("nn"), F.sum(F.when(F.col("numeric"), F.col("cells"))).alias("nc"),
        F.sum(F.when(~F.col("numeric"), F.col("nulls"))).alias("tn"), F.sum(F.when(~F.col("numeric"), F.col("cells"))).alias("tc"),
        F.coalesce(F.sum("iqr_outliers"), F.lit(0)).alias("total_outliers"),
        F.coalesce(F.sum("invalid_asins"), F.lit(0)).alias("invalid_asins"),
    )
    j = f.withColumns({k: c.select(k).scalar() for k in c.columns})
    return j.select(
        "files", "total_rows", "total_columns", "avg_null_pct", "files_with_issues",
        F.when(F.col("nc") > 0, 100.0 * F.col("nn") / F.col("nc")).alias("numeric_null_pct"),
        F.when(F.col("tc") > 0, 100.0 * F.col("tn") / F.col("tc")).alias("text_null_pct"),
        F.col("total_outliers").cast("bigint").alias("total_outliers"), F.col("invalid_asins").cast("bigint").alias("invalid_asins"),
    )
