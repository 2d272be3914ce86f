"""Vendor dimension, watch lists (selection files) and vendor attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.dropzone import SELECTION_FOLDER, data_lines, file_manifest, header_layout, in_folder


def vendor_dimension(vendor_map: DataFrame) -> DataFrame:
    """One row per trimmed, non-blank vendor code; the smallest trimmed name wins."""
    v = vendor_map.select(F.trim("vendor_code").alias("vendor_code"), F.trim("vendor_name").alias("vendor_name"))
    return v.filter(F.col("vendor_code") != "").groupBy("vendor_code").agg(F.min("vendor_name").alias("vendor_name"))


def selection_files(files: DataFrame) -> DataFrame:
    m = file_manifest(files)
    return m.filter((F.col("suffix") == ".csv") & in_folder(F.col("folder"), SELECTION_FOLDER))


def selection_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """file_id, file_name, line_no, ASIN (trimmed, upper-cased, non-blank) of
    every watch-list line.  The key column is the first header field equal to
    'asin' (any case) or starting with 'matched_asin'."""
    sf = selection_files(files)
    hdr = header_layout(sf, lines).select(
        "file_id",
        F.array_position(
            F.transform("header_fields", lambda h: (F.lower(F.trim(h)) == "asin") | F.lower(F.trim(h)).startswith("matched_asin")),
            F.lit(True),
        ).alias("asin_pos"),
    ).filter(F.col("asin_pos") > 0)
    dl = data_lines(sf, lines).join(hdr, "file_id").join(sf.select("file_id", "file_name"), "file_id")
    out = dl.select("file_id", "file_name", "line_no", F.upper(F.trim(F.get(F.col("fields"), F.col("asin_pos") - 1))).alias("ASIN"))
    return out.filter(F.col("ASIN").isNotNull() & (F.col("ASIN") != ""))


def selection_union(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct listed ASINs: first (smallest) source file and lines listing it."""
    return selection_lines(files, lines).groupBy("ASIN").agg(
        F.min("file_name").alias("source_file"), F.count("*").alias("listed")
    )


def vendor_selections(files: DataFrame, lines: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """(vendor_code, vendor_name, ASIN, source_file): a selection file belongs to
    every vendor whose trimmed name its file name contains (any case), and
    applies to all codes of that name.

    The match is a substring test against the vendor dimension, which is a
    bounded lookup (one row per vendor code), so it is broadcast."""
    vd = vendor_dimension(vendor_map).filter(F.col("vendor_name").isNotNull() & (F.col("vendor_name") != ""))
    sf = selection_files(files).select("file_id", "file_name")
    owners = sf.join(F.broadcast(vd), F.instr(F.lower(F.col("file_name")), F.lower(F.col("vendor_name"))) > 0)
    sl = selection_lines(files, lines).select("file_id", "ASIN", "file_name")
    j = sl.join(owners.select("file_id", "vendor_code", "vendor_name"), "file_id")
    return j.groupBy("vendor_code", "ASIN").agg(
        F.first("vendor_name").alias("vendor_name"), F.min("file_name").alias("source_file")
    ).select("vendor_code", "vendor_name", "ASIN", "source_file")


def filter_selection(facts: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep facts whose ASIN is listed; an empty list keeps everything.

    The emptiness test is a one-row probe, not a collect of the list."""
    keys = listed.select(F.upper(F.trim("ASIN")).alias("__k")).distinct()
    if keys.isEmpty():
        return facts
    return facts.join(keys, F.upper(F.trim(facts["ASIN"])) == keys["__k"], "left_semi")


def vendor_lookup(facts: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """map_vendor_code / map_vendor_name from a vendor map that carries an ASIN
    column (smallest code wins); blanks when it has none."""
    cols = {c.lower(): c for c in vendor_map.columns}
    base = facts.select("ASIN", "Week_Year", "Week_Number")
    if "asin" not in cols:
        return base.withColumn("map_vendor_code", F.lit("")).withColumn("map_vendor_name", F.lit(""))
    m = vendor_map.select(
        F.upper(F.trim(F.col(cols["asin"]))).alias("__k"),
        F.struct(F.trim("vendor_code").alias("c"), F.trim("vendor_name").alias("n")).alias("v"),
    ).groupBy("__k").agg(F.min("v").alias("v"))
    j = base.join(m, F.upper(F.trim(base["ASIN"])) == m["__k"], "left")
    return j.select(
        "ASIN", "Week_Year", "Week_Number",
        F.coalesce(F.col("v.c"), F.lit("")).alias("map_vendor_code"), F.coalesce(F.col("v.n"), F.lit("")).alias("map_vendor_name"),
    )


def attribute_vendor(facts: DataFrame, selections: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """Keep a fact's own vendor code; otherwise the smallest code whose watch
    list holds the ASIN; then look up the name."""
    first = selections.groupBy("ASIN").agg(F.min("vendor_code").alias("__sel"))
    f = facts.select("ASIN", "Week_Year", "Week_Number", "Vendor_Code").join(
        first, F.upper(F.trim(facts["ASIN"])) == first["ASIN"], "left"
    ).drop(first["ASIN"])
    own = F.col("Vendor_Code").isNotNull() & (F.col("Vendor_Code") != "")
    f = f.select(
        "ASIN", "Week_Year", "Week_Number",
        F.when(own, F.col("Vendor_Code")).otherwise(F.coalesce(F.col("__sel"), F.lit(""))).alias("Vendor_Code"),
        F.when(own, "file").when(F.col("__sel").isNotNull(), "selection").otherwise("none").alias("attributed_by"),
    )
    vd = vendor_dimension(vendor_map).select(F.col("vendor_code").alias("__vc"), F.col("vendor_name").alias("__vn"))
    f = f.join(F.broadcast(vd), f["Vendor_Code"] == vd["__vc"], "left")
    return f.select(
        "ASIN", "Week_Year", "Week_Number", "Vendor_Code",
        F.coalesce(F.col("__vn"), F.lit("")).alias("Vendor_Name"), "attributed_by",
    )


def build_vendor_map(files: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """Codes from file names united with the map; name from the map, else the code."""
    from shelfscope.operators.files import filename_attributes

    named = filename_attributes(files).filter(F.col("vendor_code").isNotNull()).select("vendor_code").distinct()
    vd = vendor_dimension(vendor_map)
    j = named.withColumn("__f", F.lit(True)).join(vd.withColumn("__m", F.lit(True)), "vendor_code", "full")
    return j.select(
        "vendor_code",
        F.coalesce(F.col("vendor_name"), F.col("vendor_code")).alias("vendor_name"),
        F.when(F.col("__f") & F.col("__m"), "both").when(F.col("__m"), "map").otherwise("filename").alias("origin"),
    )


def file_scope(files: DataFrame, lines: DataFrame, vendor_map: DataFrame) -> DataFrame:
    """Per weekly export: vendors from its name and from watch lists holding
    its ASINs; scope unknown/single/portfolio; evidence; data lines per vendor."""
    from shelfscope.operators.files import filename_attributes
    from shelfscope.operators.reshape import weekly_csv_files, weekly_line_asins

    wf = weekly_csv_files(files).select("file_id").join(filename_attributes(files).select("file_id", "vendor_code"), "file_id")
    sel = vendor_selections(files, lines, vendor_map).select(F.col("vendor_code").alias("v"), "ASIN")
    rows = weekly_line_asins(files, lines).join(sel, "ASIN")
    per_vendor = rows.groupBy("file_id", "v").agg(F.count("*").alias("n"))
    data = per_vendor.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("v", "n"))).alias("vendor_rows"),
        F.collect_set("v").alias("data_vendors"),
    )
    j = wf.join(data, "file_id", "left")
    dv = F.coalesce(F.col("data_vendors"), F.array().cast("array<string>"))
    nv = F.when(F.col("vendor_code").isNotNull(), F.array("vendor_code")).otherwise(F.array().cast("array<string>"))
    vendors = F.array_sort(F.array_distinct(F.concat(dv, nv)))
    j = j.select("file_id", vendors.alias("vendors"), dv.alias("dv"), "vendor_code",
                 F.coalesce(F.col("vendor_rows"), F.create_map().cast("map<string,bigint>")).alias("vendor_rows"))
    return j.select(
        "file_id", "vendors",
        F.when(F.size("vendors") == 0, "unknown").when(F.size("vendors") == 1, "single").otherwise("portfolio").alias("scope"),
        F.when((F.size("dv") > 0) & F.col("vendor_code").isNotNull(), "both")
        .when(F.col("vendor_code").isNotNull(), "filename")
        .when(F.size("dv") > 0, "data").otherwise("unknown").alias("evidence"),
        "vendor_rows",
    )
