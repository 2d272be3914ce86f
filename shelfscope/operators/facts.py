"""Product × week facts from all weekly exports, with vendor and
week-on-week changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_monday, iso_year
from shelfscope.operators.files import filename_attributes
from shelfscope.operators.history import history_panel, weeks_of
from shelfscope.operators.reshape import FACT_METRICS, clean_cells, period_cells, weekly_files, with_metrics
from shelfscope.operators.vendors import vendor_dimension
from shelfscope.session import materialize
from shelfscope.sources.dropzone import Exports, untouched_lines

# Week-on-week change columns: prefix and the metric they follow.
WOW_METRICS = [
    ("Revenue", "Ordered_Revenue"),
    ("Units", "Ordered_Units"),
    ("GlanceViews", "Glance_Views"),
    ("NetPPM", "Net_PPM"),
    ("ASP", "Average_Selling_Price"),
]
FACT_KEY = ["ASIN", "Week_Year", "Week_Number"]


def change(x, prev):
    """(x − prev)/|prev|; null when either is null or prev is 0."""
    return F.when(prev != 0, (x - prev) / F.abs(prev))


def latest_week_cells(files: DataFrame, lines: DataFrame, metrics: list[str] | None = FACT_METRICS, known: dict[str, str] | None = None) -> DataFrame:
    """One row per (ASIN, Week_Year, Week_Number) from the newest file (modified,
    then file_id, then line_no, largest wins), with file attributes and the
    metric cells of ``period_cells``."""
    rows, _ = period_cells(Exports(weekly_files(files), lines), files, metrics, known)
    rows = rows.filter(F.col("Week_Year").isNotNull() & F.col("Week_Number").isNotNull())
    fa = files.select("file_id", "file_name", "modified").join(filename_attributes(files).select("file_id", "vendor_code"), "file_id")
    best = rows.join(fa, "file_id").groupBy(*FACT_KEY).agg(F.max_by(
        F.struct("Brand_Name", "file_name", "vendor_code", "places", "cells"), F.struct("modified", "file_id", "line_no", "period_label")).alias("b"))
    return best.select(*FACT_KEY, "b.*")


def latest_week_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``latest_week_cells`` with a column per metric: only the newest are cleaned."""
    return with_metrics(latest_week_cells(files, lines), FACT_METRICS)


def metric_facts(files: DataFrame, lines: DataFrame, added: dict[str, str] | None = None) -> DataFrame:
    """Every metric of each product and week, one row per value: ASIN, Week_Year,
    Week_Number, metric, value, confidence, source_file.

    The export line is the one that the weekly facts take. ``added`` names the
    columns of metrics beyond the known ones; any other metric has a column
    derived from its name."""
    rows = latest_week_cells(files, lines, None, added)
    rows = rows.select(*FACT_KEY, F.col("file_name").alias("source_file"), F.inline(F.arrays_zip("places", clean_cells(F.col("cells")).alias("value"))))
    return rows.filter(F.col("value").isNotNull()).select(
        *FACT_KEY, F.col("places.mapped_column").alias("metric"), "value", F.col("places.confidence").alias("confidence"), "source_file")


def fact_sources(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The export lines behind every weekly fact: ASIN, Week_Year, Week_Number,
    file_id, line_no, file_name, modified, used, same_values, raw_text.

    ``used`` marks the line whose values the fact has. The others were replaced by
    it; ``same_values`` tells whether they gave the same metrics."""
    weekly = weekly_files(files)
    rows, _ = period_cells(Exports(weekly, lines), files, FACT_METRICS)
    rows = rows.filter(F.col("Week_Year").isNotNull() & F.col("Week_Number").isNotNull())
    rows = rows.select(*FACT_KEY, "file_id", "line_no", "period_label", clean_cells(F.col("cells")).alias("metrics"))
    # A line may give a week twice, by its number and by its dates. One shuffle serves this step and the next.
    by_line = rows.repartition(*FACT_KEY).groupBy(*FACT_KEY, "file_id", "line_no").agg(F.max_by("metrics", "period_label").alias("metrics"))
    by_line = by_line.join(weekly.select("file_id", "file_name", "modified"), "file_id")
    place = F.struct("modified", "file_id", "line_no")
    newest = F.max(F.struct(place.alias("place"), "metrics")).over(Window.partitionBy(*FACT_KEY))
    told = by_line.withColumn("newest", newest).select(
        *FACT_KEY, "file_id", "line_no", "file_name", "modified", (F.col("newest.place") == place).alias("used"), F.col("newest.metrics").eqNullSafe(F.col("metrics")).alias("same_values"))
    return told.join(untouched_lines(weekly, lines), ["file_id", "line_no"]).select(*FACT_KEY, "file_id", "line_no", "file_name", "modified", "used", "same_values", "raw_text")


def add_archive_wow(facts: DataFrame, history: DataFrame, use_facts: bool = True) -> DataFrame:
    """``add_wow`` with the archive ``history``, of which only the weeks just before
    those of the facts are read, and only the metrics compared."""
    facts = materialize(facts)  # gone over for its weeks first
    before = F.date_sub("Week_Start_Date", 7)
    weeks = facts.filter(F.col("Week_Start_Date").isNotNull()).select(iso_year(before).alias("year"), F.weekofyear(before).alias("week_number"))
    metrics = [m for _, m in WOW_METRICS]
    return add_wow(facts, history_panel(weeks_of(history.filter(F.col("metric_name").isin(metrics)), weeks), metrics), use_facts)


def add_wow(facts: DataFrame, panel: DataFrame | None, use_facts: bool = True) -> DataFrame:
    """Add prev_<metric> and <prefix>_WoW for the five key metrics.

    The previous week comes from the facts themselves (the row whose
    Week_Start_Date is seven days earlier, found with one lag over each ASIN)
    and, where that is missing, from the archive panel."""
    f = facts
    if use_facts:
        w = Window.partitionBy("ASIN").orderBy("Week_Start_Date")
        prev = F.lag(F.struct("Week_Start_Date", *[m for _, m in WOW_METRICS])).over(w)
        f = f.withColumn("__p", prev).withColumn(
            "__p", F.when(F.col("__p.Week_Start_Date") == F.date_sub("Week_Start_Date", 7), F.col("__p"))
        )
    if panel is not None:
        h = panel.filter(F.col("Week_Start_Date").isNotNull()).select(
            F.col("ASIN").alias("__hasin"), F.date_add("Week_Start_Date", 7).alias("__hdate"),
            *[F.col(m).alias("__h_" + m) for _, m in WOW_METRICS],
        )
        f = f.join(h, (F.col("ASIN") == F.col("__hasin")) & (F.col("Week_Start_Date") == F.col("__hdate")), "left")
    for _, m in WOW_METRICS:
        sources = []
        if use_facts:
            sources.append(F.col("__p." + m))
        if panel is not None:
            sources.append(F.col("__h_" + m))
        f = f.withColumn("prev_" + m, F.coalesce(*sources) if len(sources) > 1 else sources[0])
    for prefix, m in WOW_METRICS:
        f = f.withColumn(f"{prefix}_WoW", change(F.col(m), F.col("prev_" + m)))
    drop = [c for c in f.columns if c.startswith("__")]
    return f.drop(*drop)


def build_weekly_facts(files: DataFrame, lines: DataFrame, vendor_map: DataFrame, history: DataFrame,
                       watch_list: DataFrame | None = None) -> DataFrame:
    """Weekly facts with vendor names and week-on-week changes (facts first,
    then the archive).  ``watch_list`` (column ASIN) keeps listed products only."""
    f = latest_week_rows(files, lines)
    if watch_list is not None:
        keys = watch_list.select(F.upper(F.trim("ASIN")).alias("ASIN")).distinct()
        f = f.join(keys, "ASIN", "left_semi")
    vd = vendor_dimension(vendor_map)
    f = f.withColumnRenamed("vendor_code", "__file_vendor")
    f = f.withColumn("Vendor_Code", F.coalesce(F.col("__file_vendor"), F.lit(""))).drop("__file_vendor")
    f = f.join(vd.select(F.col("vendor_code").alias("Vendor_Code"), F.col("vendor_name").alias("Vendor_Name")), "Vendor_Code", "left")
    f = f.select(
        "ASIN", "Brand_Name", "Vendor_Code", F.coalesce(F.col("Vendor_Name"), F.lit("")).alias("Vendor_Name"),
        "Week_Year", "Week_Number", iso_monday(F.col("Week_Year"), F.col("Week_Number")).alias("Week_Start_Date"),
        F.col("file_name").alias("source_file"), *FACT_METRICS,
    )
    f = add_archive_wow(f, history)
    return f.select(
        "ASIN", "Brand_Name", "Vendor_Code", "Vendor_Name", "Week_Year", "Week_Number", "Week_Start_Date",
        "source_file", *FACT_METRICS, *[f"{p}_WoW" for p, _ in WOW_METRICS],
    )


def history_wow(files: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """Week-on-week changes of export facts against the archive only."""
    f = latest_week_rows(files, lines).withColumn(
        "Week_Start_Date", iso_monday(F.col("Week_Year"), F.col("Week_Number"))
    )
    f = add_archive_wow(f, history, use_facts=False)
    return f.select(
        *FACT_KEY, *[F.col("prev_" + m) for _, m in WOW_METRICS], *[f"{p}_WoW" for p, _ in WOW_METRICS]
    )


def history_coverage(facts: DataFrame, files: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """Per fact week: products, those with any archived metric the week before,
    new products, coverage percent, and whether the headers held WoW columns."""
    from shelfscope.operators.history import history_current
    from shelfscope.operators.reshape import audit_for, weekly_csv_files

    cur = history_current(history).select("asin", "year", "week_number").distinct()
    cur = cur.select(F.col("asin").alias("ASIN"), F.date_add(iso_monday(F.col("year"), F.col("week_number")), 7).alias("Week_Start_Date"))
    keys = facts.select(*FACT_KEY, "Week_Start_Date").distinct()
    with_h = keys.join(cur.distinct(), ["ASIN", "Week_Start_Date"], "left_semi").withColumn("h", F.lit(1))
    k = keys.join(with_h.select(*FACT_KEY, "h"), FACT_KEY, "left")
    per_week = k.groupBy("Week_Year", "Week_Number").agg(
        F.count_distinct("ASIN").alias("asins"), F.count_distinct(F.when(F.col("h") == 1, F.col("ASIN"))).alias("with_history")
    )
    # which export weeks carry headers already mapped to *_WoW columns
    wf = weekly_csv_files(files)
    aud = audit_for(wf, lines).filter(F.col("week_number").isNotNull())
    wow_hdr = aud.join(filename_attributes(files).select("file_id", F.col("week").alias("fw"), F.col("year").alias("fy")), "file_id")
    wow_hdr = wow_hdr.select(
        (F.col("fy") - F.when(F.col("fw").isNotNull() & (F.col("week_number") > F.col("fw")), 1).otherwise(0)).alias("Week_Year"),
        F.col("week_number").alias("Week_Number"), F.col("mapped_column").endswith("_WoW").alias("w"),
    ).groupBy("Week_Year", "Week_Number").agg(F.bool_or("w").alias("has_wow_columns"))
    out = per_week.join(wow_hdr, ["Week_Year", "Week_Number"], "left")
    return out.select(
        "Week_Year", "Week_Number", "asins", "with_history",
        (F.col("asins") - F.col("with_history")).alias("new_asins"),
        (100.0 * F.col("with_history") / F.col("asins")).alias("coverage_pct"),
        F.coalesce(F.col("has_wow_columns"), F.lit(False)).alias("has_wow_columns"),
    )
