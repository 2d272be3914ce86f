"""Wide export → long facts.

Each weekly export has its own column layout.  Instead of exploding every
cell and pivoting them back (a shuffle of lines × columns), the header audit
is reduced to a small per-file *layout*: for every period the column position
of each wanted metric.  Joining that layout to the data lines lets each line
be reshaped in place: one output row per (line, period), metric values read
straight from the split fields.  The only shuffle is the layout join, which
adaptive execution turns into a broadcast while layouts are small.

CSV and JSON exports take the same path.  Some percent columns hold 12.5 for
12.5 %.  A column's largest value tells, so that is found before the rows are
built, and noted in the layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_monday, iso_year
from shelfscope.functions.values import clean_columns, cleaned_cells, has_explicit_unit
from shelfscope.operators.files import filename_attributes
from shelfscope.operators.headers import audit_headers, decode_headers
from shelfscope.session import materialize
from shelfscope.sources.dropzone import (
    ALLOWED_SUFFIXES, WEEKLY_FOLDER, Exports, csv_export_files, data_lines, file_manifest, header_layout, header_positions, in_folder,
)

# Metrics carried by the weekly facts and the archive, in archive order.
FACT_METRICS = [
    "Ordered_Revenue", "Ordered_Units", "Glance_Views", "Net_PPM", "Average_Selling_Price",
    "Fill_Rate_Sourceable", "SoROOS_Pct", "Contribution_Margin", "PPM",
]
# Extra columns needed to turn weekly exports into sales rows.
SALES_EXTRA = ["Cost_Price", "Deal_GMS"]
PERIOD_TYPES = ("week", "daterange", "t12m", "month", "quarter")


def weekly_csv_files(files: DataFrame) -> DataFrame:
    return csv_export_files(files).filter(in_folder(F.col("folder"), WEEKLY_FOLDER))


def weekly_files(files: DataFrame) -> DataFrame:
    """CSV and JSON exports in the weekly-performance folders."""
    m = file_manifest(files, (*ALLOWED_SUFFIXES, ".jsonl"))
    return m.filter(F.col("suffix").isin(".csv", ".json", ".jsonl") & in_folder(F.col("folder"), WEEKLY_FOLDER))


def audit_for(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Header audit of the given CSV files' header lines."""
    return audit_headers(decode_headers(header_positions(header_layout(files, lines))))


def hundredfold_columns(rows: DataFrame, audit: DataFrame) -> DataFrame:
    """(file_id, col_pos) of percent columns whose cells without a unit are
    percentages, not shares: the largest absolute value among them exceeds 1."""
    columns = audit.filter(F.col("currency_unit") == "%").groupBy("file_id").agg(F.array_sort(F.collect_list("col_pos")).alias("at"))
    raws = F.transform("at", lambda p: F.get(F.col("fields"), p - 1))
    cells = rows.join(columns, "file_id").select("file_id", F.inline(F.arrays_zip("at", cleaned_cells(raws).alias("cell"))))
    largest = cells.filter(~F.col("cell.unit")).groupBy("file_id", "at").agg(F.max(F.abs("cell.value")).alias("largest"))
    return largest.filter("largest > 1").select("file_id", F.col("at").alias("col_pos"), F.lit(True).alias("hundredfold"))


def cell_at(place: Column) -> Column:
    """Raw text of the cell at a place of the layout, and whether it is a
    hundredfold share if it has no unit."""
    return F.struct(F.get(F.col("fields"), place["col_pos"] - 1).alias("raw"), F.coalesce(place["hundredfold"], F.lit(False)).alias("hundredfold"))


def clean_cells(cells: Column) -> Column:
    """Values of an array of ``cell_at`` cells."""
    cleaned = cleaned_cells(F.transform(cells, lambda c: c["raw"]))
    return F.transform(F.arrays_zip(cells.alias("cell"), cleaned.alias("clean")),
                       lambda x: F.when(x["cell"]["hundredfold"] & ~x["clean"]["unit"], x["clean"]["value"] / 100.0).otherwise(x["clean"]["value"]))


def period_layout(audit: DataFrame, metrics: list[str] | None) -> DataFrame:
    """Per file: ASIN/Brand positions and an array of periods, each with its
    ``places``: where the first column of every wanted metric is, in the order of
    ``metrics``; without those, of every metric there is, with its name."""
    usable = audit.filter(F.col("confidence") != "ERROR")
    statics = usable.filter(F.col("matched_pattern") == "static_column").groupBy("file_id").agg(
        F.min(F.when(F.col("metric_name") == "ASIN", F.col("col_pos"))).alias("asin_pos"),
        F.min(F.when(F.col("metric_name") == "Brand Name", F.col("col_pos"))).alias("brand_pos"),
    )
    place = F.struct("col_pos", "hundredfold", "mapped_column", "confidence")
    if metrics is None:
        first = usable.groupBy("file_id", "period_type", "period_label", "mapped_column").agg(
            F.max("week_number").alias("week_number"), F.max("period_start").alias("period_start"), F.min(place).alias("place"))
        places = F.collect_list("place")
    else:
        first, places = usable, F.array(*[F.min(F.when(F.col("mapped_column") == m, place)) for m in metrics])
    per_period = first.filter(F.col("period_type").isin(*PERIOD_TYPES)).groupBy("file_id", "period_type", "period_label").agg(
        F.max("week_number").alias("week_number"), F.max("period_start").alias("period_start"), places.alias("places"))
    periods = per_period.groupBy("file_id").agg(
        F.collect_list(F.struct("period_type", "period_label", "week_number", "period_start", "places")).alias("periods"))
    return statics.join(periods, "file_id", "full")


def _field(pos_col) -> Column:
    return F.get(F.col("fields"), pos_col - 1)


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike("^[\\s\u00a0]*$")


def weekly_layout(exports: Exports, files: DataFrame, metrics: list[str] | None, known: dict[str, str] | None = None, scales: bool = True) -> DataFrame:
    """``period_layout`` of the exports with dated periods: period_type,
    period_label, period_start, Week_Year, Week_Number, places.

    Weeks are of the file's year; those numbered above the file's last week are of
    the year before. Without ``scales``, the scale of percent columns, for which
    all their cells are read, stays unknown."""
    audit = audit_headers(decode_headers(header_positions(exports.headers)), known)
    if scales:
        audit = materialize(audit)  # small, and gone over several times
        scaled = audit if metrics is None else audit.filter(F.col("mapped_column").isin(*metrics))
        audit = audit.join(hundredfold_columns(exports.rows, scaled), ["file_id", "col_pos"], "left")
    else:
        audit = audit.withColumn("hundredfold", F.lit(None).cast("boolean"))
    named = filename_attributes(files).select("file_id", F.col("week").alias("file_week"), F.col("year").alias("file_year"))

    def dated(p: Column) -> Column:
        is_week, is_range = p["period_type"] == "week", p["period_type"] == "daterange"
        year = F.col("file_year") - F.when(p["week_number"] > F.col("file_week"), 1).otherwise(0)
        return F.struct(
            p["period_type"].alias("period_type"), p["period_label"].alias("period_label"),
            F.when(is_week, iso_monday(year, p["week_number"])).otherwise(p["period_start"]).alias("period_start"),
            F.when(is_week, year).when(is_range, iso_year(p["period_start"])).cast("int").alias("Week_Year"),
            F.when(is_week, p["week_number"]).when(is_range, F.weekofyear(p["period_start"])).cast("int").alias("Week_Number"), p["places"].alias("places"))

    layout = period_layout(audit, metrics).join(named, "file_id")
    return layout.select("file_id", "asin_pos", "brand_pos", F.transform("periods", dated).alias("periods"))


def _keyed(exports: Exports, layout: DataFrame) -> DataFrame:
    return exports.rows.join(layout, "file_id").withColumn("ASIN", F.upper(F.trim(_field(F.col("asin_pos")))))


def _blank(keyed: DataFrame) -> DataFrame:
    return keyed.filter(is_blank(F.col("ASIN"))).select("file_id", "line_no", F.lit("blank_asin").alias("reason"))


def blank_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The rejects of ``period_rows``, found without a look at any metric."""
    exports = Exports(weekly_files(files), lines)
    return _blank(_keyed(exports, weekly_layout(exports, files, FACT_METRICS, scales=False)))


def period_cells(exports: Exports, files: DataFrame, metrics: list[str] | None, known: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): one row per product line and period with its metric
    cells still raw, and the lines with a blank ASIN.

    rows: file_id, line_no, ASIN, Brand_Name, period_type, period_label,
    period_start, Week_Year, Week_Number, places, cells."""
    dl = _keyed(exports, weekly_layout(exports, files, metrics, known))
    rows = dl.filter(~is_blank(F.col("ASIN"))).select(
        "file_id", "line_no", "ASIN", _field(F.col("brand_pos")).alias("Brand_Name"), "fields", F.inline("periods"))
    return rows.withColumn("cells", F.transform("places", cell_at)).drop("fields"), _blank(dl)


def with_metrics(rows: DataFrame, metrics: list[str]) -> DataFrame:
    """Rows of ``period_cells`` with one cleaned column per metric."""
    # A generator boundary: filters on a metric don't make Spark clean the cells twice.
    rows = rows.withColumn("cells", clean_cells(F.col("cells")))
    return rows.select(*[c for c in rows.columns if c not in ("places", "cells")],
                       F.inline(F.array(F.struct(*[F.col("cells")[i].alias(m) for i, m in enumerate(metrics)]))))


def period_rows(files: DataFrame, lines: DataFrame, metrics: list[str] = FACT_METRICS) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) for all weekly-performance exports, CSV and JSON.

    rows: file_id, line_no, ASIN, Brand_Name, period_type, period_label,
    period_start, Week_Year, Week_Number and one double per metric.
    rejects: file_id, line_no, reason for data lines with a blank ASIN."""
    rows, rejects = period_cells(Exports(weekly_files(files), lines), files, metrics)
    return with_metrics(rows, metrics), rejects


def select_week(files: DataFrame, lines: DataFrame, week: int | None = None) -> DataFrame:
    """One week of each weekly export under canonical names, long form:
    file_id, line_no, ASIN, column, value (metrics) or text (static columns)."""
    wf = weekly_csv_files(files)
    audit = audit_for(wf, lines).filter(F.col("confidence") != "ERROR")
    chosen = audit.groupBy("file_id").agg(F.max("week_number").alias("max_week"))
    pick = F.lit(week) if week is not None else F.col("max_week")
    a = audit.join(chosen, "file_id").filter(
        (F.col("matched_pattern") == "static_column") | (F.col("week_number") == pick)
    )
    cols = a.groupBy("file_id", "mapped_column").agg(
        F.min("col_pos").alias("col_pos"),
        F.bool_or(F.col("matched_pattern") == "static_column").alias("is_static"),
    )
    layout = cols.groupBy("file_id").agg(
        F.collect_list(F.struct("mapped_column", "col_pos", "is_static")).alias("cols"),
        F.min(F.when(F.col("mapped_column") == "ASIN", F.col("col_pos"))).alias("asin_pos"),
    )
    dl = data_lines(wf, lines).join(layout, "file_id").withColumn("ASIN", F.trim(_field(F.col("asin_pos"))))
    dl = dl.filter(F.col("ASIN").isNotNull() & (F.col("ASIN") != ""))
    x = dl.select("file_id", "line_no", "ASIN", "fields", F.inline("cols"))
    x = x.select("file_id", "line_no", "ASIN", "mapped_column", "is_static", _field(F.col("col_pos")).alias("raw"))
    x = clean_columns(x, {"cleaned": F.col("raw")})
    return x.select(
        "file_id", "line_no", "ASIN", F.col("mapped_column").alias("column"),
        F.when(~F.col("is_static"), F.col("cleaned")).alias("value"),
        F.when(F.col("is_static"), F.col("raw")).alias("text"),
    )


def conform_schema(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Weekly export rows as canonical sales rows (nine columns, fixed types)."""
    rows, _ = period_rows(files, lines, FACT_METRICS + SALES_EXTRA)
    return conform_rows(rows, files)


def conform_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    names = files.select("file_id", F.col("file_name").alias("source_file"))
    r = rows.join(names, "file_id")
    return r.select(
        F.col("ASIN"), F.col("ASIN").alias("SKU"), F.col("period_start").alias("Snapshot_Date"),
        F.coalesce(F.col("Brand_Name"), F.lit("")).alias("Product_Title"),
        F.coalesce(F.col("Ordered_Revenue"), F.lit(0.0)).alias("Ordered_Revenue"),
        F.coalesce(F.col("Ordered_Units"), F.lit(0.0)).cast("bigint").alias("Ordered_Units"),
        F.coalesce(F.col("Cost_Price"), F.lit(0.0)).alias("CCOGS"),
        F.coalesce(F.col("Deal_GMS"), F.lit(0.0)).alias("Promotional_Rebates"),
        F.coalesce(F.col("source_file"), F.lit("")).alias("source_file"),
    )


def weekly_line_asins(files: DataFrame, lines: DataFrame) -> DataFrame:
    """file_id, line_no, ASIN (trimmed, upper-cased, non-blank) of every data
    line of the weekly-performance CSV exports."""
    wf = weekly_csv_files(files)
    audit = audit_for(wf, lines).filter(
        (F.col("matched_pattern") == "static_column") & (F.col("metric_name") == "ASIN")
    )
    pos = audit.groupBy("file_id").agg(F.min("col_pos").alias("asin_pos"))
    dl = data_lines(wf, lines).join(pos, "file_id")
    out = dl.select("file_id", "line_no", F.upper(F.trim(_field(F.col("asin_pos")))).alias("ASIN"))
    return out.filter(F.col("ASIN").isNotNull() & (F.col("ASIN") != ""))
