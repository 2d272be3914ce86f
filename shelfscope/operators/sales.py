"""Canonical sales rows from every kind of drop-zone file.

Sales history exports name their columns in several ways; aliases map them to
nine canonical columns.  Daily reports are ragged text read line by line.
Weekly exports are reshaped by :mod:`shelfscope.operators.reshape`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.files import classify_files, file_types, filename_attributes
from shelfscope.operators.headers import decode_headers
from shelfscope.operators.reshape import PERIOD_TYPES, cell_at, clean_cells, is_blank, weekly_layout
from shelfscope.session import materialize
from shelfscope.sources.dropzone import (
    ALLOWED_SUFFIXES, EXCEL_SUFFIXES, HISTORICAL_FOLDER, SELECTION_FOLDER, Exports, clean_lines, csv_export_files,
    file_manifest, header_layout, header_positions, in_folder,
)

SALES_COLUMNS = ["ASIN", "SKU", "Snapshot_Date", "Product_Title", "Ordered_Revenue", "Ordered_Units",
                 "CCOGS", "Promotional_Rebates", "source_file"]

# Source-column aliases per canonical sales column, in order of preference.
ALIASES = {
    "ASIN": ["ASIN", "matched_asin#1.value", "asin"],
    "SKU": ["SKU"],
    "Product_Title": ["Product Title", "Product_Title", "item_name.value", "Title", "Brand Name"],
    "Ordered_Revenue": ["Product Sales", "Ordered Product Sales", "Product GMS", "Ordered Revenue",
                        "Retail Net OPS", "All Net OPS", "3P Net OPS", "NET_OPS"],
    "Ordered_Units": ["Ordered Units", "Net Ordered Units", "Retail Net Units", "All Net Units", "3P Net Units", "NET_UNITS"],
    "CCOGS": ["CCOGS", "CP", "NET_SPOT_CP"],
    "Promotional_Rebates": ["Promotional Rebates", "Deal GMS"],
}
MONEY_TARGETS = ("Ordered_Revenue", "CCOGS", "Promotional_Rebates")
DAILY_PERIOD = "Selected period so far"
DAILY_MERCHANT = "All"


def alias_places(header_fields: Column) -> Column:
    """The header that feeds each target: an array of (target_order, contained,
    alias_order, col_pos, raw_header, target).

    A target takes the first alias that equals a header, else the first contained
    in one (smallest position first). A header feeds one target at most, earlier
    targets first; headers with '%' never feed money columns."""
    aliases = F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(order).alias("target_order"), F.lit(a.lower()).alias("alias"), F.lit(i).alias("alias_order"))
        for order, (t, names) in enumerate(ALIASES.items()) for i, a in enumerate(names)])

    def fitting(header: Column, i: Column) -> Column:
        low = F.lower(F.trim(header))
        fits = F.filter(aliases, lambda a: (F.instr(low, a["alias"]) > 0) & ~(a["target"].isin(*MONEY_TARGETS) & header.contains("%")))
        return F.transform(fits, lambda a: F.struct(
            a["target_order"].alias("target_order"), (low != a["alias"]).alias("contained"), a["alias_order"].alias("alias_order"),
            (i + 1).alias("col_pos"), header.alias("raw_header"), a["target"].alias("target")))

    candidates = F.array_sort(F.flatten(F.transform(header_fields, fitting)))

    def take(taken: Column, c: Column) -> Column:
        used = F.exists(taken, lambda t: (t["target"] == c["target"]) | (t["col_pos"] == c["col_pos"]))
        return F.when(used, taken).otherwise(F.array_append(taken, c))

    return F.aggregate(candidates, F.filter(candidates, lambda c: F.lit(False)), take)


def historical_csv_files(files: DataFrame) -> DataFrame:
    return csv_export_files(files).filter(in_folder(F.col("folder"), HISTORICAL_FOLDER))


def resolve_aliases(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(file_id, target, col_pos, raw_header) of the sales history files."""
    headers = header_layout(historical_csv_files(files), lines)
    return headers.select("file_id", F.inline(alias_places(F.col("header_fields")))).select("file_id", "target", "col_pos", "raw_header")


def parse_date(text):
    t = F.trim(text)
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "M/d/yyyy"))


def date_columns(headers: DataFrame) -> DataFrame:
    """Per file: ``date_pos``, the first date-like column (its header mentions date,
    week ending or day and holds no period), and ``has_period``, whether any
    header is for a week or date range."""
    decoded = decode_headers(header_positions(headers))
    low = F.lower("raw_header")
    like = (low.contains("date") | low.contains("week ending") | low.contains("day")) & ~F.col("period_type").isin(*PERIOD_TYPES)
    return decoded.groupBy("file_id").agg(F.min(F.when(like, F.col("col_pos"))).alias("date_pos"), F.bool_or(F.col("period_type").isin("week", "daterange")).alias("has_period"))


def file_dates(files: DataFrame, as_of: str | None) -> DataFrame:
    """The date of a file's rows that have none: file_id, date, source."""
    named, other = F.col("file_date"), F.lit(as_of).cast("date") if as_of else F.current_date()
    return files.join(filename_attributes(files).select("file_id", "file_date"), "file_id").select(
        "file_id", F.coalesce(named, F.to_date("modified"), other).alias("date"),
        F.when(named.isNotNull(), "filename").when(F.col("modified").isNotNull(), "modified").otherwise("as_of").alias("source"))


_PLACE = "struct<col_pos:int,hundredfold:boolean>"
#: What a line of a file gives: one sales row each. Positions are null where a file has no such column.
_SALES = f"array<struct<date_pos:int,date:date,sku_pos:int,title_pos:int,places:array<{_PLACE}>>>"
_MEASURES = ["Ordered_Revenue", "Ordered_Units", "CCOGS", "Promotional_Rebates"]


def snapshot_layout(headers: DataFrame, dates: DataFrame, files: DataFrame, as_of: str | None) -> DataFrame:
    """Layout of files with one sales row a line: file_id, asin_pos, sales."""
    found = headers.withColumn("found", alias_places(F.col("header_fields"))).join(dates, "file_id").join(file_dates(files, as_of), "file_id")

    def at(target: str) -> Column:
        return F.get(F.filter("found", lambda c: c["target"] == target), 0)["col_pos"]

    places = F.array(*[F.struct(at(m).alias("col_pos"), F.lit(False).alias("hundredfold")) for m in _MEASURES])
    sale = F.struct(F.col("date_pos"), F.col("date"), at("SKU").alias("sku_pos"), at("Product_Title").alias("title_pos"), places.alias("places"))
    return found.select("file_id", at("ASIN").alias("asin_pos"), F.array(sale).cast(_SALES).alias("sales"))


def period_sales_layout(exports: Exports, files: DataFrame) -> DataFrame:
    """Layout of weekly exports, with a sales row for each line and period."""
    layout = weekly_layout(exports, files, ["Ordered_Revenue", "Ordered_Units", "Cost_Price", "Deal_GMS"])
    none = F.lit(None).cast("int")
    sales = F.transform("periods", lambda p: F.struct(
        none.alias("date_pos"), p["period_start"].alias("date"), none.alias("sku_pos"), F.col("brand_pos").alias("title_pos"),
        F.transform(p["places"], lambda x: F.struct(x["col_pos"].alias("col_pos"), x["hundredfold"].alias("hundredfold"))).alias("places")))
    return layout.select("file_id", "asin_pos", sales.cast(_SALES).alias("sales"))


def sales_rows(rows: DataFrame, layout: DataFrame, files: DataFrame, origin: tuple[str, ...] = ()) -> DataFrame:
    """Every line as the sales rows that its file's layout names, whatever kind of
    file it is. Lines with a blank ASIN give none. ``origin`` names columns of the
    lines or the layout to add."""
    def text(pos: Column) -> Column:
        return F.get(F.col("fields"), pos - 1)

    r = rows.join(layout, "file_id").withColumn("ASIN", F.trim(text(F.col("asin_pos")))).filter(~is_blank(F.col("ASIN")))
    r = r.join(files.select("file_id", "file_name"), "file_id").select("ASIN", "file_name", "fields", *{"upper", *origin}, F.inline("sales"))
    values = clean_cells(F.transform("places", cell_at))
    r = r.select(
        F.when(F.col("upper"), F.upper("ASIN")).otherwise(F.col("ASIN")).alias("ASIN"), text(F.col("sku_pos")).alias("SKU"),
        F.coalesce(parse_date(text(F.col("date_pos"))), "date").alias("Snapshot_Date"), F.coalesce(text(F.col("title_pos")), F.lit("")).alias("Product_Title"),
        values.alias("values"), F.col("file_name").alias("source_file"), *origin)
    number = {m: F.coalesce(F.col("values")[i], F.lit(0.0)).cast("bigint" if m == "Ordered_Units" else "double").alias(m) for i, m in enumerate(_MEASURES)}
    sku = F.when(is_blank(F.col("SKU")), F.col("ASIN")).otherwise(F.col("SKU")).alias("SKU")
    return r.select(*[{**number, "SKU": sku}.get(c, c) for c in SALES_COLUMNS], *origin)


def snapshot_date(files: DataFrame, lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """The date of every data line of the sales history, and where it is from."""
    exports = Exports(historical_csv_files(files), lines)
    layout = date_columns(exports.headers).join(file_dates(files, as_of), "file_id")
    written = parse_date(F.get(F.col("fields"), F.col("date_pos") - 1))
    return exports.rows.join(layout, "file_id").select(
        "file_id", "line_no", F.coalesce(written, "date").alias("Snapshot_Date"), F.when(written.isNotNull(), "column").otherwise(F.col("source")).alias("source"))


def normalize_snapshot(files: DataFrame, lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """The sales history as canonical sales rows."""
    exports = Exports(historical_csv_files(files), lines)
    layout = snapshot_layout(exports.headers, date_columns(exports.headers), files, as_of)
    return sales_rows(exports.rows, layout.withColumn("upper", F.lit(False)), files)


# ---------------------------------------------------------------- daily reports

_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def daily_cells(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per daily-report matrix line and date column."""
    daily = classify_files(files, lines).filter(F.col("file_type") == "daily").select("file_id")
    ln = clean_lines(lines).join(daily, "file_id")
    bounds = ln.groupBy("file_id").agg(F.min(F.when(F.col("text").startswith("Period,"), F.col("line_no"))).alias("h"))
    ln = ln.join(bounds.filter(F.col("h").isNotNull()), "file_id")
    ends = ln.filter((F.col("line_no") > F.col("h")) & (F.trim("text") == "")).groupBy("file_id").agg(F.min("line_no").alias("e"))
    ln = ln.join(ends, "file_id", "left")
    hdr = ln.filter(F.col("line_no") == F.col("h")).select(
        "file_id", F.split(F.col("text"), ",").alias("hf"))
    body = ln.filter((F.col("line_no") > F.col("h")) & (F.col("e").isNull() | (F.col("line_no") < F.col("e"))))
    body = body.select("file_id", "line_no", F.split(F.col("text"), ",").alias("f")).join(hdr, "file_id")
    cells = body.select(
        "file_id", F.regexp_replace(F.get(F.col("f"), 0), " (Retail|3P)$", "").alias("period"),
        F.get(F.col("f"), 1).alias("merchant_type"), F.get(F.col("f"), 2).alias("metric_type"),
        F.posexplode(F.slice("hf", F.lit(4), F.size("hf"))).alias("p", "d"), "f",
    )
    v = F.trim(F.get(F.col("f"), F.col("p") + 3))
    return cells.select(
        "file_id", "period", "merchant_type", "metric_type",
        F.try_to_date(F.regexp_replace(F.trim("d"), "^\\S+\\s+", ""), "MMM dd yyyy").alias("day"),
        F.when(v.rlike(_NUMBER), v.try_cast("double")).alias("value"),
    )


def daily_rows(cells: DataFrame, files: DataFrame, period: str = DAILY_PERIOD, merchant: str = DAILY_MERCHANT) -> DataFrame:
    """One sales row per day of each report, for one period and merchant type."""
    selected = (F.col("period") == period) & (F.col("merchant_type") == merchant)
    sums = {name: F.coalesce(F.sum(F.when(selected & (F.col("metric_type") == metric), F.col("value"))), F.lit(0.0))
            for name, metric in (("Ordered_Revenue", "NET_OPS"), ("Ordered_Units", "NET_UNITS"), ("CCOGS", "NET_SPOT_CP"))}
    days = cells.groupBy("file_id", "day").agg(*[total.alias(name) for name, total in sums.items()]).join(files.select("file_id", "file_name"), "file_id")
    return days.select(
        F.lit("").alias("ASIN"), F.lit("").alias("SKU"), F.col("day").alias("Snapshot_Date"), F.lit("").alias("Product_Title"), "Ordered_Revenue",
        F.col("Ordered_Units").cast("bigint").alias("Ordered_Units"), "CCOGS", F.lit(0.0).alias("Promotional_Rebates"), F.col("file_name").alias("source_file"))


def normalize_daily(files: DataFrame, lines: DataFrame) -> DataFrame:
    return daily_rows(daily_cells(files, lines), files)


# ---------------------------------------------------------------- whole drop zone

def loaded_files(files: DataFrame) -> DataFrame:
    """The manifest files that hold sales: all but the watch lists."""
    return file_manifest(files, (*ALLOWED_SUFFIXES, ".jsonl")).filter(~in_folder(F.col("folder"), SELECTION_FOLDER))


def exported_sales(files: DataFrame, lines: DataFrame, as_of: str | None = None, origin: tuple[str, ...] = ()) -> DataFrame:
    """Sales rows of ``loaded_files``, all but the daily reports.

    One table says for each file where its lines' figures are, so all lines take
    the same step. ``origin`` may name file_id, line_no and ``upper``, which is true
    for exports with a row for each line and period."""
    exports = Exports(files, lines)
    dates = date_columns(exports.headers)
    routes = file_types(files, exports.headers).join(dates, "file_id").join(files.select("file_id", "suffix"), "file_id").select(
        "file_id", F.when((F.col("file_type") == "daily") & (F.col("suffix") == ".csv"), "daily").when((F.col("file_type") != "historical") & F.col("has_period"), "periods").otherwise("snapshot").alias("route"))
    periods = period_sales_layout(exports, files).withColumn("for", F.lit("periods"))
    snapshots = snapshot_layout(exports.headers, dates, files, as_of).withColumn("for", F.lit("snapshot"))
    layout = periods.unionByName(snapshots).join(routes, "file_id").filter(F.col("for") == F.col("route"))
    layout = materialize(layout.select("file_id", "asin_pos", "sales", (F.col("route") == "periods").alias("upper")))
    return sales_rows(exports.rows, layout, files, origin)


def scan_dropzone(files: DataFrame, lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Sales rows of every manifest file outside the selection folder.

    The first rule that fits decides, wherever a file lies and for CSV and JSON
    alike: daily reports in CSV → daily rows; historical files → one row a line;
    a week or date range in any header → one row per line and period; all others →
    one row a line. ``load_rejects`` lists what is left out; empty files add nothing."""
    m = loaded_files(files)
    daily = daily_rows(daily_cells(m.filter(F.col("suffix") == ".csv"), lines), m)
    return daily.unionByName(exported_sales(m, lines, as_of))


def load_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Everything that the load leaves out: file_id, file_name, line_no, reason, text.

    ``unreadable``: spreadsheets and malformed JSON, line_no null. ``no_asin``: files
    with data but no column for the product key, line_no null. ``blank_asin``: each
    line or JSON record without a key, with its text. Daily reports have no keys
    and give none; nor do files without data."""
    m = loaded_files(files)
    exports = Exports(m, lines)
    asin = F.get(F.filter(alias_places(F.col("header_fields")), lambda c: c["target"] == "ASIN"), 0)["col_pos"]
    keyed = exports.headers.select("file_id", asin.alias("asin_pos")).join(file_types(m, exports.headers).filter("file_type <> 'daily'"), "file_id").drop("file_type")
    rows = exports.rows.join(keyed, "file_id")
    blank = rows.filter(F.col("asin_pos").isNotNull() & is_blank(F.get(F.col("fields"), F.col("asin_pos") - 1)))
    whole = rows.filter(F.col("asin_pos").isNull()).select("file_id").distinct().withColumn("reason", F.lit("no_asin"))
    whole = whole.unionByName(exports.rejects.select("file_id", "reason")).unionByName(
        m.filter(F.col("suffix").isin(*EXCEL_SUFFIXES)).select("file_id", F.lit("unreadable").alias("reason")))
    found = blank.select("file_id", "line_no", F.lit("blank_asin").alias("reason"), "text").unionByName(whole, allowMissingColumns=True)
    return found.join(m.select("file_id", "file_name"), "file_id").select("file_id", "file_name", "line_no", "reason", "text")
