"""Drop-zone scans: file manifest, per-file layouts, CSV cells, JSON records.

The drop zone arrives as two tables: ``drop_files`` (one row per file) and
``drop_lines`` (one row per text line).  Every per-file decision (delimiter,
header fields, file type) is computed once into a small per-file table and
joined back to the lines by ``file_id``; Spark picks a broadcast at run time
when that table is small (adaptive execution) and a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import detect_delimiter, split_fields, strip_line
from shelfscope.session import materialize

# Suffixes kept by the manifest by default.
ALLOWED_SUFFIXES = (".csv", ".xlsx", ".xls", ".xlsm", ".json")
# Operating-system files that are never data.
SYSTEM_FILES = ("thumbs.db", "desktop.ini")
# Spreadsheet formats that cannot be decoded as text.
EXCEL_SUFFIXES = (".xlsx", ".xls", ".xlsm")

WEEKLY_FOLDER = "weekly/performance"
HISTORICAL_FOLDER = "historical"
SELECTION_FOLDER = "selection"


def suffix_of(name: Column) -> Column:
    """Text from the last '.', lower-cased; '' when the name has no '.'."""
    return F.when(F.instr(name, ".") > 0, F.concat(F.lit("."), F.lower(F.substring_index(name, ".", -1)))).otherwise("")


def folder_of(path: Column) -> Column:
    """Path up to, not including, its last '/'."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def with_file_columns(files: DataFrame) -> DataFrame:
    return files.withColumn("suffix", suffix_of(F.col("file_name"))).withColumn("folder", folder_of(F.col("path")))


def file_manifest(files: DataFrame, allowed_suffixes=ALLOWED_SUFFIXES) -> DataFrame:
    """Files with allowed suffixes, skipping hidden and system files."""
    lname = F.lower(F.col("file_name"))
    f = with_file_columns(files)
    keep = (~lname.startswith(".")) & (~lname.isin(*SYSTEM_FILES)) & F.col("suffix").isin(*[s.lower() for s in allowed_suffixes])
    return f.filter(keep).select("file_id", "path", "file_name", "size_bytes", "modified", "suffix", "folder")


def in_folder(folder: Column, name: str) -> Column:
    return folder.endswith(name)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with the BOM (line 1) and one trailing carriage return removed."""
    return lines.select("file_id", "line_no", strip_line(F.col("text"), F.col("line_no") == 1).alias("text"))


def header_layout(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file with lines: header text, delimiter and header fields."""
    first = clean_lines(lines.filter(F.col("line_no") == 1))
    return (
        files.select("file_id").join(first, "file_id")
        .select("file_id", F.col("text").alias("header"))
        .withColumn("delim", detect_delimiter(F.col("header")))
        .withColumn("header_fields", split_fields(F.col("header"), F.col("delim")))
    )


def csv_export_files(files: DataFrame) -> DataFrame:
    """Manifest CSV files in the weekly-performance or historical folders."""
    m = file_manifest(files)
    return m.filter((F.col("suffix") == ".csv") & (in_folder(F.col("folder"), WEEKLY_FOLDER) | in_folder(F.col("folder"), HISTORICAL_FOLDER)))


def data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header of the given files, split into fields
    with each file's delimiter.  Columns: file_id, line_no, text, fields, header_fields."""
    layout = header_layout(files, lines)
    body = clean_lines(lines.filter(F.col("line_no") > 1)).filter(F.col("text") != "")
    return (
        body.join(layout.select("file_id", "delim", "header_fields"), "file_id")
        .select("file_id", "line_no", "text", split_fields(F.col("text"), F.col("delim")).alias("fields"), "header_fields")
    )


def explode_cells(rows: DataFrame) -> DataFrame:
    """One row per data line and header position with the raw header and text."""
    cells = F.transform(
        F.col("header_fields"),
        lambda h, i: F.struct(
            (i + 1).alias("col_pos"), h.alias("raw_header"),
            F.coalesce(F.get(F.col("fields"), i), F.lit("")).alias("raw_value"),
        ),
    )
    return rows.select("file_id", "line_no", F.inline(cells))


def scan_csv(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Cells of every CSV export: file_id, line_no, col_pos, raw_header, raw_value."""
    return explode_cells(data_lines(csv_export_files(files), lines))


def header_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per header field of the CSV exports: file_id, col_pos, raw_header."""
    return header_positions(header_layout(csv_export_files(files), lines))


# ---------------------------------------------------------------- JSON exports

_RECORDS = "array<map<string,string>>"
# Numbers outside strings; what lies before each is taken whole, strings included.
_JSON_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'
# Marks the text of a number while it passes through the JSON parser as a string.
_NUMBER_MARK = "\ue000"


def _objects(elements: Column) -> Column:
    """The JSON objects in ``elements``, text of objects with commas between
    them, as maps of text; null if anything else is there.

    Numbers keep their digits as written: they are parsed as strings."""
    marked = F.regexp_replace(elements, _JSON_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    plain = lambda key, v: F.when(F.instr(v, _NUMBER_MARK) > 0, F.regexp_replace(v, f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*)"', "$1")).otherwise(v)
    found = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), _RECORDS)
    return F.when(F.forall(found, lambda o: o.isNotNull()), F.transform(found, lambda o: F.transform_values(o, plain)))


def json_records(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON exports as (file_id, record_no, record), a record being a map of
    text, and the files that can't be read: file_id, file_name, reason.

    A file whose every non-empty line is one JSON object is read line by line.
    Otherwise it must be one array of objects, and its lines are joined in one
    task, as a parser needs the whole array."""
    jf = with_file_columns(files).filter(F.col("suffix").isin(".json", ".jsonl")).select("file_id", "file_name")
    text = F.trim(F.col("text"), F.lit(" \t"))
    jl = clean_lines(lines).join(jf.select("file_id"), "file_id").select("file_id", "line_no", text.alias("text")).filter(F.col("text") != "")
    parsed = jl.withColumn("found", F.when(F.col("text").startswith("{") & F.col("text").endswith("}"), _objects(F.col("text"))))
    one = F.coalesce(F.size("found") == 1, F.lit(False))
    forms = parsed.groupBy("file_id").agg(F.bool_and(one).alias("by_line"), F.min_by(F.left("text", F.lit(1)), "line_no").alias("start"))
    by_line = parsed.join(forms.filter("by_line"), "file_id").select("file_id", F.col("line_no").alias("record_no"), F.col("found")[0].alias("record"))

    whole = jl.join(forms.filter("not by_line and start = '['"), "file_id").groupBy("file_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "text")))["text"], "\n").alias("text"))
    whole = whole.select("file_id", F.when(F.col("text").endswith("]"), _objects(F.substring("text", F.lit(2), F.length("text") - 2))).alias("found"))
    elements = whole.select("file_id", F.posexplode("found").alias("p", "record")).select("file_id", (F.col("p") + 1).alias("record_no"), "record")

    bad = forms.filter("not by_line and start <> '['").select("file_id").unionByName(whole.filter(F.col("found").isNull()).select("file_id"))
    return by_line.unionByName(elements), bad.join(jf, "file_id").select("file_id", "file_name", F.lit("unreadable").alias("reason"))


def scan_json_with_rejects(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON exports as (file_id, record_no, key, value) plus a rejects table."""
    records, rejects = json_records(files, lines)
    return records.select("file_id", "record_no", F.explode("record").alias("key", "value")), rejects


def scan_json(files: DataFrame, lines: DataFrame) -> DataFrame:
    return scan_json_with_rejects(files, lines)[0]


def _json_object(levels: int) -> str:
    """A pattern for a JSON object with up to ``levels`` levels of objects in it."""
    inner = "|" + _json_object(levels - 1) if levels else ""
    return r'\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+"' + inner + r")*+\}"


def untouched_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The text behind every row of ``Exports``, as it came: file_id, line_no, raw_text.

    For a file that is one JSON array, these are the numbers and texts of its
    records, line breaks included; objects in records may be three levels deep."""
    json_files = files.filter(suffix_of(F.col("file_name")).isin(".json", ".jsonl")).select("file_id")
    text = F.trim(F.col("text"), F.lit(" \t"))
    starts = clean_lines(lines).join(json_files, "file_id").filter(text != "").groupBy("file_id").agg(F.min_by(F.left(text, F.lit(1)), "line_no").alias("start"))
    arrays = starts.filter("start = '['").select("file_id")
    whole = lines.join(arrays, "file_id").groupBy("file_id").agg(F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "text")))["text"], "\n").alias("text"))
    records = whole.select("file_id", F.posexplode(F.regexp_extract_all("text", F.lit(_json_object(3)), F.lit(0))).alias("p", "raw_text"))
    by_line = lines.join(files.select("file_id"), "file_id", "left_semi").join(arrays, "file_id", "left_anti")
    return by_line.select("file_id", "line_no", F.col("text").alias("raw_text")).unionByName(records.select("file_id", (F.col("p") + 1).alias("line_no"), "raw_text"))


# ---------------------------------------------------------------- CSV and JSON alike

class Exports:
    """CSV and JSON files as split lines.

    ``headers``: file_id, header_fields; ``rows``: file_id, line_no, text, fields, in
    the order of the headers; ``rejects``: file_id, file_name, reason of files that
    can't be read. The headers of a JSON file are the keys of all its records,
    in the order in which they first appear."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        suffix = suffix_of(F.col("file_name"))
        csv = files.filter(suffix == ".csv")
        records, self.rejects = json_records(files, lines)
        records = materialize(records)  # parsed once for the headers, the rows and the scale of percent columns
        # Most records of a file have the same keys, so few key lists are left to look through.
        lists = records.groupBy("file_id", F.map_keys("record").alias("keys")).agg(F.min("record_no").alias("first"))
        seen = lists.select("file_id", "first", F.posexplode("keys").alias("p", "key")).groupBy("file_id", "key").agg(F.min(F.struct("first", "p")).alias("at"))
        keys = seen.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("at", "key")))["key"].alias("header_fields"))
        record = F.col("record")
        fields = F.when(F.map_keys(record) == F.col("header_fields"), F.map_values(record)).otherwise(
            F.transform("header_fields", lambda key: F.element_at(record, key)))
        # Small, and read by every step that follows.
        known = materialize(header_layout(csv, lines).select("file_id", "delim", "header_fields").unionByName(keys.withColumn("delim", F.lit(None).cast("string"))))
        self.headers = known.select("file_id", "header_fields")
        body = clean_lines(lines.filter(F.col("line_no") > 1)).filter(F.col("text") != "").join(known.filter(F.col("delim").isNotNull()), "file_id")
        self.rows = body.select("file_id", "line_no", "text", split_fields(F.col("text"), F.col("delim")).alias("fields")).unionByName(
            records.join(known.filter(F.col("delim").isNull()), "file_id").select("file_id", F.col("record_no").alias("line_no"), F.to_json("record").alias("text"), fields.alias("fields")))


def header_positions(headers: DataFrame) -> DataFrame:
    """One row per header field: file_id, col_pos, raw_header."""
    return headers.select("file_id", F.posexplode("header_fields").alias("p", "raw_header")).select("file_id", (F.col("p") + 1).alias("col_pos"), "raw_header")
