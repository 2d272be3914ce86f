"""Line-level text helpers: BOM and carriage-return stripping, delimiter
detection and RFC 4180 field splitting, all as JVM-side regex expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters recognised in exports, in order of preference.
DELIMITERS = [",", ";", "\t", "|"]

_QUOTED = r'"(?:[^"]|"")*"'


def strip_line(text: Column, first_line: Column | None = None) -> Column:
    """Drop one trailing carriage return; on the first line also one leading BOM."""
    out = F.regexp_replace(text, "\r$", "")
    if first_line is not None:
        out = F.when(first_line, F.regexp_replace(out, "^﻿", "")).otherwise(out)
    return out


def detect_delimiter(header: Column) -> Column:
    """First of comma, semicolon, tab, pipe that appears outside double quotes."""
    bare = F.regexp_replace(header, _QUOTED, "")
    expr = F.lit(",")
    for d in reversed(DELIMITERS):
        expr = F.when(F.instr(bare, d) > 0, F.lit(d)).otherwise(expr)
    return expr


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
        F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)


def split_fields(line: Column, delim: Column) -> Column:
    """Split one CSV line into an array of unquoted fields (RFC 4180 quoting).

    One regex per line, built from the file's delimiter; consecutive lines of
    a file share the pattern, so it is compiled once per file and task."""
    d = F.when(delim == "|", F.lit("\\|")).otherwise(delim)
    pattern = F.concat(d, F.lit(f"({_QUOTED}|[^"), d, F.lit("]*)"))
    # With a delimiter in front of the line too, every field has one of its own, so blank fields count.
    raw = F.call_function("regexp_extract_all", F.concat(delim, line), pattern, F.lit(1))
    return F.transform(raw, _unquote)
