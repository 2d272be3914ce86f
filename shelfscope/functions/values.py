"""Formatted-text number cleaning as built-in Spark expressions.

Vendor exports store numbers as display text: ``$1,234.56``, ``1.234,56``,
``(4.00)%``, ``↓2.5%``, ``12.5 percent``, ``25 bps``, ``AED 1,234.56``.  The
rules, applied in order:

1. trim spaces and no-break spaces; the null tokens below give null (not a reject);
2. negative when wrapped in parentheses (also ``(4.00)%``), containing a down
   arrow or the word ``down``, or with ``-`` in front of what step 4 leaves;
3. percent when it contains ``%``, ``percent`` or ``pct``; basis points when it
   contains ``bps`` or the word ``bp``;
4. drop those marks and words, arrows, ``+``, spaces, currency symbols and
   three-letter upper-case currency codes (currencies are never converted);
5. with both ``,`` and ``.`` the later one is the decimal mark; with only commas a
   final group of one or two characters is decimal, otherwise commas group thousands;
6. what is left must be digits with at most one ``.``, else the cell is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that means "no value" (compared lower-cased after trimming).
NULL_TOKENS = ["", "null", "n/a", "none", "nan", "-", "--"]

_BLANKS = " \t\n\x0b\f\r\u00a0"


def _trimmed(raw: Column) -> Column:
    return F.trim(raw, F.lit(_BLANKS))


_MARKS = "(?i)percent|pct|bps|bp|down|[%()↓↘▼↑↗▲+$€£¥\\s\u00a0]"
_DOWN = "[↓↘▼]|down"
#: What most cells look like: 1234.5, -$1,234.56, 12.5%; and with a decimal comma, 1234,5 or 12,5%.
_COMMON = r"^-?[$€£¥]?(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?%?$"
_DECIMAL_COMMA = r"^-?[$€£¥]?[0-9]+,[0-9]{1,2}%?$"


def cleaned_cells(raws: Column) -> Column:
    """An array of text cells as an array of (value, missing, rejected, unit).

    ``unit`` tells whether the cell itself says percent or basis points. Cells in
    a common form are read at once, others by all the rules."""
    def common(text: Column, percent: Column) -> Column:
        size = text.try_cast("double")
        return F.struct(F.when(percent, size / 100.0).otherwise(size).alias("value"), F.lit(False).alias("missing"), F.lit(False).alias("rejected"), percent.alias("unit"))

    def read(t: Column) -> Column:
        return (F.when(t.rlike(_COMMON), common(F.translate(t, "$€£¥,%", ""), t.endswith("%")))
                .when(t.rlike(_DECIMAL_COMMA), common(F.translate(t, ",$€£¥%", "."), t.endswith("%")))
                .otherwise(F.get(_any_cells(F.array(t)), 0)))

    return F.transform(F.transform(raws, _trimmed), read)


def _any_cells(texts: Column) -> Column:
    """``cleaned_cells`` of trimmed cells in whatever form. Each step is one pass
    over the array, so that no step's expression is repeated."""
    def marked(t: Column) -> Column:
        low = F.lower(t)
        bare = F.regexp_replace(F.regexp_replace(t, _MARKS, ""), "[A-Z]{3}", "")
        plain = ~low.rlike("[%a-z(↓↘▼]")  # most cells, which need no further look
        points = low.rlike("bps|(?<![a-z])bp(?![a-z])")
        return F.struct(
            (t.isNull() | low.isin(*NULL_TOKENS)).alias("missing"), (bare.startswith("-") | ~plain & (t.startswith("(") & t.contains(")") | low.rlike(_DOWN))).alias("negative"),
            F.when(plain, 1.0).when(points, 10000.0).when(low.rlike("%|percent|pct"), 100.0).otherwise(1.0).alias("parts"), (~plain & low.rlike("%|percent|pct|bp")).alias("unit"),
            F.regexp_replace(bare, "^-", "").alias("text"))

    def number(text: Column) -> Column:
        comma, point = text.contains(","), text.contains(".")
        return (F.when(comma & point & text.rlike(",[^.]*$"), F.translate(F.translate(text, ".", ""), ",", "."))
                .when(comma & ~point & text.rlike(",[^,]{1,2}$"), F.translate(text, ",", "."))
                .when(comma, F.translate(text, ",", "")).otherwise(text))

    def read(c: Column) -> Column:
        size = F.when(c["text"].rlike("^([0-9]+\\.?[0-9]*|\\.[0-9]+)$"), c["text"].try_cast("double")) / c["parts"]
        return F.struct(F.when(~c["missing"], F.when(c["negative"], -size).otherwise(size)).alias("value"), c["missing"].alias("missing"),
                        (~c["missing"] & size.isNull()).alias("rejected"), c["unit"].alias("unit"))

    steps = F.transform(texts, marked)
    steps = F.transform(steps, lambda c: F.struct(c["missing"].alias("missing"), c["negative"].alias("negative"), c["parts"].alias("parts"), c["unit"].alias("unit"), number(c["text"]).alias("text")))
    return F.transform(steps, read)


def clean_columns(df: DataFrame, raws: dict[str, Column], rejected: dict[str, str] | None = None) -> DataFrame:
    """Add one cleaned double column per entry of ``raws`` (output name → raw
    text column), and optionally a boolean reject flag per output."""
    cells = df.select("*", cleaned_cells(F.array(*raws.values())).alias("__cells"))
    out = []
    for i, name in enumerate(raws):
        cell = F.col("__cells")[i]
        out.append(cell["value"].alias(name))
        if rejected and name in rejected:
            out.append(cell["rejected"].alias(rejected[name]))
    # a generator boundary: later filters on the cleaned values are not pushed
    # below it, so the cleaning steps are evaluated once per row
    return cells.select(*df.columns, F.inline(F.array(F.struct(*out))))


def has_explicit_unit(raw: Column) -> Column:
    """Whether the cell text itself says percent or basis points."""
    return F.lower(_trimmed(raw)).rlike("%|percent|pct|bp")


def trim_all(raw: Column) -> Column:
    """Trim spaces and no-break spaces from both ends."""
    return _trimmed(raw)
