import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.functions import filenames, values
from shelfscope.functions.calendar import fiscal_fields, iso_monday
from shelfscope.functions.values import clean_columns

VALUES = [
    ("$1,234.56", 1234.56, False), ("AED 1,234.56", 1234.56, False), ("1.234,56", 1234.56, False),
    ("45%", 0.45, False), ("12.5 percent", 0.125, False), ("25 bps", 0.0025, False), ("10bp", 0.001, False),
    ("↓2.5%", -0.025, False), ("(1,234)", -1234.0, False), ("(15.23)", -15.23, False), ("45.6%", 0.456, False),
    ("(4.00)%", -0.04, False), ("12,5", 12.5, False), ("1,234", 1234.0, False), ("-4,00%", -0.04, False),
    ("N/A", None, False), ("--", None, False), ("", None, False), ("-", None, False), (None, None, False),
    ("abc", None, True), ("1d", None, True), ("#REF!", None, True), (" 21.50% ", 0.215, False),
]


def test_common_cells_are_read_as_by_all_rules(spark):
    texts = ["1", "-1.50", "$1,234.5", "-$12%", "12,5%", "1,234%", "€0,07", "1,23,456", "1.234,56", "12,", "+5", "1e5", "5%%", "٣", "", None]
    df = spark.createDataFrame([(texts,)], "raws array<string>")
    quick, all_rules = df.select(values.cleaned_cells(F.col("raws")), values._any_cells(F.col("raws"))).first()
    assert quick == all_rules


def test_clean_values(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in VALUES], "raw string")
    out = clean_columns(df, {"value": F.col("raw")}, {"value": "rejected"}).collect()
    for row, (raw, value, rejected) in zip(out, VALUES):
        assert row["rejected"] == rejected, raw
        if value is None:
            assert row["value"] is None, raw
        else:
            assert row["value"] == pytest.approx(value), raw


HEADERS = [
    ("Brand Name", "Brand Name", "", "", "static_column", "Brand_Name", "HIGH"),
    ("Product GMS($)(Week 49 )", "Product GMS", "$", "Week 49", "currency_week", "Ordered_Revenue", "HIGH"),
    ("Net PPM(Q1 2025)(%)", "Net PPM", "%", "Q1 2025", "quarter_pct", "Net_PPM", "HIGH"),
    ("SoROOS(%)(Week 49 )(%)", "SoROOS(%)", "%", "Week 49", "pct_metric_week_pct", "SoROOS_Pct", "HIGH"),
    ("Daily SoRoos%(Week 49 )(%)", "Daily SoRoos%", "%", "Week 49", "pct_suffix_week_pct", "Daily_SoRoos_Pct", "HIGH"),
    ("Net Receipts (Units)(Week 49 )", "Net Receipts", "units", "Week 49", "units_week", "Net_Receipts_Units", "HIGH"),
    ("GV(T12M )", "GV", "", "T12M", "t12m_only", "Glance_Views", "HIGH"),
    ("Product GMS($)(Jan 2025)", "Product GMS", "$", "Jan 2025", "currency_month", "Ordered_Revenue", "HIGH"),
    ("Mobile GV(Week 1 )", "Mobile GV", "", "Week 1", "week_only", "Mobile_GV", "MEDIUM"),
    ("Shelf Life(Week 1 )", "Shelf Life", "", "Week 1", "week_only", "Shelf_Life", "LOW"),
    ("Notes", "Notes", "", "", "NO_MATCH", None, "ERROR"),
    ("GV(11/24/2025-11/30/2025)", "GV", "", "11/24/2025-11/30/2025", "daterange_only", "Glance_Views", "HIGH"),
]


def test_decode_headers(spark):
    from shelfscope.operators.headers import audit_headers, decode_headers

    df = spark.createDataFrame([(1, i + 1, h[0]) for i, h in enumerate(HEADERS)], "file_id long, col_pos int, raw_header string")
    out = {r["raw_header"]: r for r in audit_headers(decode_headers(df)).collect()}
    for raw, metric, unit, label, pattern, column, conf in HEADERS:
        r = out[raw]
        assert (r["metric_name"], r["currency_unit"], r["period_label"], r["matched_pattern"], r["mapped_column"], r["confidence"]) == (
            metric, unit, label, pattern, column, conf), raw
    assert out["Product GMS($)(Week 49 )"]["week_number"] == 49
    assert out["GV(11/24/2025-11/30/2025)"]["period_start"] == dt.date(2025, 11, 24)


def test_iso_monday(spark):
    df = spark.createDataFrame([(2025, 1), (2025, 53), (2026, 53), (2025, 0), (2020, 53)], "y int, w int")
    got = [r[0] for r in df.select(iso_monday(F.col("y"), F.col("w"))).collect()]
    assert got == [dt.date(2024, 12, 30), None, dt.date(2026, 12, 28), None, dt.date(2020, 12, 28)]


def test_fiscal_calendar(spark):
    days = ["2025-02-01", "2025-03-01", "2026-01-30", "2026-01-31", "2019-12-31"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("d"))
    f = fiscal_fields(F.col("d"))
    got = [tuple(r) for r in df.select(f["Fiscal_Year"], f["Fiscal_Week"], f["Fiscal_Month"], f["Fiscal_Quarter"]).collect()]
    assert got == [(2025, 1, 1, 1), (2025, 5, 2, 1), (2025, 52, 12, 4), (2025, 53, 12, 4), (None, None, None, None)]


def test_filename_attributes(spark):
    import datetime

    rows = [("AB12C-W49-W52.csv", datetime.datetime(2025, 12, 30)), ("AB12C-W48-2025.csv", datetime.datetime(2026, 1, 3)),
            ("AB12C-W50-W1.csv", datetime.datetime(2026, 1, 9)), ("ab12c-W3.csv", datetime.datetime(2026, 1, 20)),
            ("X-DailyOrders_mkt_202601080103.csv", datetime.datetime(2026, 1, 8))]
    df = spark.createDataFrame(rows, "file_name string, modified timestamp")
    out = df.select(filenames.vendor_code(F.col("file_name")), filenames.week_number(F.col("file_name")),
                    filenames.file_year(F.col("file_name"), F.col("modified")), filenames.file_date(F.col("file_name"))).collect()
    assert [tuple(r) for r in out] == [
        ("AB12C", 52, 2025, None), ("AB12C", 48, 2025, None), ("AB12C", 1, 2026, None), (None, 3, 2026, None),
        (None, None, 2026, dt.date(2026, 1, 8)),
    ]


def test_split_fields_by_detected_delimiter(spark):
    from shelfscope.functions.text import detect_delimiter, split_fields

    rows = ['a,b,,"c,d","e""f"', 'x;y;"1;2"', "", "a,", "p|q|", "t\tu"]
    df = spark.createDataFrame([(r,) for r in rows], "l string")
    out = df.select(split_fields(F.col("l"), detect_delimiter(F.col("l"))).alias("f")).collect()
    assert [r["f"] for r in out] == [["a", "b", "", "c,d", 'e"f'], ["x", "y", "1;2"], [""], ["a", ""], ["p", "q", ""], ["t", "u"]]


def test_blank_fields_keep_their_place(spark):
    from shelfscope.functions.text import split_fields

    rows = [(d.join(["", "", "5", "6"]), d) for d in ",;\t|"] + [("", ","), ('"a,b",,"c""d"', ",")]
    got = [r.f for r in spark.createDataFrame(rows, "line string, d string").select(split_fields(F.col("line"), F.col("d")).alias("f")).collect()]
    assert got == [["", "", "5", "6"]] * 4 + [[""], ["a,b", "", 'c"d']]


def test_refunds_stay_negative(spark):

    rows = [("$-29.82", -29.82), ("AED -12.50", -12.5), ("-$3.00", -3.0), ("12.50", 12.5), ("(4.00)%", -0.04)]
    df = clean_columns(spark.createDataFrame(rows, "raw string, expected double"), {"value": F.col("raw")})
    assert all(abs(r.value - r.expected) < 1e-9 for r in df.collect())


def test_file_date_takes_the_first_valid_date(spark):
    from shelfscope.functions.filenames import file_date

    rows = [("A-99999999-20250131.csv", "2025-01-31"), ("A-2025-02-03.csv", "2025-02-03"), ("T12M_A_202503.csv", "2025-03-01"), ("plain.csv", None)]
    got = spark.createDataFrame(rows, "name string, expected string").select("expected", file_date(F.col("name")).cast("string").alias("d")).collect()
    assert all(r.d == r.expected for r in got)
