"""Overlapping exports become one figure, and facts lead back to their lines. All
products and figures are made up for the tests."""
import datetime as dt

from shelfscope.operators import facts
from test_weekly_exports import tables

HISTORY = "ASIN,SKU,Date,Product Title,Ordered Product Sales,Ordered Units,CCOGS,Promotional Rebates"


def test_facts_lead_back_to_their_lines(spark):
    header = "ASIN,Brand Name,Product GMS($)(Week 49 ),Product GMS($)(Week 50 )"
    record = '{\n  "ASIN": "B1",\n  "Note": "a } \\" {",\n  "Product GMS($)(Week 49 )": "2"\n }'
    files, lines = tables(spark, {
        "x/weekly/performance/AAAAA-W49-W50-2025.csv": [header, "b1,Acme,$2.00,5\r", "B1,Acme,3,", ",,9,9"],
        "x/weekly/performance/AAAAA-W49-2025.json": ["[", *(" " + record + ",").split("\n"), ' {"ASIN": " "}]'],
        "x/weekly/performance/AAAAA-W49-2025.jsonl": ['{"ASIN": "B2", "Product GMS($)(Week 49 )": 1.10}']})
    got = facts.fact_sources(files, lines)
    assert sorted((r.ASIN, r.Week_Number, r.file_id, r.line_no, r.used, r.same_values, r.raw_text) for r in got.collect()) == [
        ("B1", 49, 0, 2, False, True, "b1,Acme,$2.00,5\r"), ("B1", 49, 0, 3, False, False, "B1,Acme,3,"), ("B1", 49, 1, 1, True, True, record),
        ("B1", 50, 0, 2, False, False, "b1,Acme,$2.00,5\r"), ("B1", 50, 0, 3, True, True, "B1,Acme,3,"),
        ("B2", 49, 2, 1, True, True, '{"ASIN": "B2", "Product GMS($)(Week 49 )": 1.10}')]
    assert {r.modified for r in got.filter("file_id = 1").collect()} == {dt.datetime(2026, 1, 11)}
