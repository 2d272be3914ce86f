"""The whole drop zone as sales rows, from a few made-up exports."""
import json

from shelfscope.operators import sales

FILES = {
    "store/inbox/margins.csv": ["ASIN,Product GMS($)(11/24/2025-11/30/2025),Product GMS($)(12/01/2025-12/07/2025)", "C1,$1.00,$2.00"],
    "store/inbox/weekly-W49-2025.csv": ["ASIN,Product GMS($)(Week 48 ),Product GMS($)(Week 49 )", "W1,$3.00,$4.00"],
    "store/inbox/ranges.jsonl": [json.dumps({"ASIN": "J1", "Product GMS($)(11/24/2025-11/30/2025)": "$5.00"}),
                                 json.dumps({"ASIN": "J2", "Product GMS($)(12/01/2025-12/07/2025)": "$6.00"})],
    "store/inbox/totals.json": [json.dumps({"ASIN": "S1", "Product Sales": "7"}), json.dumps({"ASIN": "S2", "Ordered Units": "8", "Product Sales": "9"})],
    "store/historical/historical.csv": ["ASIN,Product Sales,Product GMS($)(Week 49 )", "H1,10,$11.00"],
    "store/inbox/daily.json": [json.dumps({"ASIN": "D1", "Product Sales": "12"})],
    "store/inbox/broken.json": ["{"],
}


def test_every_key_and_period_counts_wherever_a_file_lies(spark):
    files = spark.createDataFrame([(i, p, p.rsplit("/", 1)[1], 1) for i, p in enumerate(FILES)], "file_id bigint, path string, file_name string, size_bytes bigint")
    files = files.selectExpr("*", "timestamp'2025-12-10 00:00:00' modified")
    lines = spark.createDataFrame([(i, n, t) for i, x in enumerate(FILES.values()) for n, t in enumerate(x, 1)], "file_id bigint, line_no int, text string")
    rows = sales.scan_dropzone(files, lines, "2025-12-31")
    got = sorted((r.ASIN, str(r.Snapshot_Date), r.Ordered_Revenue, r.Ordered_Units) for r in rows.collect())
    assert [r for r in got if r[2] or r[3]] == [
        ("C1", "2025-11-24", 1.0, 0), ("C1", "2025-12-01", 2.0, 0), ("D1", "2025-12-10", 12.0, 0), ("H1", "2025-12-10", 10.0, 0), ("J1", "2025-11-24", 5.0, 0), ("J2", "2025-12-01", 6.0, 0),
        ("S1", "2025-12-10", 7.0, 0), ("S2", "2025-12-10", 9.0, 8), ("W1", "2025-11-24", 3.0, 0), ("W1", "2025-12-01", 4.0, 0)]


def test_everything_left_out_has_a_reason(spark):
    left_out = {
        "store/inbox/a.csv": ["ASIN;Product Sales", "A1;1", ";2", " \u00a0;3", "", "A1;1"], "store/inbox/b.jsonl": [json.dumps({"asin": None, "x": "1"}), json.dumps({"x": "2"}), json.dumps({"asin": "A2"})],
        "store/inbox/no key.csv": ["Name,Sales", "x,1", "y,2"], "store/inbox/only header.csv": ["Name,Sales"], "store/inbox/c.json": ["[1]"], "store/inbox/d.xlsx": [],
        "store/inbox/daily.csv": ["Key,Value", "x,1"], "store/selection/list.csv": ["ASIN", ""], "store/inbox/~$e.txt": []}
    rows = [(i, p, p.rsplit("/", 1)[1], 1) for i, p in enumerate(left_out)]
    files = spark.createDataFrame(rows, "file_id bigint, path string, file_name string, size_bytes bigint").selectExpr("*", "timestamp'2025-12-10 00:00:00' modified")
    lines = spark.createDataFrame([(i, n, t) for i, x in enumerate(left_out.values()) for n, t in enumerate(x, 1)], "file_id bigint, line_no int, text string")
    got = {(r.file_name, r.line_no, r.reason, r.text) for r in sales.load_rejects(files, lines).collect()}
    assert got == {
        ("a.csv", 3, "blank_asin", ";2"), ("a.csv", 4, "blank_asin", " \u00a0;3"), ("b.jsonl", 1, "blank_asin", '{"asin":null,"x":"1"}'), ("b.jsonl", 2, "blank_asin", '{"x":"2"}'),
        ("no key.csv", None, "no_asin", None), ("c.json", None, "unreadable", None), ("d.xlsx", None, "unreadable", None)}
