"""Weekly exports give the same facts whichever way they are written."""
import datetime as dt
import json

from shelfscope.operators import facts, reshape
from shelfscope.sources import dropzone

HEADERS = ["ASIN", "Brand Name", "Product GMS($)(Week 49 )", "Net PPM(Week 49 )(%)", "PPM(Week 49 )(%)", "Mobile GV(Week 49 )", "Product GMS($)(Week 2 )"]
# Made-up products: Net PPM without a sign is in hundredths, PPM isn't.
LINES = [["b1 ", "Acme", "$1,000.50", "12.5", "0.4", "7", "$-3.00"], ["B2", "Acme", "2.000,25", "12.5%", "40%", "", "n/a"], ["", "", "$3,000", "99", "0.9", "8", ""]]


def tables(spark, named: dict[str, list[str]]):
    """drop_files and drop_lines with these files, a day apart."""
    files = [(i, path, path.rsplit("/", 1)[1], 1, dt.datetime(2026, 1, 10 + i)) for i, path in enumerate(named)]
    lines = [(i, n, text) for i, texts in enumerate(named.values()) for n, text in enumerate(texts, 1)]
    return (spark.createDataFrame(files, "file_id bigint, path string, file_name string, size_bytes bigint, modified timestamp"),
            spark.createDataFrame(lines, "file_id bigint, line_no int, text string"))


def test_csv_and_json_give_equal_metrics(spark):
    objects = [json.dumps(dict(zip(HEADERS, line))) for line in LINES]
    files, lines = tables(spark, {
        "x/weekly/performance/AAAAA-W49-W2-2026.csv": [";".join(line) for line in [HEADERS, *LINES]],
        "x/weekly/performance/AAAAA-W49-W2-2026.jsonl": objects,
        "x/weekly/performance/AAAAA-W49-W2-2026.json": ["[", *[o + "," for o in objects[:-1]], objects[-1], "]"]})
    rows, rejects = reshape.period_rows(files, lines)
    got = {}
    for r in rows.collect():
        got.setdefault(r.file_id, set()).add((r.ASIN, r.Week_Year, r.Week_Number, str(r.period_start), r.Ordered_Revenue, r.Net_PPM, r.PPM))
    assert got[0] == got[1] == got[2] == {
        ("B1", 2025, 49, "2025-12-01", 1000.5, 0.125, 0.4), ("B2", 2025, 49, "2025-12-01", 2000.25, 0.125, 0.4),
        ("B1", 2026, 2, "2026-01-05", -3.0, None, None), ("B2", 2026, 2, "2026-01-05", None, None, None)}
    assert sorted((r.file_id, r.line_no) for r in rejects.collect()) == [(0, 4), (1, 3), (2, 3)]


def test_every_metric_of_the_newest_export(spark):
    files, lines = tables(spark, {
        "x/weekly/performance/AAAAA-W49-2025.csv": [",".join(HEADERS[:4]), "B1,Acme,1,0.1"],
        "x/weekly/performance/AAAAA-W49-2025 (1).csv": ["ASIN,Mobile GV(Week 49 ),Shelf life(Week 49 ),Shelf Life(Week 49 ),Shelf Life(Week 49 ),Notes", "B1,5,6,,8,9"]})
    got = {(r.ASIN, r.metric, r.value, r.confidence) for r in facts.metric_facts(files, lines, {"Mobile GV": "Mobile_Glance_Views", "Shelf Life": "Shelf_Life_Days"}).collect()}
    assert got == {("B1", "Mobile_Glance_Views", 5.0, "HIGH"), ("B1", "Shelf_life", 6.0, "LOW")}


def test_json_text_is_kept(spark):
    files, lines = tables(spark, {
        "x/a.jsonl": ['{"a": 1.10, "b": {"c": [2.50, "3"]}, "d": "4.0 \\"5\\"", "e": null, "f": true, "g": 12345678901234567890123}', "", " "],
        "x/junk.jsonl": ['{"a": 1} junk'], "x/two.jsonl": ['{"a": 1}, {"a": 2}'], "x/mixed.json": ['{"a": 1}', "text"], "x/open.json": ['[{"a": 1}'], "x/empty.json": ["[]"]})
    rows, rejects = dropzone.scan_json_with_rejects(files, lines)
    assert {(r.file_id, r.record_no, r.key): r.value for r in rows.collect()} == {
        (0, 1, "a"): "1.10", (0, 1, "b"): '{"c":[2.50,"3"]}', (0, 1, "d"): '4.0 "5"', (0, 1, "e"): None, (0, 1, "f"): "true", (0, 1, "g"): "12345678901234567890123"}
    assert {r.file_name for r in rejects.collect()} == {"junk.jsonl", "two.jsonl", "mixed.json", "open.json"}
