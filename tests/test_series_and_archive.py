"""Weeks in a row and the upkeep of the archive, on made-up figures."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_monday
from shelfscope.operators import facts, history, series, stats
from shelfscope.operators.reshape import FACT_METRICS

ARCHIVE = "asin string, vendor_code string, week_number int, year int, metric_name string, metric_value double, processed_timestamp timestamp, source_file string"


def _archive(spark, rows):
    return spark.createDataFrame([(a, v, w, y, m, x, dt.datetime(2026, 1, run), f) for a, v, y, w, m, x, run, f in rows], ARCHIVE)


def _facts(spark, rows):
    names = ["ASIN", "Vendor_Code", "Week_Year", "Week_Number", *FACT_METRICS, "source_file"]
    types = ["string", "string", "int", "int", *["double"] * len(FACT_METRICS), "string"]
    return spark.createDataFrame([tuple({"source_file": "f.csv", **r}.get(n) for n in names) for r in rows], ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def _row(asin, year, week, vendor="V1", **metrics):
    return {"ASIN": asin, "Vendor_Code": vendor, "Week_Year": year, "Week_Number": week, **metrics}


def test_revenue_drivers_add_up(spark):
    facts = _facts(spark, [
        _row("A", 2026, 1, Ordered_Revenue=150.0, Ordered_Units=12.0, Glance_Views=80.0),
        _row("B", 2026, 1, "V2", Ordered_Revenue=30.0, Ordered_Units=3.0, Glance_Views=9.0),  # was V1's
        _row("C", 2026, 1, Ordered_Revenue=-5.0),
        _row("A", 2026, 3, Ordered_Revenue=1.0),  # no week before it
    ])
    old = [("A", "V1", 2025, 52, "Ordered_Revenue", 100.0, 1, "o"), ("A", "V1", 2025, 52, "Ordered_Units", 10.0, 1, "o"), ("A", "V1", 2025, 52, "Glance_Views", 100.0, 1, "o"),
           ("A", "V1", 2026, 1, "Ordered_Revenue", 999.0, 1, "o"), ("B", "V1", 2025, 52, "Ordered_Revenue", 20.0, 1, "o"), ("D", "", 2025, 52, "Ordered_Revenue", 7.0, 1, "o"),
           ("D", "", 2025, 53, "Ordered_Revenue", 7.0, 1, "o")]
    got = {(r.scope, r.Week_Year, r.Week_Number): tuple(r)[3:] for r in series.revenue_drivers(facts, _archive(spark, old)).collect()}
    # A: views fall to 0.8, units rise to 1.2, revenue a unit from 10 to 12.5
    assert got == {
        ("ALL", 2026, 1): pytest.approx((175.0, 127.0, 48.0, -20.0, 40.0, 30.0, 0.0, -7.0, 5.0)),
        ("V1", 2026, 1): pytest.approx((145.0, 120.0, 25.0, -20.0, 40.0, 30.0, 0.0, -20.0, -5.0))}


def test_red_spells(spark):
    facts = _facts(spark, [_row("A", 2026, 2, "V2", Net_PPM=0.01, SoROOS_Pct=0.5), _row("A", 2026, 1, Net_PPM=0.2), _row("B", 2026, 1, PPM=-0.5), _row("B", 2026, 2, PPM=0.05)])
    old = [("A", "V1", 2025, w, "Net_PPM", x, 1, "o") for w, x in ((48, 0.04), (50, -0.1), (51, 0.02), (53, 0.0))] + [("A", "", 2025, 52, "SoROOS_Pct", 0.9, 1, "o")]
    got = sorted(map(tuple, series.red_spells(facts, _archive(spark, old)).select("ASIN", "metric", "first_week", "last_week", "weeks", "open", "worst_value", "Vendor_Code").collect()))
    day = dt.date
    assert got == [
        ("A", "Net_PPM", day(2025, 11, 24), day(2025, 12, 15), 3, False, -0.1, "V1"), ("A", "Net_PPM", day(2026, 1, 5), day(2026, 1, 5), 1, True, 0.01, "V2"),
        ("A", "SoROOS_Pct", day(2025, 12, 22), day(2026, 1, 5), 2, True, 0.9, "V2"), ("B", "PPM", day(2025, 12, 29), day(2025, 12, 29), 1, False, -0.5, "V1")]


def test_compacted_archive_reads_as_before(spark, tmp_path):
    old = _archive(spark, [
        ("A", "V1", 2025, 1, "PPM", 1.0, 1, "x"), ("A", "V1", 2025, 1, "PPM", 1.0, 1, "x"), ("A", "V2", 2025, 1, "PPM", 2.0, 2, "x"), ("A", "V2", 2025, 2, "PPM", 2.0, 2, "x"),
        ("B", "V2", 2025, 2, "PPM", 2.0, 2, "x"), ("B", "V2", 2025, 2, "PPM", 2.0, 3, "x"), ("nan", "", 2025, 2, "PPM", 9.0, 2, "x"), (None, "", 2025, 60, "PPM", 9.0, 2, "x")])
    got = sorted(map(tuple, history.compact_archive(old, f"{tmp_path}/new").collect()))
    assert got == [(2025, 1, 3, 1, 0, 2, 1), (2025, 2, 4, 2, 1, 1, 0), (2025, 60, 1, 0, 1, 0, 0)]
    new = spark.read.parquet(f"{tmp_path}/new").select(old.columns)
    assert sorted(map(str, history.history_current(new).drop("runs").collect())) == sorted(map(str, history.history_current(old).drop("runs").collect()))
    again = history.compact_archive(new).selectExpr("sum(rows_before)", "sum(rows_after)").first()
    assert tuple(again) == (3, 3)


def test_an_append_reads_only_its_own_weeks(spark, tmp_path):
    path = f"{tmp_path}/archive"
    run = "2026-02-01 00:00:00"
    first = _facts(spark, [_row("A", 2025, w, PPM=float(w)) for w in range(1, 9)])
    assert history.history_append(spark, first, path, run) == 8
    second = _facts(spark, [_row("A", 2025, 3, PPM=3.0), _row("B", 2025, 3, PPM=1.0)])
    touched = history.weeks_of(spark.read.parquet(path), history.melt_facts(second, run))
    filters = touched._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in filters and "week_number" in filters
    assert [r.asin for r in history.append_run(spark, second, path, run).collect()] == ["B"]
    assert history.history_append(spark, second, path, run) == 0
    assert spark.read.parquet(path).count() == 9


def test_only_the_weeks_before_the_facts_are_read(spark, monkeypatch):
    # The week before 2026-W01 is 2025-W52; a fact without a week has none before.
    archive = _archive(spark, [("A", "V1", y, w, m, x, 1, "f") for y, w, m, x in [
        (2025, 52, "Ordered_Revenue", 50.0), (2025, 52, "PPM", 0.5), (2025, 51, "Ordered_Revenue", 7.0), (2026, 1, "Ordered_Revenue", 9.0)]])
    new = _facts(spark, [_row("A", 2026, 1, Ordered_Revenue=100.0), _row("B", 2026, 60, Ordered_Revenue=1.0)])
    new = new.withColumn("Week_Start_Date", iso_monday(F.col("Week_Year"), F.col("Week_Number")))
    read, panel = [], facts.history_panel
    monkeypatch.setattr(facts, "history_panel", lambda rows, metrics: read.append(rows.count()) or panel(rows, metrics))
    got = {r.ASIN: (r.prev_Ordered_Revenue, r.Revenue_WoW) for r in facts.add_archive_wow(new, archive).collect()}
    assert got == {"A": (50.0, 1.0), "B": (None, None)} and read == [1]
