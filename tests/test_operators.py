import datetime as dt

import pytest

from shelfscope.operators import grading, stats, temporal
from shelfscope.operators.facts import WOW_METRICS


def _facts(spark, rows):
    cols = ("ASIN string, Week_Year int, Week_Number int, Vendor_Code string, Ordered_Revenue double, Ordered_Units double, "
            "Glance_Views double, Net_PPM double, Average_Selling_Price double, Revenue_WoW double, Units_WoW double, "
            "GlanceViews_WoW double, NetPPM_WoW double, ASP_WoW double")
    return spark.createDataFrame(rows, cols)


def test_rag_grades_and_boundaries(spark):
    f = _facts(spark, [(a, 2025, 50, "", 1.0, 1.0, 1.0, v, 1.0, None, None, None, None, None)
                       for a, v in [("A", 0.03), ("B", 0.10), ("C", 0.20), ("D", 0.05), ("E", 0.15), ("F", None)]])
    got = {r["ASIN"]: r["Net_PPM_RAG"] for r in grading.rag_status(f).collect()}
    assert got == {"A": "RED", "B": "AMBER", "C": "GREEN", "D": "AMBER", "E": "GREEN", "F": "N/A"}


def test_trend_labels(spark):
    f = _facts(spark, [(a, 2025, 50, "", 1.0, 1.0, 1.0, 0.2, 1.0, c, None, None, None, None)
                       for a, c in [("A", 0.06), ("B", -0.06), ("C", 0.05), ("D", None)]])
    got = {r["ASIN"]: r["Trend"] for r in grading.trend_direction(f).collect()}
    assert got == {"A": "↑ Improving", "B": "↓ Declining", "C": "→ Stable", "D": "N/A"}


def _panel(spark, rows):
    return spark.createDataFrame(rows, "ASIN string, Week_Year int, Week_Number int, Ordered_Revenue double, Ordered_Units double, "
                                       "Glance_Views double, Net_PPM double, Average_Selling_Price double")


def test_period_over_period_and_rolling(spark):
    p = _panel(spark, [("A", 2025, w, float(10 * w), None, None, 0.1 * w, None) for w in (1, 2, 3, 4)])
    wow = {r["Week_Number"]: r["Revenue_WoW"] for r in temporal.period_over_period(p).collect()}
    assert wow[1] is None and wow[2] == pytest.approx(1.0)
    roll = {r["Week_Number"]: r for r in temporal.rolling_windows(p).collect()}
    assert roll[4]["Ordered_Revenue_L4W"] == pytest.approx(100.0)
    assert roll[4]["Net_PPM_L4W"] == pytest.approx(0.25)


def test_to_date_null_rules(spark):
    p = _panel(spark, [("A", 2025, 2, 1.0, None, None, 1.0, None), ("A", 2025, 3, None, None, None, None, None),
                       ("A", 2025, 4, 2.0, None, None, 2.0, None)])
    got = {r["Week_Number"]: r for r in temporal.to_date_metrics(p).collect()}
    assert [got[w]["Ordered_Revenue_YTD"] for w in (2, 3, 4)] == [1.0, None, 3.0]
    assert [got[w]["Net_PPM_YTD"] for w in (2, 3, 4)] == [1.0, 1.0, 1.5]


def test_summary_and_outliers(spark):
    f = _facts(spark, [(f"A{i}", 2025, 10, "", float(v), None, None, None, None, None, None, None, None, None)
                       for i, v in enumerate([1, 2, 3, 4, 100])])
    s = {r["metric"]: r for r in stats.summary_stats(f).collect()}["Ordered_Revenue"]
    assert (s["rows"], s["count"], s["median"], s["sum"]) == (5, 5, 3.0, 110.0)
    assert s["mean"] == pytest.approx(22.0)
    o = {r["metric"]: r for r in stats.iqr_outliers(f).collect()}["Ordered_Revenue"]
    assert (o["q1"], o["q3"], o["outliers"]) == (2.0, 4.0, 1)
    d = {r["metric"]: r for r in stats.distribution_stats(f).collect()}["Ordered_Revenue"]
    assert d["p50"] == 3.0 and d["p90"] == pytest.approx(61.6)


def test_wow_metric_prefixes():
    assert [p for p, _ in WOW_METRICS] == ["Revenue", "Units", "GlanceViews", "NetPPM", "ASP"]


def test_week_calendar_month_of_monday(spark):
    h = spark.createDataFrame([("A", 2025, 1), ("A", 2025, 53)], "asin string, year int, week_number int")
    got = {r["Week_Number"]: r for r in temporal.week_calendar(h).collect()}
    assert got[1]["Week_Start_Date"] == dt.date(2024, 12, 30) and got[1]["Period_Year"] == 2024 and got[1]["Period_Month"] == 12
    assert got[53]["Week_Start_Date"] is None and got[53]["Period_Year"] is None
