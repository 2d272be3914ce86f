"""Quantiles, vendor trends and the check of written tables, on made-up figures."""
import random
from statistics import quantiles

import pytest

from shelfscope.operators import stats
from shelfscope.operators.quantiles import exact_quantiles
from shelfscope.plans.verify import compare_tables


def test_exact_quantiles(spark):
    rng = random.Random(2)
    groups = {"a": [rng.gauss(0, 9) for _ in range(999)], "b": [1.0] * 700 + [2.0] * 300, "c": [5.0], "d": [1.0, 2.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("e", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, value double").repartition(7), ["g"], [0.1, 0.5, 0.9])
    plan = found._jdf.queryExecution().toString().lower()
    assert "percentile" not in plan and "median" not in plan
    got = {r.g: r.q for r in found.collect()}
    assert got.pop("c") == [5.0, 5.0, 5.0]
    assert got == {g: pytest.approx([quantiles(groups[g], n=10, method="inclusive")[i] for i in (0, 4, 8)]) for g in "abd"}


def test_vendor_trend(spark):
    facts = spark.createDataFrame(
        [("A", 2026, 1, "V1", 10.0, 0.1), ("B", 2026, 1, "V2", None, 0.3), ("A", 2026, 2, "V1", 30.0, None)],
        "ASIN string, Week_Year int, Week_Number int, Vendor_Code string, Ordered_Revenue double, Net_PPM double")
    for name in set(stats.KEY_METRICS) - set(facts.columns):
        facts = facts.selectExpr("*", f"cast(null as double) {name}")
    archive = spark.createDataFrame(
        [("A", "V9", 2026, 1, "Ordered_Revenue", 99.0), ("B", "V1", 2026, 1, "Ordered_Revenue", 5.0), ("A", "", 2025, 52, "Ordered_Revenue", 20.0), ("A", "V1", 2025, 53, "Ordered_Revenue", 7.0)],
        "asin string, vendor_code string, year int, week_number int, metric_name string, metric_value double")
    got = {(r.scope, r.Week_Year, r.Week_Number, r.metric): tuple(r)[4:] for r in stats.vendor_trend(facts, archive).collect()}
    assert got == {
        ("ALL", 2025, 52, "Ordered_Revenue"): (1, 20.0, None, 20.0, 20.0, 20.0), ("ALL", 2026, 1, "Ordered_Revenue"): (2, 15.0, -0.25, 35.0, 35.0, 35.0),
        ("ALL", 2026, 2, "Ordered_Revenue"): (1, 30.0, 1.0, 65.0, 65.0, 30.0), ("V1", 2026, 1, "Ordered_Revenue"): (2, 15.0, None, 15.0, 15.0, 15.0),
        ("V1", 2026, 2, "Ordered_Revenue"): (1, 30.0, 1.0, 45.0, 45.0, 30.0), ("ALL", 2026, 1, "Net_PPM"): (2, 0.2, None, 0.2, 0.2, 0.2),
        ("V1", 2026, 1, "Net_PPM"): (1, 0.1, None, 0.1, 0.1, 0.1), ("V2", 2026, 1, "Net_PPM"): (1, 0.3, None, 0.3, 0.3, 0.3)}


def test_written_tables_are_compared_row_by_row(spark):
    def table(rows):
        return spark.createDataFrame([(2026, week, name, value) for week, name, value in rows], "Week_Year int, Week_Number int, name string, value double")

    right = [(week, name, value) for week in range(1, 7) for name, value in (("a", 1.0), ("a", 1.0), (None, None), ("b", 2.0))]
    written = [r for r in right if r != (2, "b", 2.0)] + [(3, "b", 2.0), (5, None, 1.0)]  # one lost, one doubled, one added
    written[written.index((4, "a", 1.0))] = (4, "a", 1.001)
    written[written.index((6, "b", 2.0))] = (6, "b", 2.0 + 1e-12)
    got = {r.Week_Number: tuple(r)[2:] for r in compare_tables(table(written), table(right)).collect()}
    assert got == {1: (4, 4, 0, 0, True), 2: (3, 4, 1, 0, False), 3: (5, 4, 0, 1, False), 4: (4, 4, 1, 1, False), 5: (5, 4, 0, 1, False), 6: (4, 4, 0, 0, True)}
