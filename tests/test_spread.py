"""Rows dealt over tasks by their number."""
from functools import partial

from pyspark.sql import functions as F

from shelfscope.operators import audit
from shelfscope.session import spread


def test_tasks_hold_a_bounded_number_of_rows(spark):
    rows = spark.range(40_000).select((F.col("id") % 5000).alias("k"))
    sizes = [r["count"] for r in spread(rows, "k", each=2000).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and sum(sizes) == 40_000 and max(sizes) < 3000
    assert spread(rows, "k", each=40_000) is rows


def test_a_spread_profile_is_the_same(spark, monkeypatch):
    cells = spark.range(600).selectExpr("id % 3 as file_id", "id as line_no", "1 as col_pos", "'Units' as raw_header", "string(id div 3) as raw_value")
    whole = audit.column_profile(cells).collect()
    monkeypatch.setattr(audit, "spread", partial(spread, each=50))
    told = audit.column_profile(cells)
    assert sorted(told.collect()) == sorted(whole)
    assert [(r.cells, r.distinct, r.median, r.max) for r in whole] == [(200, 200, 99.5, 199.0)] * 3


def test_a_profile_sorts_cells_once(spark, monkeypatch):
    values = ["7", "1", " 1", "", "N/A", "2", "2", "40", "1.0", "3"]
    cells = spark.createDataFrame([(1, i, 1, "Units", v) for i, v in enumerate(values)], "file_id long, line_no int, col_pos int, raw_header string, raw_value string")
    monkeypatch.setattr(audit, "spread", partial(spread, each=5))
    profile = audit.column_profile(cells)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Join" not in plan
    r = profile.first()
    assert (r.cells, r.nulls, r.distinct, r.duplicates, r.median, r.iqr_outliers, r.max) == (10, 2, 7, 2, 2.0, 1, 40.0)
