"""Checks what a weekly review wrote against the operators that compute it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.operators import facts as fx
from shelfscope.operators import grading, issues, stats
from shelfscope.plans.review import weekly_review
from shelfscope.session import materialize


def compare_tables(written: DataFrame, expected: DataFrame, relative: float = 1e-9) -> DataFrame:
    """Per week: rows_written, rows_expected, rows_missing, rows_extra, matches.

    Whole rows are compared over the columns of ``expected``. Each repetition
    counts, null equals null, and doubles may differ by ``relative``: rows alike in
    all else are paired in the order of their doubles."""
    doubles = [name for name, kind in expected.dtypes if kind == "double"]
    others = [name for name in expected.columns if name not in doubles]
    alike = Window.partitionBy(*others).orderBy(*doubles, F.lit(0))

    def numbered(table: DataFrame, side: str) -> DataFrame:
        rows = table.select(*expected.columns).withColumn("copy", F.row_number().over(alike))
        return rows.select([F.col(c).alias(f"{side}_{c}") for c in rows.columns])

    def close(name: str) -> Column:
        w, e = F.col(f"w_{name}"), F.col(f"e_{name}")
        return w.eqNullSafe(e) | F.coalesce(F.abs(w - e) <= relative * F.greatest(F.abs(w), F.abs(e)), F.lit(False))

    keys = [F.col(f"w_{c}").eqNullSafe(F.col(f"e_{c}")) for c in [*others, "copy"]]
    pairs = numbered(written, "w").join(numbered(expected, "e"), reduce(Column.__and__, keys), "full")
    there, wanted = F.col("w_copy").isNotNull(), F.col("e_copy").isNotNull()
    same = reduce(Column.__and__, map(close, doubles), there & wanted)
    counts = pairs.groupBy(*[F.coalesce(f"w_{c}", f"e_{c}").alias(c) for c in stats.WEEK]).agg(
        F.count_if(there).alias("rows_written"), F.count_if(wanted).alias("rows_expected"),
        F.count_if(wanted & ~same).alias("rows_missing"), F.count_if(there & ~same).alias("rows_extra"))
    return counts.withColumn("matches", (F.col("rows_missing") == 0) & (F.col("rows_extra") == 0))


def weekly_review_tables(spark: SparkSession, files: DataFrame, lines: DataFrame, vendor_map: DataFrame, archive: DataFrame, out: str, run_time: str) -> DataFrame:
    """Runs a weekly review into ``out``, a new folder, and compares the tables
    found there with facts and reports computed anew."""
    weekly_review(spark, files, lines, vendor_map, archive, out, run_time)
    facts = materialize(fx.build_weekly_facts(files, lines, vendor_map, archive))
    rag, scored = grading.rag_status(facts), issues.score_issues(facts)
    expected = {
        "weekly_facts": facts, "rag_status": rag, "score_issues": scored, "top_issues": issues.top_issues(scored), "summary_stats": stats.summary_stats(facts),
        "rag_distribution": stats.rag_distribution(rag), "headline_metrics": stats.headline_metrics(facts), "vendor_scorecard": stats.vendor_scorecard(facts)}
    checks = [compare_tables(spark.read.parquet(f"{out}/{name}"), table).select(F.lit(name).alias("report_table"), "*") for name, table in expected.items()]
    return reduce(DataFrame.unionByName, checks)
