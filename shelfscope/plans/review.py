"""The weekly review: facts, grades, issues, anomalies and summaries.

All weeks and vendors are handled in one plan; the scope of a report (ALL or a
vendor) is a key column, not a loop.  ``weekly_review`` builds the fact table
once and derives every report table from it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators import audit, exports, grading, headers, history, issues, stats
from shelfscope.operators import facts as fx
from shelfscope.operators.reshape import blank_lines
from shelfscope.session import materialize

log = logging.getLogger(__name__)


def analyze_performance(facts: DataFrame, anomalies: bool = True, quality: bool = True,
                        rows: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(detail, summary): detail has the key, the _RAG grades, the _Anomaly
    flags (when ``anomalies``) and Data_Quality_Flag (when ``quality``);
    summary holds summary_stats, rag_distribution and, given the raw period
    rows, quality_issues."""
    detail = facts.select(*grading.KEY, *grading.rag_columns(facts))
    if anomalies:
        detail = detail.join(stats.zscore_anomalies(facts), grading.KEY)
    if quality:
        detail = detail.join(grading.quality_flag(facts), grading.KEY)
    summary = {
        "summary_stats": stats.summary_stats(facts),
        "rag_distribution": stats.rag_distribution(grading.rag_status(facts)),
    }
    if rows is not None:
        summary["quality_issues"] = stats.quality_issues(rows)
    return detail, summary


def report_rows(facts: DataFrame, top: DataFrame) -> DataFrame:
    """Every report's products with figures, grades, comparisons and their rank
    among the reports' top issues ``top``.

    Anomalies are judged among the report's own rows, all else among the
    week's, so only they can differ between two reports on one product."""
    ranks = top.groupBy(*stats.WEEK, "scope", "ASIN").agg(F.min("rank").alias("issue_rank"))
    rows = issues.row_insights(facts, keep=["Vendor_Code", *stats.KEY_METRICS, "Revenue_WoW"])
    for compared in (stats.peer_comparison, stats.decile_performers):
        rows = compared(rows, ["Ordered_Revenue"], keep=rows.columns)
    rows = rows.select("*", grading.trend_label(F.col("Revenue_WoW")).alias("Trend"), *grading.rag_columns(rows.select("Net_PPM")), grading.quality_flag_column())
    rows = stats.scoped(rows)
    flagged = stats.zscore_anomalies(rows, group=[*stats.WEEK, "scope"], keep=rows.columns)
    report = flagged.join(ranks, [*stats.WEEK, "scope", "ASIN"], "left")
    return report.select(
        *stats.WEEK, "scope", "ASIN", *stats.KEY_METRICS, "Revenue_WoW", "Trend", "Net_PPM_RAG", "Data_Quality_Flag",
        *[f"{m}_Anomaly" for m in stats.KEY_METRICS], "Ordered_Revenue_vs_Vendor", "Ordered_Revenue_Top_Decile",
        "Top_Metric", "Impact_Score", "issue_rank", "Automated_Commentary", "Next_Actions",
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` in a new folder, by year and week where it has them, read back."""
    weeks = [c for c in stats.WEEK if c in df.columns]
    writer = df.write.partitionBy(*weeks) if weeks else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def weekly_review(spark, files: DataFrame, lines: DataFrame, vendor_map: DataFrame, archive: DataFrame,
                  out: str | None, run_time: str, vendor: str | None = None, week: tuple[int, int] | None = None,
                  watch_list: DataFrame | None = None, archive_path: str | None = None) -> DataFrame:
    """Run the whole review; return the rows of every report.

    ``vendor`` keeps that vendor's reports, ``week`` (year, week) that week's;
    neither changes a remaining value.  ``watch_list`` (column ASIN) restricts
    the facts themselves.  With ``out``, a folder that doesn't exist yet, all
    report tables are written below it and the facts are appended to the
    archive at ``archive_path`` (by default ``<out>/archive``).  ``archive``
    is read as it stood before the run."""
    facts = fx.build_weekly_facts(files, lines, vendor_map, archive, watch_list)
    facts = _written(facts, f"{out}/weekly_facts") if out else materialize(facts)
    # Once written, the issues serve all that follows.
    scored = issues.score_issues(facts)
    scored = _written(scored, f"{out}/score_issues") if out else scored
    top = issues.top_issues(scored)
    top = _written(top, f"{out}/top_issues") if out else top
    report = report_rows(facts, top)
    if vendor is not None:
        report = report.where(F.col("scope") == vendor)
    if week is not None:
        report = report.where((F.col("Week_Year") == week[0]) & (F.col("Week_Number") == week[1]))
    if not out:
        return report

    rag = _written(grading.rag_status(facts), f"{out}/rag_status")
    audited = _written(headers.header_audit(files, lines), f"{out}/header_audit")
    settings = [(run_time, vendor, *(week or (None, None)), watch_list is not None)]
    tables = {
        "summary_stats": stats.summary_stats(facts),
        "rag_distribution": stats.rag_distribution(rag),
        "headline_metrics": stats.headline_metrics(facts),
        "vendor_scorecard": stats.vendor_scorecard(facts),
        "key_overlap": audit.key_overlap(files, lines),
        "rejected_rows": blank_lines(files, lines),
        "rejected_files": exports.scan_export(files, lines).where("status <> 'ok'"),
        "run_settings": spark.createDataFrame(settings, "run_time string, vendor string, year int, week int, watch_list boolean"),
    }
    for name, table in tables.items():
        _written(table, f"{out}/{name}")
    poor = _written(headers.header_gate(audited).where("success_pct < 95"), f"{out}/poor_headers")
    if count := poor.count():
        log.warning("%d exports have under 95 %% of their headers decoded; see %s/poor_headers", count, out)
    history.history_append(spark, facts, archive_path or f"{out}/archive", run_time, existing=archive)
    return _written(report, f"{out}/report")
