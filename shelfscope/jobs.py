"""Ready-to-run jobs over a folder of drop-zone tables.

Each job takes a SparkSession and the folder holding ``drop_files``,
``drop_lines``, ``vendor_map`` and ``review_history`` (Parquet) and returns a
DataFrame.  Jobs that also write report tables do so under the folder named
by the session setting ``shelfscope.output.dir`` (or ``<spark.checkpoint.dir>/
shelfscope``) when one is set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import (
    audit, cells, exports, facts, files as fo, grading, headers, history, issues, ledger, profitability,
    reshape, sales, series, stats, temporal, vendors,
)
from shelfscope.plans import review
from shelfscope.session import materialize, output_dir
from shelfscope.sources import dropzone as dz
from shelfscope.sources.tables import Tables

# Fixed run time stamped on archive rows by the archiving job.
DEFAULT_RUN_TIME = "2026-03-01 00:00:00"
# Date used for sales rows that carry no date at all.
DEFAULT_AS_OF = "2026-03-01"


# Columns of metrics that aren't among the known ones.
MORE_METRICS = {"Mobile GV": "Mobile_Glance_Views", "Shelf Life": "Shelf_Life_Days"}


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _written(table: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``table``; where an output folder is configured, written to a new folder
    there, partitioned by the columns ``by``, and read back."""
    out = output_dir(table.sparkSession)
    if not out:
        return table
    path = f"{out}/{name}-{uuid.uuid4().hex}"
    rows = table.hint("rebalance", *by) if by else table
    rows.write.parquet(path, partitionBy=list(by))
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def _write_rejects(t: Tables, files: DataFrame) -> None:
    """Writes what a load of ``files`` leaves out, where an output folder is configured."""
    if output_dir(t.spark):
        _written(sales.load_rejects(files, t.lines), "rejects")


# ---------------------------------------------------------------- sources

def file_manifest(spark, root):
    """Drop-zone files with allowed suffixes, hidden and system files skipped."""
    return dz.file_manifest(_t(spark, root).files)


def scan_csv(spark, root):
    """Every CSV export as cells (line × header position) under its own delimiter."""
    t = _t(spark, root)
    return dz.scan_csv(t.files, t.lines)


def scan_json(spark, root):
    """JSON Lines / JSON array exports as (record, key, value) cells."""
    t = _t(spark, root)
    rows, rejects = dz.scan_json_with_rejects(t.files, t.lines)
    _written(rejects, "unreadable-json")
    return rows


def scan_export(spark, root):
    """Read status of each export: rows, columns, size, required columns."""
    t = _t(spark, root)
    found = _written(exports.scan_export(t.files, t.lines), "exports")
    _written(found.where("status <> 'ok'"), "rejected-exports")
    return found


def scan_dropzone(spark, root):
    """Every drop-zone file as canonical sales rows."""
    t = _t(spark, root)
    _write_rejects(t, t.files)
    return sales.scan_dropzone(t.files, t.lines, DEFAULT_AS_OF)


def sales_ledger(spark, root):
    """One figure per product and week from all exports that hold it, so that no sale
    counts twice, and how far the exports disagree."""
    t = _t(spark, root)
    return ledger.sales_ledger(t.files, t.lines, DEFAULT_AS_OF)


def load_rejects(spark, root):
    """Everything the load leaves out, with its reason; the quarantine table in
    the output folder also holds the lines' text."""
    t = _t(spark, root)
    return _written(sales.load_rejects(t.files, t.lines), "quarantine").drop("text")


def vendor_dimension(spark, root):
    """Vendor map as one row per vendor code."""
    return vendors.vendor_dimension(_t(spark, root).vendor_map)


def vendor_selections(spark, root):
    """Vendor → ASIN watch lists from selection files named after vendors."""
    t = _t(spark, root)
    return vendors.vendor_selections(t.files, t.lines, t.vendor_map)


def selection_union(spark, root):
    """Distinct listed ASINs across all watch lists."""
    t = _t(spark, root)
    return vendors.selection_union(t.files, t.lines)


def filename_attributes(spark, root):
    """Vendor code, week, year and date from each file name."""
    return fo.filename_attributes(_t(spark, root).files)


def classify_files(spark, root):
    """File type of every drop-zone file."""
    t = _t(spark, root)
    return fo.classify_files(t.files, t.lines)


def latest_file(spark, root):
    """Newest weekly export per vendor by modification time."""
    return fo.latest_file(_t(spark, root).files)


# ---------------------------------------------------------------- headers and cells

def header_catalog(spark, root):
    """Decoded headers of every CSV export."""
    t = _t(spark, root)
    return headers.header_catalog(t.files, t.lines)


def header_audit(spark, root):
    """Decoded headers with canonical column, confidence and flag."""
    t = _t(spark, root)
    return headers.header_audit(t.files, t.lines)


def header_statistics(spark, root):
    """Header decoding statistics per file and overall."""
    t = _t(spark, root)
    return headers.header_statistics(headers.header_audit(t.files, t.lines))


def header_gate(spark, root):
    """Per-file pass/fail of header decoding quality."""
    t = _t(spark, root)
    return headers.header_gate(headers.header_audit(t.files, t.lines))


def clean_values(spark, root):
    """Formatted metric cells parsed to doubles, with rejects flagged."""
    t = _t(spark, root)
    if output_dir(spark):
        _written(cells.rejected_cells_by_column(t.files, t.lines), "rejected-cells")
    return cells.clean_values(dz.scan_csv(t.files, t.lines))


def rejected_cells_by_column(spark, root):
    """Cells of each export column that can't be read as numbers."""
    t = _t(spark, root)
    return cells.rejected_cells_by_column(t.files, t.lines)


def rescale_percent(spark, root):
    """Percent cells written ×100 without a sign, divided by 100."""
    t = _t(spark, root)
    return cells.rescale_percent(cells.clean_values(dz.scan_csv(t.files, t.lines)), headers.header_audit(t.files, t.lines))


def unpivot_periods(spark, root):
    """Wide weekly exports as one row per product line and period."""
    t = _t(spark, root)
    _write_rejects(t, reshape.weekly_files(t.files))
    return reshape.period_rows(t.files, t.lines)[0].drop("period_type")


def select_week(spark, root):
    """The latest week of each weekly export under canonical names."""
    t = _t(spark, root)
    return reshape.select_week(t.files, t.lines)


def conform_schema(spark, root):
    """Weekly export rows as the nine canonical sales columns."""
    t = _t(spark, root)
    return reshape.conform_schema(t.files, t.lines)


# ---------------------------------------------------------------- archive

def history_current(spark, root):
    """Newest archived value per product, week and metric."""
    return history.history_current(_t(spark, root).history)


def history_panel(spark, root):
    """Current archive pivoted to one row per product and week."""
    return history.history_panel(_t(spark, root).history)


def history_previous(spark, root):
    """Previous-week archived value per product and metric."""
    return history.history_previous(_t(spark, root).history)


def archive_compaction(spark, root):
    """What each archived week loses when only the newest run of every value stays;
    the compacted archive is written beside the old one, where an output folder
    is configured."""
    out = output_dir(spark)
    return history.compact_archive(_t(spark, root).history, f"{out}/archive-{uuid.uuid4().hex}" if out else None)


def _facts(t: Tables) -> DataFrame:
    return facts.build_weekly_facts(t.files, t.lines, t.vendor_map, t.history)


def _saved_facts(t: Tables) -> DataFrame:
    """The weekly facts, built once for jobs that go over them several times."""
    return materialize(_facts(t))


def history_wow(spark, root):
    """Week-on-week changes of export facts against the archive."""
    t = _t(spark, root)
    return facts.history_wow(t.files, t.lines, t.history)


def history_coverage(spark, root):
    """Per export week: products with archived history for the week before."""
    t = _t(spark, root)
    return facts.history_coverage(_saved_facts(t), t.files, t.lines, t.history)


def history_append(spark, root):
    """Archive rows this run adds for the weekly facts (not already archived).

    They are appended to ``archive`` in the folder that ``shelfscope.output.dir``
    names, so a repeated run adds none. With only a checkpoint folder, which
    doesn't last, each call has an archive of its own there."""
    t, out = _t(spark, root), output_dir(spark)
    if not out:
        return history.new_archive_rows(_facts(t), t.history, DEFAULT_RUN_TIME)
    lasting = spark.conf.get("shelfscope.output.dir", None)
    return history.append_run(spark, _facts(t), f"{out}/archive" if lasting else f"{out}/archive-{uuid.uuid4().hex}", DEFAULT_RUN_TIME, existing=t.history)


# ---------------------------------------------------------------- weekly facts and review

def weekly_facts(spark, root):
    """Product × week facts with vendor and week-on-week changes, written where an
    output folder is configured. ``load_rejects`` lists the lines left out."""
    return _written(_facts(_t(spark, root)), "weekly-facts")


def metric_facts(spark, root):
    """Every metric of each product and week, whether archived or not."""
    t = _t(spark, root)
    return facts.metric_facts(t.files, t.lines, MORE_METRICS)


def fact_sources(spark, root):
    """The untouched export lines behind each weekly fact, and those that newer ones
    replaced; written by year and week where an output folder is configured."""
    t = _t(spark, root)
    return _written(facts.fact_sources(t.files, t.lines), "fact-sources", ("Week_Year", "Week_Number"))


def filter_selection(spark, root):
    """Weekly facts of watch-listed products."""
    t = _t(spark, root)
    f = vendors.filter_selection(_facts(t), vendors.selection_union(t.files, t.lines))
    return f.select("ASIN", "Week_Year", "Week_Number", "Vendor_Code")


def vendor_lookup(spark, root):
    """Vendor columns from a vendor map keyed by ASIN (blank otherwise)."""
    t = _t(spark, root)
    return vendors.vendor_lookup(_facts(t), t.vendor_map)


def attribute_vendor(spark, root):
    """Vendor for each fact row: own code, else first watch list holding it."""
    t = _t(spark, root)
    return vendors.attribute_vendor(_facts(t), vendors.vendor_selections(t.files, t.lines, t.vendor_map), t.vendor_map)


def rag_status(spark, root):
    return grading.rag_status(_facts(_t(spark, root)))


def trend_direction(spark, root):
    return grading.trend_direction(_facts(_t(spark, root)))


def quality_flag(spark, root):
    return grading.quality_flag(_facts(_t(spark, root)))


def segment_reports(spark, root):
    return stats.segment_reports(_facts(_t(spark, root)))


def summary_stats(spark, root):
    return stats.summary_stats(_facts(_t(spark, root)))


def rag_distribution(spark, root):
    return stats.rag_distribution(grading.rag_status(_facts(_t(spark, root))))


def distribution_stats(spark, root):
    return stats.distribution_stats(_facts(_t(spark, root)))


def approx_distribution_stats(spark, root):
    return stats.approx_distribution_stats(history.history_panel(_t(spark, root).history))


def iqr_outliers(spark, root):
    return stats.iqr_outliers(_saved_facts(_t(spark, root)))


def zscore_anomalies(spark, root):
    return stats.zscore_anomalies(_saved_facts(_t(spark, root)))


def quality_issues(spark, root):
    t = _t(spark, root)
    rows, _ = reshape.period_rows(t.files, t.lines)
    return stats.quality_issues(rows.filter(F.col("Week_Year").isNotNull() & F.col("Week_Number").isNotNull()))


def peer_comparison(spark, root):
    return stats.peer_comparison(_saved_facts(_t(spark, root)))


def decile_performers(spark, root):
    return stats.decile_performers(_saved_facts(_t(spark, root)))


def vendor_scorecard(spark, root):
    return stats.vendor_scorecard(_saved_facts(_t(spark, root)))


def headline_metrics(spark, root):
    return stats.headline_metrics(_facts(_t(spark, root)))


def analyze_performance(spark, root):
    """Grades, anomaly flags and the quality flag per fact row."""
    return review.analyze_performance(_saved_facts(_t(spark, root)))[0]


def weekly_review(spark, root):
    """The whole weekly review: every report's rows, and all report tables below
    a new folder when an output folder is configured."""
    t, out = _t(spark, root), output_dir(spark)
    return review.weekly_review(spark, t.files, t.lines, t.vendor_map, t.history,
                                out and f"{out}/weekly-review-{uuid.uuid4().hex}", DEFAULT_RUN_TIME)


def weekly_review_tables(spark, root):
    """Whether the tables written by a weekly review hold what they should."""
    from shelfscope.plans.verify import weekly_review_tables as verify

    t, out = _t(spark, root), output_dir(spark)
    if not out:
        raise ValueError("set shelfscope.output.dir to a folder for the review's tables")
    return verify(spark, t.files, t.lines, t.vendor_map, t.history, f"{out}/weekly-review-{uuid.uuid4().hex}", DEFAULT_RUN_TIME)


def vendor_trend(spark, root):
    """Key metrics of each vendor and the portfolio over all archived and new weeks."""
    t = _t(spark, root)
    return stats.vendor_trend(_facts(t), history.history_current(t.history))


def revenue_drivers(spark, root):
    """Why each vendor's and the portfolio's revenue changed from week to week."""
    t = _t(spark, root)
    return series.revenue_drivers(_facts(t), history.history_current(t.history))


def red_spells(spark, root):
    """How long each product's metrics stayed red, and which still are."""
    t = _t(spark, root)
    return series.red_spells(_facts(t), history.history_current(t.history))


def score_issues(spark, root):
    f = _facts(_t(spark, root))
    return issues.score_issues(f)


def rank_issues(spark, root):
    f = _facts(_t(spark, root))
    return issues.rank_issues(f)


def issue_commentary(spark, root):
    f = _facts(_t(spark, root))
    return issues.issue_commentary(issues.score_issues(f))


def issue_actions(spark, root):
    f = _facts(_t(spark, root))
    return issues.issue_actions(issues.score_issues(f))


def context_notes(spark, root):
    f = _saved_facts(_t(spark, root))
    return issues.context_notes(f, stats.peer_comparison(f), stats.decile_performers(f))


def row_insights(spark, root):
    f = _facts(_t(spark, root))
    return issues.row_insights(f)


def top_issues(spark, root):
    f = _facts(_t(spark, root))
    return issues.top_issues(issues.score_issues(f))


def file_scope(spark, root):
    t = _t(spark, root)
    return vendors.file_scope(t.files, t.lines, t.vendor_map)


def build_vendor_map(spark, root):
    """The vendor map with the codes that file names add; also written to a new
    ``vendor-map-...`` folder when an output folder is configured."""
    t, out = _t(spark, root), output_dir(spark)
    refreshed = vendors.build_vendor_map(t.files, t.vendor_map)
    if not out:
        return refreshed
    path = f"{out}/vendor-map-{uuid.uuid4().hex}"
    refreshed.write.parquet(path)
    return spark.read.schema(refreshed.schema).parquet(path)


# ---------------------------------------------------------------- temporal (archive panel)

def week_calendar(spark, root):
    return temporal.week_calendar(_t(spark, root).history)


def period_over_period(spark, root):
    return temporal.period_over_period(history.history_panel(_t(spark, root).history))


def calendar_changes(spark, root):
    return temporal.calendar_changes(history.history_panel(_t(spark, root).history))


def rolling_windows(spark, root):
    return temporal.rolling_windows(history.history_panel(_t(spark, root).history))


def to_date_metrics(spark, root):
    return temporal.to_date_metrics(history.history_panel(_t(spark, root).history))


def temporal_metrics(spark, root):
    return temporal.temporal_metrics(history.history_panel(_t(spark, root).history))


# ---------------------------------------------------------------- profitability

def resolve_aliases(spark, root):
    t = _t(spark, root)
    return sales.resolve_aliases(t.files, t.lines)


def snapshot_date(spark, root):
    t = _t(spark, root)
    return sales.snapshot_date(t.files, t.lines, DEFAULT_AS_OF)


def normalize_snapshot(spark, root):
    t = _t(spark, root)
    _write_rejects(t, sales.historical_csv_files(t.files))
    return sales.normalize_snapshot(t.files, t.lines, DEFAULT_AS_OF)


def daily_cells(spark, root):
    t = _t(spark, root)
    return sales.daily_cells(t.files, t.lines)


def normalize_daily(spark, root):
    t = _t(spark, root)
    return sales.normalize_daily(t.files, t.lines)


def _listed_sales(t: Tables) -> DataFrame:
    s = sales.scan_dropzone(t.files, t.lines, DEFAULT_AS_OF)
    return profitability.filter_listed(s, vendors.selection_union(t.files, t.lines))


def fiscal_enrich(spark, root):
    return profitability.fiscal_enrich(_listed_sales(_t(spark, root)))


def profitability_daily(spark, root):
    return profitability.profitability_daily(_listed_sales(_t(spark, root)))


def profitability_fiscal(spark, root):
    return profitability.profitability_fiscal(_listed_sales(_t(spark, root)))


def net_margin_weekly(spark, root):
    return profitability.net_margin_weekly(_listed_sales(_t(spark, root)))


def fiscal_moving_average(spark, root):
    return profitability.fiscal_moving_average(profitability.net_margin_weekly(_listed_sales(_t(spark, root))))


def fiscal_margin_report(spark, root):
    """Profitability flow end to end; writes the margin table and rejects
    when an output folder is configured."""
    from shelfscope.plans.reports import run_fiscal_margin_report
    t = _t(spark, root)
    return run_fiscal_margin_report(t.files, t.lines, output_dir(spark), DEFAULT_AS_OF)


# ---------------------------------------------------------------- audits

def key_overlap(spark, root):
    t = _t(spark, root)
    return audit.key_overlap(t.files, t.lines)


def key_differences(spark, root):
    t = _t(spark, root)
    return audit.key_differences(t.files, t.lines)


def overlap_by_file(spark, root):
    t = _t(spark, root)
    return audit.overlap_by_file(t.files, t.lines)


def recurring_orphans(spark, root):
    t = _t(spark, root)
    return audit.recurring_orphans(t.files, t.lines)


def column_profile(spark, root):
    t = _t(spark, root)
    return audit.column_profile(dz.scan_csv(t.files, t.lines))


def file_profile(spark, root):
    t = _t(spark, root)
    return audit.file_profile(audit.column_profile(dz.scan_csv(t.files, t.lines)), t.files)


def profile_rollup(spark, root):
    t = _t(spark, root)
    p = audit.column_profile(dz.scan_csv(t.files, t.lines))
    return audit.profile_rollup(audit.file_profile(p, t.files), p)


def asin_validation_report(spark, root):
    from shelfscope.plans.reports import run_asin_validation
    t = _t(spark, root)
    return run_asin_validation(t.files, t.lines, output_dir(spark))


def header_validation_report(spark, root):
    from shelfscope.plans.reports import run_header_validation
    t = _t(spark, root)
    return run_header_validation(t.files, t.lines, output_dir(spark))


def data_quality_report(spark, root):
    from shelfscope.plans.reports import run_data_quality
    t = _t(spark, root)
    return run_data_quality(t.files, t.lines, output_dir(spark))
