"""The review archive: newest-run reduction, weekly panel, previous-week
lookups, coverage and idempotent appends.

The archive is append-only, so re-running an export archives the same
(asin, year, week, metric) again with a later run time.  Readers take the
newest run (ties: larger source_file, then larger value); that rule also makes
replayed appends harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_monday
from shelfscope.operators.reshape import FACT_METRICS
from shelfscope.session import materialize

HISTORY_KEY = ["asin", "year", "week_number", "metric_name"]
ARCHIVE_COLUMNS = ["asin", "vendor_code", "week_number", "year", "metric_name", "metric_value", "processed_timestamp", "source_file"]


def history_current(history: DataFrame, prepartitioned: bool = False) -> DataFrame:
    """Newest run per (asin, year, week_number, metric_name), with the run count.

    A hash aggregate (partial aggregation before the shuffle) rather than a
    window: repeats of a key collapse map-side."""
    h = history.filter(~F.trim(F.col("asin")).isin("", "nan") & F.col("asin").isNotNull())
    if prepartitioned:
        h = h.repartition("asin", "year", "week_number")
    newest = F.max(F.struct("processed_timestamp", "source_file", "metric_value", "vendor_code")).alias("n")
    agg = h.groupBy(*HISTORY_KEY).agg(newest, F.count("*").alias("runs"))
    return agg.select(
        "asin", F.col("n.vendor_code").alias("vendor_code"), "year", "week_number", "metric_name",
        F.col("n.metric_value").alias("metric_value"), F.col("n.processed_timestamp").alias("processed_timestamp"),
        F.col("n.source_file").alias("source_file"), "runs",
    )


def history_panel(history: DataFrame, metrics: list[str] = FACT_METRICS) -> DataFrame:
    """One row per (asin, year, week) of the current archive, metrics as columns.

    The archive is hash-partitioned once by (asin, year, week_number); both the
    newest-run aggregation and the pivot then run without another shuffle."""
    cur = history_current(history, prepartitioned=True)
    agg = cur.groupBy("asin", "year", "week_number").agg(
        F.max(F.struct("processed_timestamp", "vendor_code")).alias("v"),
        *[F.max(F.when(F.col("metric_name") == m, F.col("metric_value"))).alias(m) for m in metrics],
    )
    return agg.select(
        F.col("asin").alias("ASIN"), F.col("v.vendor_code").alias("Vendor_Code"),
        F.col("year").alias("Week_Year"), F.col("week_number").alias("Week_Number"),
        iso_monday(F.col("year"), F.col("week_number")).alias("Week_Start_Date"), *metrics,
    )


def history_previous(history: DataFrame) -> DataFrame:
    """Value of the previous ISO week for each current archive key (absent when
    that week was not archived for the same asin and metric)."""
    cur = history_current(history).withColumn("monday", iso_monday(F.col("year"), F.col("week_number")))
    cur = cur.filter(F.col("monday").isNotNull())
    prev = cur.select(
        "asin", "metric_name", F.date_add("monday", 7).alias("monday"),
        F.col("metric_value").alias("previous_value"), F.col("runs").alias("previous_runs"),
    )
    return cur.join(prev, ["asin", "metric_name", "monday"]).select(
        "asin", "year", "week_number", "metric_name", "previous_value", "previous_runs"
    )


def melt_facts(facts: DataFrame, run_time, metrics: list[str] = FACT_METRICS) -> DataFrame:
    """Weekly facts as archive rows: one per non-null metric value, stamped
    with ``run_time`` (a timestamp value, or a column of the facts)."""
    present = [m for m in metrics if m in facts.columns]
    ts = run_time if isinstance(run_time, F.Column) else F.lit(run_time).cast("timestamp")
    long = facts.withColumn("processed_timestamp", ts.cast("timestamp")).select(
        F.col("ASIN").alias("asin"), F.coalesce(F.col("Vendor_Code"), F.lit("")).alias("vendor_code"),
        F.col("Week_Number").alias("week_number"), F.col("Week_Year").alias("year"),
        "processed_timestamp", F.col("source_file"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric_name"), F.col(m).cast("double").alias("metric_value")) for m in present])),
    ).filter(F.col("metric_value").isNotNull())
    return long.select(*ARCHIVE_COLUMNS)


def compacted(history: DataFrame) -> DataFrame:
    """Each archive key once, blank products included, as ``history_current`` takes
    it, with the number of its rows (``runs``) and ``revised``: whether they
    differ in value."""
    value = F.col("metric_value")
    rows = history.groupBy(*HISTORY_KEY).agg(
        F.max(F.struct("processed_timestamp", "source_file", "metric_value", "vendor_code")).alias("n"), F.count("*").alias("runs"),
        (F.coalesce(F.min(value) != F.max(value), F.lit(False)) | ~F.count(value).isin(0, F.count("*"))).alias("revised"))
    return rows.select("asin", "n.vendor_code", "week_number", "year", "metric_name", "n.metric_value", "n.processed_timestamp", "n.source_file", "runs", "revised")


def compact_archive(history: DataFrame, path: str | None = None) -> DataFrame:
    """Writes the archive ``history`` anew to ``path``, by year and week, with only
    the newest run of each value, and returns what each week lost.

    ``path`` must not exist yet: readers move to it once this returns, and the
    old archive stays as it is. Per (year, week_number): rows_before,
    rows_after, blank_keys (rows without a product), replaced (older runs and
    copies) and revised (kept values that differ from an older run's). Without
    a ``path`` nothing is written."""
    rows = materialize(compacted(history))
    blank = F.coalesce(F.trim("asin").isin("", "nan"), F.lit(True))
    if path:
        by_week(rows.filter(~blank).drop("runs", "revised")).write.partitionBy("year", "week_number").parquet(path)
    kept = F.count_if(~blank)
    return rows.groupBy("year", "week_number").agg(
        F.sum("runs").alias("rows_before"), kept.alias("rows_after"), F.coalesce(F.sum(F.when(blank, F.col("runs"))), F.lit(0)).alias("blank_keys"),
        F.coalesce(F.sum(F.when(~blank, F.col("runs") - 1)), F.lit(0)).alias("replaced"), F.count_if(~blank & F.col("revised")).alias("revised"))


def by_week(rows: DataFrame) -> DataFrame:
    """Gathers archive rows by week before a write, so that a week gets few
    files; a week too large for one task is spread over several."""
    return rows.hint("rebalance", "year", "week_number")


# One archived value of one run.
RUN_KEY = ["asin", "year", "week_number", "metric_name", "processed_timestamp", "source_file"]


def new_archive_rows(facts: DataFrame, archive: DataFrame, run_time) -> DataFrame:
    """Rows of this run not already in the archive for the same run time and
    source file (so a restarted run appends nothing twice)."""
    return _not_archived(melt_facts(facts, run_time), archive, run_time)


def _not_archived(rows: DataFrame, archive: DataFrame, run_time) -> DataFrame:
    same_run = archive.filter(F.col("processed_timestamp") == F.lit(run_time).cast("timestamp"))
    return rows.join(same_run.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti")


def history_append(spark, facts: DataFrame, archive_path: str, run_time, existing: DataFrame | None = None) -> int:
    """``append_run``, returning how many rows were appended."""
    return append_run(spark, facts, archive_path, run_time, existing).count()


def append_run(spark, facts: DataFrame, archive_path: str, run_time, existing: DataFrame | None = None) -> DataFrame:
    """Append this run's archive rows to the Parquet archive at ``archive_path``
    (partitioned by year and week_number) and return the appended rows.

    Rows that the archive, or the table ``existing`` beside it, already holds
    for this run are not appended again, so a restarted run is safe. Of the
    archive, only the weeks that the run has values for are read."""
    rows = melt_facts(facts, run_time) if existing is None else new_archive_rows(facts, existing, run_time)
    rows = materialize(rows)
    try:
        archive = spark.read.parquet(archive_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = materialize(_not_archived(rows, weeks_of(archive, rows), run_time))
    if not rows.isEmpty():
        by_week(rows).write.mode("append").partitionBy("year", "week_number").parquet(archive_path)
    return rows


def weeks_of(archive: DataFrame, rows: DataFrame) -> DataFrame:
    """The partitions of ``archive`` for the weeks in ``rows``. The calendar bounds
    their number, so they can be named in the filter."""
    years = rows.groupBy("year").agg(F.collect_set("week_number").alias("weeks")).collect()
    wanted = F.lit(False)
    for year, weeks in years:
        wanted = wanted | ((F.col("year") == year) & F.col("week_number").isin(weeks))
    return archive.filter(wanted)
