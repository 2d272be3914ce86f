"""The drop zone as a file stream.

New drop-zone listings land as Parquet files in a landing folder (same
columns as ``drop_files``).  A Structured Streaming query reads them oldest
first and, per micro-batch, reshapes the new exports into weekly fact rows
and archive rows, and lists what the load leaves out.  The archive is
partitioned by year and week.  Each batch writes partitions of its own
(``batch_id=N``, within a week's in the archive) with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it; the stream checkpoint records which files are done, so a
restart resumes where it stopped.

The final facts are derived at read time from all batch partitions: newest
file wins per (ASIN, week) regardless of arrival order, then vendor names and
week-on-week changes are added exactly as for a one-shot run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import facts as fx
from shelfscope.operators.history import ARCHIVE_COLUMNS, by_week, melt_facts
from shelfscope.operators.reshape import FACT_METRICS
from shelfscope.operators.sales import load_rejects
from shelfscope.operators.vendors import vendor_dimension

FILES_SCHEMA = "file_id bigint, path string, file_name string, size_bytes bigint, modified timestamp"
_ROW_COLS = ["ASIN", "Week_Year", "Week_Number", "Brand_Name", "file_name", "vendor_code", "modified", "file_id", "line_no", *FACT_METRICS]


def _batch_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Fact candidates of these files, with the ordering keys kept."""
    from shelfscope.operators.files import filename_attributes
    from shelfscope.operators.reshape import period_rows

    rows, _ = period_rows(files, lines)
    rows = rows.filter(F.col("Week_Year").isNotNull() & F.col("Week_Number").isNotNull())
    fa = files.select("file_id", "file_name", "modified").join(filename_attributes(files).select("file_id", "vendor_code"), "file_id")
    return rows.join(fa, "file_id").select(*_ROW_COLS)


def _newest(rows: DataFrame) -> DataFrame:
    keep = [c for c in _ROW_COLS if c not in ("ASIN", "Week_Year", "Week_Number")]
    best = rows.groupBy("ASIN", "Week_Year", "Week_Number").agg(
        F.max_by(F.struct(*keep), F.struct("modified", "file_id", "line_no")).alias("b"))
    return best.select("ASIN", "Week_Year", "Week_Number", "b.*")


def _write_partition(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch_id").parquet(path)


def lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` within the range of ids in ``files``, which the scan can skip by.
    Newer files have higher ids, so the range of a batch is narrow."""
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    return lines.filter(F.col("file_id").between(first, last))


def run_stream(spark: SparkSession, landing_dir: str, lines: DataFrame, work_dir: str, archive: bool = True,
               files_per_batch: int = 32) -> None:
    """Process every listing file in ``landing_dir`` not yet processed
    (``availableNow``), writing fact candidates under ``work_dir/rows``, archive
    rows under ``work_dir/archive``, and unreadable files and lines under
    ``work_dir/rejects``; progress is kept in ``work_dir/_checkpoint``."""
    work = work_dir.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_id", "path", "file_name", "size_bytes", "modified")
        own = lines_of(files, lines)
        rows = _batch_rows(files, own).withColumn("batch_id", F.lit(batch_id))
        _write_partition(rows, f"{work}/rows")
        _write_partition(load_rejects(files, own).withColumn("batch_id", F.lit(batch_id)), f"{work}/rejects")
        if archive:
            run_time = datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)
            written = spark.read.schema(rows.schema).parquet(f"{work}/rows").filter(F.col("batch_id") == batch_id)
            per_file = _newest_within_file(written.drop("batch_id"))
            arch = melt_facts(per_file, F.greatest(F.lit(run_time).cast("timestamp"), F.col("modified")))
            _write_partition(by_week(arch).withColumn("batch_id", F.lit(batch_id)), f"{work}/archive", "year", "week_number")

    src = spark.readStream.schema(FILES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    q = (src.writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def _newest_within_file(rows: DataFrame) -> DataFrame:
    """Per file, the newest line of each (ASIN, week), as fact rows for archiving."""
    keep = [c for c in _ROW_COLS if c not in ("ASIN", "Week_Year", "Week_Number", "file_id")]
    best = rows.groupBy("file_id", "ASIN", "Week_Year", "Week_Number").agg(
        F.max_by(F.struct(*keep), F.col("line_no")).alias("b"))
    out = best.select("ASIN", "Week_Year", "Week_Number", "b.*")
    out = out.withColumnRenamed("vendor_code", "__vc")
    return out.withColumn("Vendor_Code", F.coalesce(F.col("__vc"), F.lit(""))).drop("__vc").withColumnRenamed(
        "file_name", "source_file")


def stream_facts(spark: SparkSession, work_dir: str, vendor_map: DataFrame, history: DataFrame) -> DataFrame:
    """Weekly facts from everything the stream has processed so far."""
    from shelfscope.functions.calendar import iso_monday

    rows = spark.read.parquet(f"{work_dir.rstrip('/')}/rows").drop("batch_id")
    f = _newest(rows).withColumnRenamed("vendor_code", "__vc")
    vd = vendor_dimension(vendor_map).select(F.col("vendor_code").alias("__vc2"), F.col("vendor_name").alias("Vendor_Name"))
    f = f.withColumn("Vendor_Code", F.coalesce(F.col("__vc"), F.lit(""))).drop("__vc")
    f = f.join(vd, f["Vendor_Code"] == vd["__vc2"], "left").drop("__vc2")
    f = f.withColumn("Week_Start_Date", iso_monday(F.col("Week_Year"), F.col("Week_Number")))
    return fx.add_archive_wow(f, history)


def stream_archive(spark: SparkSession, work_dir: str) -> DataFrame:
    """Archive rows appended by the stream so far."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/archive").select(*ARCHIVE_COLUMNS)


def stream_rejects(spark: SparkSession, work_dir: str) -> DataFrame:
    """What the stream has left out so far, as ``load_rejects`` lists it."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/rejects").drop("batch_id")
