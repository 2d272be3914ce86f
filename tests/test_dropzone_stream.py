"""The drop zone as a stream, stopped and run again; the exports are made up."""
import datetime as dt

from shelfscope.streaming import dropzone_stream as stream

HEADER = "ASIN,Brand Name,Product GMS($)(Week 49 ),Product GMS($)(Week 50 )"


def _files(spark, ids):
    rows = [(i, f"in/weekly/performance/ABCDE-W49-W50-2025{s}", f"ABCDE-W49-W50-2025{s}", 1, dt.datetime(2025, 12, 20, i)) for i, s in ids]
    return spark.createDataFrame(rows, stream.FILES_SCHEMA)


def test_a_stopped_stream_goes_on_and_a_replayed_batch_adds_nothing(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, 1, HEADER), (1, 2, "B000000001,X,10,20"), (1, 3, ",X,10,20"), (2, 1, HEADER), (2, 2, "B000000001,X,11,"), (3, 1, '{"ASIN": broken')],
        "file_id bigint, line_no int, text string")
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    _files(spark, [(1, ".csv")]).coalesce(1).write.parquet(landing)
    stream.run_stream(spark, landing, lines, work)
    _files(spark, [(2, " (1).csv"), (3, ".json")]).coalesce(1).write.mode("append").parquet(landing)

    real, replayed = stream._write_partition, []

    def stops_once(df, path, *by):
        if path.endswith("archive") and not replayed:
            replayed.append(path)
            real(df, path, *by)
            raise RuntimeError("stopped after the write")
        real(df, path, *by)

    stream._write_partition = stops_once
    try:
        stream.run_stream(spark, landing, lines, work)
    except Exception as error:
        assert "stopped after the write" in str(error)
    finally:
        stream._write_partition = real
    assert replayed
    stream.run_stream(spark, landing, lines, work)

    archived = spark.read.parquet(f"{work}/archive")
    assert {"year", "week_number"} <= set(archived.columns)
    got = sorted((r.year, r.week_number, r.metric_value, r.source_file) for r in stream.stream_archive(spark, work).collect())
    assert got == [(2025, 49, 10.0, "ABCDE-W49-W50-2025.csv"), (2025, 49, 11.0, "ABCDE-W49-W50-2025 (1).csv"), (2025, 50, 20.0, "ABCDE-W49-W50-2025.csv")]
    assert sorted((r.file_id, r.reason) for r in stream.stream_rejects(spark, work).collect()) == [(1, "blank_asin"), (3, "unreadable")]


def test_a_batch_adds_one_archive_file_a_week(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, HEADER), *[(1, n, f"B{n:09d},X,{n},{n}") for n in range(2, 60)]], "file_id bigint, line_no int, text string")
    _files(spark, [(1, ".csv")]).write.parquet(f"{tmp_path}/landing")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with many rows, several tasks write
    try:
        stream.run_stream(spark, f"{tmp_path}/landing", lines, f"{tmp_path}/work")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stream.stream_archive(spark, f"{tmp_path}/work").count() == 116
    assert len(list((tmp_path / "work" / "archive").rglob("*.parquet"))) == 2
