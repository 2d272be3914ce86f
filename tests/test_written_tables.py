"""Jobs that keep tables up to date write them to the output folder."""
import pytest

from shelfscope import jobs


@pytest.fixture
def out(spark, tmp_path):
    spark.conf.set("shelfscope.output.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("shelfscope.output.dir")


def test_vendor_map_is_written(spark, data_dir, out):
    rows = jobs.build_vendor_map(spark, f"{data_dir}/sf0.001")
    (path,) = out.glob("vendor-map-*")
    assert sorted(spark.read.parquet(str(path)).collect()) == sorted(rows.collect()) != []


def test_archive_gets_a_run_once(spark, data_dir, out):
    added = jobs.history_append(spark, f"{data_dir}/sf0.001")
    archive = spark.read.parquet(f"{out}/archive").select(added.columns)
    assert added.count() == archive.count() > 0 and added.exceptAll(archive).count() == 0
    assert jobs.history_append(spark, f"{data_dir}/sf0.001").count() == 0
    assert spark.read.parquet(f"{out}/archive").count() == added.count()
