import pytest

from shelfscope.operators import history, reshape
from shelfscope.plans.review import weekly_review
from shelfscope.sources.tables import Tables

RUN = "2026-02-09 06:00:00"


def test_blank_lines_are_found_without_the_metrics(spark, data_dir, monkeypatch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    expected = reshape.period_rows(t.files, t.lines)[1]
    monkeypatch.delattr(reshape, "hundredfold_columns")
    found = reshape.blank_lines(t.files, t.lines)
    assert sorted(found.collect()) == sorted(expected.collect()) != []
