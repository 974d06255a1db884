"""The command-line runner and optional arguments of the readers and reports."""

import pytest
from pyspark.sql import functions as F

from tillroll.__main__ import available_jobs, main
from tillroll.plans.dashboard import segment_kpi_dashboard
from tillroll.session import new_work_dir
from tillroll.sources.catalog import scan_catalog
from tillroll.sources.tables import read_table, register_tables


def test_cli_lists_and_runs_a_job(spark, small_dir, capsys):
    assert "business_one_segment" in available_jobs()
    assert main(["--list"]) == 0
    assert "category_monthly" in capsys.readouterr().out
    out = new_work_dir(spark, "test-cli")
    assert main(["category_monthly", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns[0] == "month"


def test_scan_catalog_bounds(spark, small_dir):
    register_tables(spark, small_dir, ["purchases"])
    rows = scan_catalog(spark, "purchases", "201603", "201605", require_category=True)
    months = {r[0] for r in rows.select("month").distinct().collect()}
    assert months <= {"201603", "201604", "201605"}
    assert rows.where(F.col("category").isNull()).count() == 0


def test_dashboard_rejects_repeated_segments(spark, small_dir):
    with pytest.raises(ValueError):
        segment_kpi_dashboard(read_table(spark, small_dir, "purchases"), ["sex", "sex"])
