"""Plan shape: no Python evaluation, filters at the scan, one scan per job."""

import re

import pytest

from tillroll import jobs

CATALOG_JOBS = ["business_one_segment", "business_kpis", "category_monthly", "customer_origin", "scan_catalog"]
LINE_JOBS = ["sex_counts", "cross3_monthly_average", "merchant_profile", "visit_frequency",
             "visit_frequency_all_anchors", "lookback_windows"]


def plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CATALOG_JOBS + LINE_JOBS + ["segment_kpi_dashboard", "collect_by_key"])
def test_no_python_in_plan(spark, sf_dir, name):
    text = plan(getattr(jobs, name)(spark, sf_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", text)


@pytest.mark.parametrize("name", CATALOG_JOBS)
def test_month_filter_reaches_scan(spark, sf_dir, name):
    text = plan(getattr(jobs, name)(spark, sf_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and any("month" in p for p in pushed)


@pytest.mark.parametrize("name", LINE_JOBS + ["segment_kpi_dashboard"])
def test_single_scan(spark, sf_dir, name):
    text = plan(getattr(jobs, name)(spark, sf_dir))
    assert len(re.findall(r"FileScan parquet|Scan parquet", text)) == 1


def test_report_reads_only_needed_columns(spark, sf_dir):
    text = plan(jobs.business_one_segment(spark, sf_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    cols = set(re.findall(r"(\w+):", schema))
    assert cols == {"merchant_id", "customer_id", "amount", "month", "category", "sex"}


@pytest.mark.parametrize("name", ["distinct_rows", "collect_by_key", "merchant_unique_customers",
                                  "visit_frequency", "approx_customers_monthly", "cogroup"])
def test_rows_are_combined_before_the_first_shuffle(spark, sf_dir, name):
    """A key repeated across a large share of the rows is collapsed map-side:
    the first exchange above the scan sits on a partial aggregate."""
    text = plan(getattr(jobs, name)(spark, sf_dir))
    lines = text.splitlines()
    scan_at = max(i for i, line in enumerate(lines) if "Scan parquet" in line)
    above = [line for line in lines[:scan_at] if "Exchange" in line or "Aggregate" in line]
    first_exchange = max(i for i, line in enumerate(above) if "Exchange" in line)
    assert any("Aggregate" in line for line in above[first_exchange + 1:])


def test_month_partitioned_layout_prunes_folders(spark, small_dir):
    from tillroll.session import new_work_dir
    from tillroll.sources.tables import read_table

    root = new_work_dir(spark, "test-month-layout")
    read_table(spark, small_dir, "purchases").write.partitionBy("month").parquet(f"{root}/purchases.parquet")
    laid_out = jobs.business_one_segment(spark, root)
    text = plan(laid_out)
    assert re.search(r"PartitionFilters: \[[^\]]*month", text)
    flat = jobs.business_one_segment(spark, small_dir)
    assert sorted(map(tuple, laid_out.collect())) == sorted(map(tuple, flat.collect()))
