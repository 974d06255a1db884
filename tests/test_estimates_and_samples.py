"""Jobs without exact SQL: estimates within tolerance, samples within bounds,
the dashboard against the plain report it precomputes."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.plans import approx
from tillroll import jobs
from tillroll.functions.predicates import known
from tillroll.plans import kpi
from tillroll.plans.dashboard import segment_kpi_dashboard
from tillroll.schema import SEGMENTS
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("name", ["approx_customers_monthly", "approx_customers_rollup"])
def test_approx_customers_within_tolerance(spark, sf_dir, name):
    est = getattr(jobs, name)(spark, sf_dir)
    tx = read_table(spark, sf_dir, "purchases")
    exact = tx.groupBy("merchant_id", "month").agg(F.count_distinct("customer_id").alias("exact"),
                                                    F.count(F.lit(1)).alias("rows"))
    both = est.join(exact, ["merchant_id", "month"]).collect()
    assert len(both) == est.count() == exact.count()
    assert all(r["transactions"] == r["rows"] for r in both)
    assert all(r["customers_approx"] == 0 for r in both if r["exact"] == 0)
    err = [abs(r["customers_approx"] - r["exact"]) / r["exact"] for r in both if r["exact"] > 0]
    assert max(err) <= 0.10
    assert sum(e <= 0.05 for e in err) >= 0.99 * len(err)


def test_category_customers_within_tolerance(spark, sf_dir, duck):
    exact = {(r[0], r[1]): r[2:] for r in duck.sql(approx.EXACT_CATEGORY_CUSTOMERS_SQL).fetchall()}
    got = {(r.category, r.quarter): (r.transactions, r.customers_approx) for r in jobs.category_customers_rollup(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k][0] == exact[k][0] for k in exact)
    off = [abs(got[k][1] - n) / n if n else got[k][1] for k, (_, n) in exact.items()]
    assert max(off) <= 0.10 and sum(e <= 0.05 for e in off) >= 0.99 * len(off)


def test_daily_sketches_cover_every_row(spark, small_dir):
    sketches = jobs.customer_sketches_daily(spark, small_dir)
    tx = read_table(spark, small_dir, "purchases")
    assert sketches.agg(F.sum("transactions")).first()[0] == tx.count()
    assert sketches.count() == tx.select("merchant_id", "category", "month", "txn_date").distinct().count()


def test_sample_is_seeded_and_bounded(spark, sf_dir):
    a = jobs.sample_rows(spark, sf_dir)
    b = jobs.sample_rows(spark, sf_dir)
    n = read_table(spark, sf_dir, "purchases").count()
    rows = a.collect()
    assert_same_rows(rows, b.collect())
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n)
    full = read_table(spark, sf_dir, "purchases").select(*a.columns)
    assert a.exceptAll(full).count() == 0


def test_sample_does_not_depend_on_the_splits(spark, sf_dir):
    whole = jobs.sample_rows(spark, sf_dir).collect()
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100000")
    try:
        assert_same_rows(jobs.sample_rows(spark, sf_dir).collect(), whole)
    finally:
        spark.conf.set(setting, before)


def test_dashboard_matches_plain_reports(spark, small_dir):
    tx = read_table(spark, small_dir, "purchases")
    dash = segment_kpi_dashboard(tx)
    sets = [list(c) for r in range(len(SEGMENTS) + 1) for c in combinations(SEGMENTS, r)]
    assert dash.select("segment_set").distinct().count() == len(sets)
    for segs in sets:
        cond = F.lit(True)
        for s in segs:
            cond = cond & known(s)
        plain = kpi.kpi_report(tx, ["merchant_id", "month", *segs], cond)
        got = dash.where(F.col("segment_set") == ",".join(segs)).select(*plain.columns)
        assert_same_rows(got.collect(), plain.collect())


def test_dashboard_sums_before_it_copies_rows(spark, small_dir):
    plan = segment_kpi_dashboard(read_table(spark, small_dir, "purchases"))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Generate"):]
    assert "sum(_single" not in below and "AS _single" in below


def test_dashboard_shuffles_transactions_only(spark, small_dir):
    plan = segment_kpi_dashboard(read_table(spark, small_dir, "purchases"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
