"""Stored daily summaries: every row counts once, whatever its load time, through new,
replaced and removed files, and for later applications."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll import jobs
from tillroll.plans import approx, customer_days
from tillroll.session import new_work_dir
from tillroll.sinks import versions
from tillroll.sources.tables import read_table


def rows_by_day(spark, store):
    return approx.read_sketch_store(spark, store).groupBy("txn_date").agg(F.sum("transactions"))


def test_new_replaced_and_removed_files(spark, small_dir, tmp_path):
    tx = read_table(spark, small_dir, "purchases").cache()
    table, store = f"{tmp_path}/purchases.parquet", new_work_dir(spark, "test-sketches")
    late = F.col("txn_id") % 3 == 0  # these come second, although many were loaded first

    def check(expected):
        approx.update_sketch_store(spark, table, store)
        assert_same_rows(rows_by_day(spark, store).collect(), expected.groupBy("txn_date").count().collect())

    tx.where(~late).write.partitionBy("month").parquet(table)
    check(tx.where(~late))
    first = versions.folders(spark, store)
    tx.where(late).withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")).write.mode("append").partitionBy("month").parquet(table)
    check(tx)
    assert first.items() < versions.folders(spark, store).items()  # what was stored stays as it was
    before = versions.folders(spark, store)
    check(tx)
    assert versions.folders(spark, store) == before  # nothing new
    # One month is replaced by half of its rows: only its summaries are made again.
    half = tx.where((F.col("month") != "201603") | (F.col("txn_id") % 2 == 0))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    half.where("month = '201603'").write.mode("overwrite").partitionBy("month").parquet(table)
    check(half)
    assert len(before.items() - versions.folders(spark, store).items()) == 2


def test_another_application_uses_the_store(spark, small_dir, tmp_path):
    program = f"""
from tillroll.session import local_session
from tillroll import jobs
spark = local_session(2, 2, {str(tmp_path)!r})
print("customers", jobs.category_customers_rollup(spark, {small_dir!r}).count())
"""
    def run():
        done = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(__file__)), timeout=300)
        assert "customers" in done.stdout, done.stderr[-2000:]
        (store,) = tmp_path.glob("tillroll-customer-sketches-*")
        return sorted(p.name for p in (store / "rows").iterdir())

    assert run() == run()


def test_kept_customers_within_tolerance(spark, sf_dir, duck):
    got = jobs.customers_kept_between_periods(spark, sf_dir)
    expected = duck.sql(approx.EXACT_CUSTOMERS_KEPT_SQL)
    assert got.columns == expected.columns
    got, exact = ({tuple(r)[:3]: tuple(r)[3:] for r in rows} for rows in (got.collect(), expected.fetchall()))
    assert got.keys() == exact.keys()
    off = []
    for key, (first, second, kept) in exact.items():
        a, b, k = got[key]
        off.append(max(abs(a - first) / first, abs(b - second) / second, abs(k - kept) / (first + second - kept)))
    assert max(off) <= 0.1 and sum(o <= 0.05 for o in off) >= 0.99 * len(off)


def test_large_sets_of_customers_are_estimated_well(spark):
    # Made-up customers: 60,000 in the first period, 60,000 in the second, 20,000 of them in both.
    tx = spark.range(120_000).selectExpr(
        "'m' AS merchant_id", "'c' AS category", "'201601' AS month", "CAST(id % 100000 AS STRING) AS customer_id",
        "CASE WHEN id < 60000 THEN DATE'2016-01-01' + CAST(id % 20 AS INT) ELSE DATE'2016-02-01' + CAST(id % 20 AS INT) END AS txn_date")
    days = approx.customer_sketches_daily(tx)
    (r,) = approx.customers_kept(days, ("2016-01-01", "2016-01-31"), ("2016-02-01", "2016-02-29")).collect()
    assert abs(r.customers_first - 60_000) < 3_000 and abs(r.customers_second - 60_000) < 3_000 and abs(r.kept_customers - 20_000) < 5_000
    assert approx.customers_kept(days, ("2016-01-01", "2016-01-31"), ("2017-02-01", "2017-02-01")).collect() == []


def test_exact_customers_of_other_periods_and_segments(spark, small_dir, duck_small, tmp_path):
    tx = read_table(spark, small_dir, "purchases")
    table, store = f"{tmp_path}/purchases.parquet", new_work_dir(spark, "test-days")
    for part in (0, 1):  # customers come back in the second delivery
        tx.where(F.col("txn_id") % 2 == part).write.mode("append").parquet(table)
        customer_days.update_customer_days(spark, table, store)
    days = customer_days.read_customer_days(spark, store)
    numbers = customer_days.read_numbers(spark, store)
    assert numbers.select("number").distinct().count() == numbers.count() == tx.agg(F.count_distinct("customer_id")).first()[0]
    for segments in (["age_band"], ["category"], []):
        got = customer_days.customers_in_periods(days, [("2016-01-20", "2016-05-03")], segments)
        keys = "".join(f", {s}" for s in segments)
        where = "".join(f" AND {s} <> 'null'" for s in segments)
        expected = duck_small.sql(f"""SELECT DATE '2016-01-20', DATE '2016-05-03'{keys}, count(DISTINCT customer_id) FROM purchases
            WHERE txn_date BETWEEN '2016-01-20' AND '2016-05-03'{where} GROUP BY ALL""")
        assert_same_rows(got.collect(), expected.fetchall())
