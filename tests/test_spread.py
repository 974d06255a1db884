"""Work that is dealt out to more tasks when tables grow."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import spread
from tillroll.plans import journeys


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread.spread, "__kwdefaults__", {"size": None, "task_rows": 10})


def tasks(frame):
    return frame.rdd.getNumPartitions()


def purchases(spark):
    day = F.expr("date_add(DATE'2016-01-01', CAST(id % 390 AS INT))")
    return spark.range(400).select(
        (F.col("id") % 390).alias("txn_id"), F.lit("m").alias("merchant_id"), (F.col("id") % 390 % 50).cast("string").alias("customer_id"),
        F.lit(1).cast("decimal(18,2)").alias("amount"), day.alias("txn_date"), F.lit("120000").alias("txn_time"))


def test_grouping_uses_more_tasks_for_more_rows(spark, small_tasks):
    found = spread.spread(spark.range(400).select((F.col("id") % 7).alias("a")), "a").distinct()
    assert tasks(found) == 40 and found.count() == 7


def test_trips_use_more_tasks_for_more_rows(spark, small_tasks):
    found = journeys.shopping_trips(purchases(spark))
    assert tasks(found) == 40 and found.agg(F.sum("purchases")).first()[0] == 390
