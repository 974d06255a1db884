"""Exact distinct customers of any period and segment, from stored days.

Customers are numbered once.  A stored day holds, for each combination of segment values,
the set of its customers as bitmaps of 32,768 numbers each.  Sets of any days and segments
merge bit by bit, so a report over years reads one small row per day, combination and
bitmap instead of the transactions, and still counts everybody once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import known
from tillroll.schema import TRANSACTION_SCHEMA
from tillroll.sinks import summaries, versions

DAY_SEGMENTS = ("category", "age_band")
# Customers are numbered in so many groups side by side.
GROUPS = 1024
NUMBERS = "customer_id string, number bigint"


def _group():
    return F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS))


def read_numbers(spark: SparkSession, store: str) -> DataFrame:
    folders = list(versions.folders(spark, f"{store}/numbers").values())
    return spark.read.schema(NUMBERS).parquet(*folders) if folders else spark.createDataFrame([], NUMBERS)


def number_customers(customers: DataFrame, store: str) -> DataFrame:
    """Give every customer without a number the next one of their group; returns all numbers.

    Groups take turns, so numbers stay dense.  A number never changes.  Numbers given by an
    update that stopped later are simply used by the next one.
    """
    spark = customers.sparkSession
    known_numbers = read_numbers(spark, store)
    used = known_numbers.groupBy(_group().alias("g")).agg(F.count("*").alias("used"))
    new = customers.where("customer_id IS NOT NULL").distinct().join(known_numbers, "customer_id", "left_anti")
    turn = F.row_number().over(Window.partitionBy("g").orderBy("customer_id")) - 1
    numbered = new.withColumn("g", _group()).withColumn("turn", turn).join(F.broadcast(used), "g", "left").select(  # at most GROUPS rows
        "customer_id", ((F.col("turn") + F.coalesce("used", F.lit(0))) * GROUPS + F.col("g") + 1).cast("bigint").alias("number"))
    folder = versions.new_folder(f"{store}/numbers")
    numbered.write.parquet(folder)
    versions.record(spark, f"{store}/numbers", {folder: folder})
    return read_numbers(spark, store)


def customer_sets(tx: DataFrame, numbers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, chunk, customers)``: the customers of each group as bitmaps.  A group
    without any customer has one row with an empty bitmap."""
    rows = tx.select(*keys, "customer_id").distinct().join(numbers, "customer_id", "left")
    return rows.groupBy(*keys, F.bitmap_bucket_number("number").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers"))


def update_customer_days(spark: SparkSession, table: str, store: str, segments: Sequence[str] = DAY_SEGMENTS) -> None:
    """Add what the transaction table at path ``table`` gained to the store."""
    def summarise(rows: DataFrame) -> DataFrame:
        return customer_sets(rows, number_customers(rows.select("customer_id"), store), ["txn_date", *segments, summaries.SOURCE])

    summaries.update(spark, table, TRANSACTION_SCHEMA, store, summarise)


def read_customer_days(spark: SparkSession, store: str, segments: Sequence[str] = DAY_SEGMENTS) -> DataFrame:
    """The stored days; ``segments`` as they were given to the update."""
    return summaries.read(spark, store, ", ".join(["txn_date date", *[f"{s} string" for s in segments], "chunk bigint, customers binary"]))


def customers_in_periods(days: DataFrame, periods: Sequence[tuple[str, str]], segments: Sequence[str]) -> DataFrame:
    """Distinct customers per period (first and last day) and combination of the segments'
    values, each known.  Periods may overlap; a missing customer does not count."""
    dates = [[F.lit(d).cast("date") for d in p] for p in periods]
    every = F.array(*[F.struct(a.alias("start"), b.alias("end")) for a, b in dates])
    held = F.filter(every, lambda p: F.col("txn_date").between(p["start"], p["end"]))
    wanted = days.where(reduce(lambda a, b: a | b, [F.col("txn_date").between(*d) for d in dates]))
    for s in segments:
        wanted = wanted.where(known(s))
    merged = wanted.select(F.explode(held).alias("p"), *segments, "chunk", "customers").groupBy(
        F.col("p.start").alias("period_start"), F.col("p.end").alias("period_end"), *segments, "chunk").agg(F.bitmap_or_agg("customers").alias("customers"))
    return merged.groupBy("period_start", "period_end", *segments).agg(F.sum(F.bitmap_count("customers")).alias("customers"))


CUSTOMERS_ANY_PERIOD_SQL = """
WITH p(period_start, period_end) AS (VALUES (DATE '2015-07-01', DATE '2016-06-30'), (DATE '2016-11-15', DATE '2016-12-24'),
  (DATE '2016-02-29', DATE '2016-02-29'))
SELECT period_start, period_end, category, age_band, count(DISTINCT customer_id) AS customers
FROM p JOIN purchases ON txn_date BETWEEN period_start AND period_end
WHERE category <> 'null' AND age_band <> 'null' GROUP BY ALL
"""
