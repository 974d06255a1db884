"""Approximate distinct customers per merchant and month.

Each (merchant, month) keeps an Apache DataSketches HLL sketch of its
customer ids.  Sketches merge, so the table is summarised with map-side
partial aggregation and one shuffle of sketches keyed by (merchant, month) -
no shuffle by customer, unlike the exact count.  A sketch starts as a short
exact list of hashed ids and only switches to HLL registers when it grows, so
small groups (most merchant-months) are counted exactly and cost a few bytes,
while large groups are estimated within about 1.6% (``lg_config_k=12``,
4096 registers, at most ~2.5 KB per group).  The sketch bytes can also be
kept and unioned later (``hll_union_agg``) to roll months into quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.predicates import known
from tillroll.schema import TRANSACTION_SCHEMA
from tillroll.sinks import summaries


def _quarter():
    return F.concat(F.year("txn_date").cast("string"), F.lit("Q"), F.quarter("txn_date").cast("string"))


def customer_sketch(column: str = "customer_id", lg_config_k: int = 12):
    """Aggregate: the HLL sketch of a column's non-NULL values."""
    return F.hll_sketch_agg(column, lg_config_k)


def approx_customers_monthly(tx: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Rows (exact) and estimated distinct customers (NULL not counted, the
    text ``null`` counted) per merchant and month."""
    return tx.groupBy("merchant_id", "month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_estimate(customer_sketch("customer_id", lg_config_k)).alias("customers_approx"))


# Exact counterpart, used to check the estimates.
EXACT_CUSTOMERS_MONTHLY_SQL = """
SELECT merchant_id, month, count(*) AS transactions, count(DISTINCT customer_id) AS customers
FROM purchases GROUP BY merchant_id, month
"""


def customer_sketches_daily(tx: DataFrame, lg_config_k: int = 13, lg_entries: int = 12, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Per merchant, category and day: rows, the customer sketch that counts best, and a
    Theta sketch of the known customers, which can be intersected with others."""
    return tx.groupBy("merchant_id", "category", "month", "txn_date", *also_by).agg(
        F.count(F.lit(1)).alias("transactions"),
        customer_sketch("customer_id", lg_config_k).alias("customer_sketch"),
        F.theta_sketch_agg(F.when(known("customer_id"), F.col("customer_id")), lg_entries).alias("customer_set"))


def customers_from_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Roll stored sketches up to ``keys``: rows add up, and the sketches are
    unioned, so a customer seen on several days counts once."""
    return sketches.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers_approx"))


def category_customers(sketches: DataFrame) -> DataFrame:
    """Rows and estimated customers per category and calendar quarter."""
    rows = sketches.where(F.col("category").isNotNull()).withColumn("quarter", _quarter())
    return customers_from_sketches(rows, ["category", "quarter"])


def _merged(sets, lg_entries: int = 12):
    return F.theta_union_agg(sets, lg_entries)


def customers_kept(sketches: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """Estimated customers per merchant in two periods, given as first and last day, and
    those who came in both; merchants without customers in one of them are left out."""
    within = lambda period: F.when(F.col("txn_date").between(*[F.lit(d).cast("date") for d in period]), F.col("customer_set"))
    sets = sketches.groupBy("merchant_id").agg(_merged(within(first)).alias("a"), _merged(within(second)).alias("b"))
    return _kept(sets, ["merchant_id"])


def customers_kept_between_quarters(sketches: DataFrame) -> DataFrame:
    """The same for every merchant and pair of calendar quarters."""
    sets = sketches.groupBy("merchant_id", _quarter().alias("quarter")).agg(_merged("customer_set").alias("customers"))
    # One row per merchant and quarter, so the pairs of a merchant are few.
    first = sets.select("merchant_id", F.col("quarter").alias("first_quarter"), F.col("customers").alias("a"))
    second = sets.select("merchant_id", F.col("quarter").alias("second_quarter"), F.col("customers").alias("b"))
    pairs = first.join(second, "merchant_id").where("first_quarter < second_quarter")
    return _kept(pairs, ["merchant_id", "first_quarter", "second_quarter"])


def _kept(sets: DataFrame, keys: list[str]) -> DataFrame:
    counts = sets.select(*keys, F.theta_sketch_estimate("a").alias("customers_first"), F.theta_sketch_estimate("b").alias("customers_second"),
                         F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("kept_customers"))
    return counts.where("customers_first > 0 AND customers_second > 0")


def update_sketch_store(spark: SparkSession, table: str, store: str) -> None:
    """Add what the transaction table at path ``table`` gained to the store."""
    summaries.update(spark, table, TRANSACTION_SCHEMA, store, lambda rows: customer_sketches_daily(rows, also_by=(summaries.SOURCE,)))


def read_sketch_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily summaries; a day has several when rows of it came in several files."""
    return summaries.read(spark, store, SKETCH_STORE_SCHEMA)


SKETCH_STORE_SCHEMA = ("merchant_id string, category string, month string, txn_date date, transactions bigint, "
                       "customer_sketch binary, customer_set binary")

# Exact counterparts, used to check the estimates.
EXACT_CUSTOMERS_KEPT_SQL = """
WITH c AS (
  SELECT DISTINCT merchant_id, year(txn_date) || 'Q' || quarter(txn_date) AS quarter, customer_id
  FROM purchases WHERE customer_id <> 'null'
), n AS (SELECT merchant_id, quarter, count(*) AS customers FROM c GROUP BY ALL
), k AS (
  SELECT merchant_id, a.quarter AS first_quarter, b.quarter AS second_quarter, count(*) AS kept
  FROM c AS a JOIN c AS b USING (merchant_id, customer_id) WHERE a.quarter < b.quarter GROUP BY ALL
)
SELECT merchant_id, a.quarter AS first_quarter, b.quarter AS second_quarter, a.customers AS customers_first,
  b.customers AS customers_second, coalesce(kept, 0) AS kept_customers
FROM n AS a JOIN n AS b USING (merchant_id) LEFT JOIN k ON k.merchant_id = a.merchant_id AND first_quarter = a.quarter AND second_quarter = b.quarter
WHERE a.quarter < b.quarter
"""
EXACT_CATEGORY_CUSTOMERS_SQL = """
SELECT category, year(txn_date) || 'Q' || quarter(txn_date) AS quarter, count(*) AS transactions, count(DISTINCT customer_id) AS customers
FROM purchases WHERE category IS NOT NULL GROUP BY ALL
"""
