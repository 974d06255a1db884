"""Customers by value, amounts out of line, and expected transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.months import month_index, month_of_index
from tillroll.functions.predicates import known
from tillroll.session import checkpoint_root

PARTS = 5
# Exact ranks are looked for among the values this close to them, as a share of all rows.
AROUND = 0.001
IMPLAUSIBLE_TIMES = 100
PAST_MONTHS = 12
# How much less each further month back counts in a forecast.
FADING = 0.85


def values_at_ranks(rows: DataFrame, columns: Sequence[str], parts: int) -> dict[str, list]:
    """For each numeric column the values at the ranks ``ceil(k * n / parts)``, k = 1 ..
    parts - 1, of all n rows in rising order.

    Approximate quantiles enclose every such value; only the values between them are
    counted and ordered, so no task sees more than a small share of the rows.
    """
    shares = [min(1.0, max(0.0, k / parts + side)) for k in range(1, parts) for side in (-AROUND, AROUND)]
    near = rows.agg(F.count("*").alias("n"), *[F.percentile_approx(c, shares, 10_000).alias(c) for c in columns]).first()
    if not near.n:
        return {c: [None] * (parts - 1) for c in columns}
    places = [(c, k, near[c][2 * k - 2], near[c][2 * k - 1], -(-k * near.n // parts)) for c in columns for k in range(1, parts)]
    below = rows.agg(*[F.count_if(F.col(c) < low).alias(f"{c}_{k}") for c, k, low, _, _ in places]).first()
    inside = F.array(*[F.when(F.col(c).between(low, high), F.struct(
        F.lit(c).alias("column"), F.lit(k).alias("k"), F.col(c).cast("decimal(38,2)").alias("value"), F.lit(rank - below[f"{c}_{k}"]).alias("rank")))
        for c, k, low, high, rank in places])
    counts = rows.select(F.explode(inside).alias("v")).where("v IS NOT NULL").groupBy("v.column", "v.k", "v.rank", "v.value").count()
    upto = F.sum("count").over(Window.partitionBy("column", "k").orderBy("value"))
    found = counts.withColumn("upto", upto).where(F.col("upto") >= F.col("rank")).groupBy("column", "k").agg(F.min("value").alias("value"))
    values = {(r.column, r.k): r.value for r in found.collect()}  # parts - 1 rows for each column
    return {c: [values[c, k] for k in range(1, parts)] for c in columns}


def customer_value_scores(tx: DataFrame) -> DataFrame:
    """Every known customer's latest purchase, transactions and spending, each rated from 1 to
    5 by the share of customers with a lower value; equal values get equal scores."""
    checkpoint_root(tx.sparkSession)
    rows = tx.where(known("customer_id")).select("txn_id", "customer_id", "txn_date", "amount").dropDuplicates(["txn_id"])
    customers = rows.groupBy("customer_id").agg(
        F.max("txn_date").alias("last_purchase"), F.count("*").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount")).withColumn("last_day", F.unix_date("last_purchase")).checkpoint()
    measures = {"recency_score": "last_day", "frequency_score": "transactions", "amount_score": "total_amount"}
    limits = values_at_ranks(customers, list(measures.values()), PARTS)
    score = lambda c: sum(((F.col(c) > F.lit(x)).cast("int") for x in limits[c]), F.lit(1))
    return customers.select("customer_id", "last_purchase", "transactions", "total_amount", *[score(c).alias(n) for n, c in measures.items()])


def implausible_amounts(tx: DataFrame, times: int = IMPLAUSIBLE_TIMES) -> DataFrame:
    """Transactions whose amount, without its sign, is more than ``times`` the merchant's
    median.  Equal amounts are counted before they are ordered, so a busy merchant costs as
    much as it has different amounts."""
    rows = tx.where("amount <> 0").select("txn_id", "merchant_id", "amount").dropDuplicates(["txn_id"]).withColumn("size", F.abs("amount"))
    counts = rows.groupBy("merchant_id", "size").agg(F.count("*").alias("n"))
    own = Window.partitionBy("merchant_id")
    placed = counts.withColumns({"upto": F.sum("n").over(own.orderBy("size")), "all": F.sum("n").over(own)})
    middle = lambda rank: F.min(F.when(F.col("upto") >= F.floor(rank), F.col("size")))
    medians = placed.groupBy("merchant_id").agg((middle((F.col("all") + 1) / 2) + middle(F.col("all") / 2 + 1)).alias("twice"))
    listed = rows.join(medians, "merchant_id").where(F.col("size") * 2 > F.col("twice") * times)
    median = F.col("twice").cast("double") / 2
    return listed.select("txn_id", "merchant_id", "amount", median.alias("merchant_median"), (F.col("size").cast("double") / median).alias("times_median"))


def merchant_sales_forecast(tx: DataFrame, months: int = PAST_MONTHS, fading: float = FADING) -> DataFrame:
    """Every merchant's transactions and their forecast for the last ``months`` months and
    the next one.

    A forecast is the mean of up to ``months`` earlier months since the merchant's first
    sale, recent ones counting more.  It uses earlier months only.
    """
    monthly = tx.select("txn_id", "merchant_id", month_index("month").alias("m")).distinct().groupBy("merchant_id", "m").agg(F.count("*").alias("n"))
    last = monthly.agg(F.max("m").alias("last"))
    first = monthly.groupBy("merchant_id").agg(F.min("m").alias("first")).crossJoin(F.broadcast(last))  # one row
    asked = first.select("merchant_id", "first", "last", F.explode(F.sequence(F.col("last") - months + 1, F.col("last") + 1)).alias("m")).where("m > first")
    weight = lambda back: F.pow(F.lit(fading), back - 1)
    # Every month speaks for itself and, with its weight, for the months after it.
    said = monthly.select("merchant_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months)), lambda back: F.struct(
        (F.col("m") + back).alias("m"), F.when(back == 0, F.col("n")).alias("own"), F.when(back > 0, F.col("n") * weight(back)).alias("part")))).alias("s"))
    sums = said.groupBy("merchant_id", "s.m").agg(F.sum("s.own").alias("own"), F.sum("s.part").alias("parts"))
    held = F.least(F.col("m") - F.col("first"), F.lit(months))
    weights = (1 - F.pow(F.lit(fading), held)) / (1 - fading)
    return asked.join(sums, ["merchant_id", "m"], "left").select(
        "merchant_id", month_of_index(F.col("m")).alias("month"), F.when(F.col("m") <= F.col("last"), F.coalesce("own", F.lit(0))).cast("bigint").alias("transactions"),
        (F.coalesce("parts", F.lit(0.0)) / weights).alias("forecast"))


CUSTOMER_VALUE_SCORES_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM purchases WHERE customer_id <> 'null'
), c AS (
  SELECT customer_id, max(txn_date) AS last_purchase, count(*) AS transactions, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM t GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER () AS INT) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INT) AS amount_score
FROM c
"""
IMPLAUSIBLE_AMOUNTS_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM purchases WHERE amount <> 0
), m AS (SELECT merchant_id, median(abs(CAST(amount AS DOUBLE))) AS merchant_median FROM t GROUP BY merchant_id)
SELECT txn_id, merchant_id, amount, merchant_median, abs(amount) / merchant_median AS times_median
FROM t JOIN m USING (merchant_id) WHERE abs(amount) > 100 * merchant_median
"""
