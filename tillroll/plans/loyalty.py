"""How well merchants keep their customers, and how much of their spending they win."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import known


def merchant_retention(tx: DataFrame) -> DataFrame:
    """New, retained, returned and lost customers of every merchant and month.

    A customer is active in a month with at least one transaction.  Each active
    month looks at the customer's previous and next one at that merchant; a gap
    after it counts as lost in the following month, up to the table's latest.
    """
    number = F.year("txn_date") * 12 + F.month("txn_date") - 1
    active = tx.where(known("customer_id")).select("merchant_id", "customer_id", number.alias("m")).distinct()
    history = Window.partitionBy("merchant_id", "customer_id").orderBy("m")
    seen = active.select("merchant_id", "m", F.lag("m").over(history).alias("before"), F.lead("m").over(history).alias("after"))
    state = (F.when(F.col("before").isNull(), "new").when(F.col("before") == F.col("m") - 1, "retained").otherwise("returned"))
    lost = F.when(F.col("after").isNull() | (F.col("after") > F.col("m") + 1), F.struct((F.col("m") + 1).alias("m"), F.lit("lost").alias("state")))
    events = seen.select("merchant_id", F.explode(F.array_compact(F.array(F.struct("m", state.alias("state")), lost))).alias("e"))
    count = lambda *states: F.count(F.when(F.col("e.state").isin(*states), 1))
    months = events.groupBy("merchant_id", F.col("e.m").alias("m")).agg(
        count("new", "retained", "returned").alias("active_customers"), count("new").alias("new_customers"),
        count("retained").alias("retained_customers"), count("returned").alias("returned_customers"), count("lost").alias("lost_customers"))
    latest = tx.agg(F.max(number)).scalar()
    month = F.concat(F.floor(F.col("m") / 12).cast("string"), F.lpad((F.col("m") % 12 + 1).cast("string"), 2, "0"))
    rate = F.try_divide("retained_customers", F.col("retained_customers") + F.col("lost_customers"))
    return months.where(F.col("m") <= latest).select("merchant_id", month.alias("month"), *months.columns[2:], rate.alias("retention_rate"))


def customer_wallet_share(tx: DataFrame) -> DataFrame:
    """Per merchant, category and year: its customers' spending there, their spending
    in that category at any merchant, and the merchant's share of it."""
    rows = tx.where(known("customer_id") & known("category")).withColumn("year", F.substring("month", 1, 4))
    spent = rows.groupBy("merchant_id", "customer_id", "category", "year").agg(F.sum("amount").alias("here"))
    wallet = Window.partitionBy("customer_id", "category", "year")
    spent = spent.withColumn("everywhere", F.sum("here").over(wallet))
    shares = spent.groupBy("merchant_id", "category", "year").agg(
        F.count("*").alias("customers"), F.sum("here").cast("double").alias("merchant_amount"),
        F.sum("everywhere").cast("double").alias("category_amount"))
    return shares.withColumn("wallet_share", F.try_divide("merchant_amount", "category_amount"))


MERCHANT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT merchant_id, customer_id, date_trunc('month', txn_date) AS d FROM purchases
  WHERE customer_id IS NOT NULL AND customer_id <> 'null'
), firsts AS (SELECT merchant_id, customer_id, min(d) AS f FROM a GROUP BY ALL
), e AS (
  SELECT a.merchant_id, a.d, CASE WHEN a.d = f THEN 'n' WHEN p.d IS NOT NULL THEN 'k' ELSE 'r' END AS s
  FROM a JOIN firsts USING (merchant_id, customer_id)
  LEFT JOIN a AS p ON p.merchant_id = a.merchant_id AND p.customer_id = a.customer_id AND p.d = a.d - INTERVAL 1 MONTH
  UNION ALL
  SELECT a.merchant_id, a.d + INTERVAL 1 MONTH, 'l' FROM a
  WHERE NOT EXISTS (SELECT 1 FROM a AS q WHERE q.merchant_id = a.merchant_id AND q.customer_id = a.customer_id AND q.d = a.d + INTERVAL 1 MONTH)
)
SELECT merchant_id, strftime(d, '%Y%m') AS month, count(*) FILTER (WHERE s <> 'l') AS active_customers,
  count(*) FILTER (WHERE s = 'n') AS new_customers, count(*) FILTER (WHERE s = 'k') AS retained_customers,
  count(*) FILTER (WHERE s = 'r') AS returned_customers, count(*) FILTER (WHERE s = 'l') AS lost_customers,
  count(*) FILTER (WHERE s = 'k') / nullif(CAST(count(*) FILTER (WHERE s IN ('k', 'l')) AS DOUBLE), 0) AS retention_rate
FROM e WHERE d <= (SELECT max(txn_date) FROM purchases) GROUP BY merchant_id, d
"""

CUSTOMER_WALLET_SHARE_SQL = """
WITH r AS (
  SELECT *, left(month, 4) AS year FROM purchases
  WHERE customer_id IS NOT NULL AND customer_id <> 'null' AND category IS NOT NULL AND category <> 'null'
), w AS (SELECT customer_id, category, year, sum(amount) AS total FROM r GROUP BY ALL
), m AS (SELECT merchant_id, customer_id, category, year, sum(amount) AS own FROM r GROUP BY ALL)
SELECT merchant_id, category, year, count(*) AS customers, CAST(sum(own) AS DOUBLE) AS merchant_amount,
  CAST(sum(total) AS DOUBLE) AS category_amount, CAST(sum(own) AS DOUBLE) / nullif(CAST(sum(total) AS DOUBLE), 0) AS wallet_share
FROM m JOIN w USING (customer_id, category, year) GROUP BY merchant_id, category, year
"""
