"""A merchant's monthly figures beside its sector's.

For each merchant, month and (known) category: the merchant's sales,
transactions and distinct customers, the same figures for the whole
category that month, and the merchant's share of the category's sales,
transactions and customers.

Two plain aggregations over the same pruned scan - per merchant, month and
category, and per month and category - each with map-side combining and the
exact distinct count spread over customers.  The category table has one row
per month and category, so the join that hands each merchant row its
category's totals is broadcast by adaptive execution once that size is known;
no task ever holds all merchants of a busy category, as a window over
(month, category) would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import known

MEASURES = ("total_amount", "transactions", "customers")


def _figures() -> list:
    return [F.sum("amount").cast("double").alias("total_amount"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("customer_id").alias("customers")]


def merchant_vs_sector(tx: DataFrame) -> DataFrame:
    """``merchant_id, month, category`` with the merchant's and the sector's
    ``total_amount``, ``transactions`` and ``customers`` and the merchant's
    shares (NULL when the sector figure is 0 or NULL)."""
    rows = tx.where(known("category")).select("merchant_id", "month", "category", "customer_id", "amount")
    merchant = rows.groupBy("merchant_id", "month", "category").agg(*_figures())
    sector = rows.groupBy("month", "category").agg(*_figures()).select(
        "month", "category", *[F.col(c).alias(f"sector_{c}") for c in MEASURES])
    joined = merchant.join(sector, ["month", "category"], "inner")
    return joined.select(
        "merchant_id", "month", "category", *MEASURES, *[f"sector_{c}" for c in MEASURES],
        F.try_divide(F.col("total_amount"), F.col("sector_total_amount")).alias("sales_share"),
        F.try_divide(F.col("transactions"), F.col("sector_transactions")).alias("transactions_share"),
        F.try_divide(F.col("customers"), F.col("sector_customers")).alias("customers_share"),
    )


MERCHANT_VS_SECTOR_SQL = """
WITH rows AS (SELECT * FROM purchases WHERE category IS NOT NULL AND category <> 'null'),
m AS (
  SELECT merchant_id, month, category, CAST(sum(amount) AS DOUBLE) AS total_amount,
         count(*) AS transactions, count(DISTINCT customer_id) AS customers
  FROM rows GROUP BY merchant_id, month, category
),
s AS (
  SELECT month, category, CAST(sum(amount) AS DOUBLE) AS sector_total_amount,
         count(*) AS sector_transactions, count(DISTINCT customer_id) AS sector_customers
  FROM rows GROUP BY month, category
)
SELECT m.merchant_id, m.month, m.category, m.total_amount, m.transactions, m.customers,
  s.sector_total_amount, s.sector_transactions, s.sector_customers,
  m.total_amount / nullif(s.sector_total_amount, 0) AS sales_share,
  m.transactions / nullif(s.sector_transactions, 0) AS transactions_share,
  m.customers / nullif(s.sector_customers, 0) AS customers_share
FROM m JOIN s ON m.month = s.month AND m.category = s.category
"""
