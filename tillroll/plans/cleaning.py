"""The transaction table, cleaned once for all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.spread import spread
from tillroll.schema import CATALOG_MISSING, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from tillroll.sinks import versions

# Columns that spell a missing value as text.
MARKED = ("tax_id", "customer_id", *TRANSACTION_COLUMNS[TRANSACTION_COLUMNS.index("category"):TRANSACTION_COLUMNS.index("loaded_at")])


def clean_transactions(tx: DataFrame) -> DataFrame:
    """One row per transaction; missing values are NULL, categories are trimmed and in
    capitals, times have their leading zeros.  Cleaning twice changes nothing."""
    rows = spread(tx, "txn_id").dropDuplicates(["txn_id"]).withColumn("category", F.trim("category"))
    rows = rows.withColumns({c: F.nullif(F.col(c), F.lit(CATALOG_MISSING)) for c in MARKED})
    time = F.when(F.col("txn_time").rlike(r"^[0-9]{1,5}\z"), F.lpad("txn_time", 6, "0")).otherwise(F.col("txn_time"))
    return rows.withColumns({"category": F.upper("category"), "txn_time": time}).select(*TRANSACTION_COLUMNS)


def store_clean(tx: DataFrame, path: str) -> None:
    """Write the cleaned table at ``path`` in month folders, in place of what it held.  A
    month is written by as many tasks as its size needs."""
    folder = versions.new_folder(path)
    clean_transactions(tx).hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    versions.record(tx.sparkSession, path, {"all": folder})


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The stored cleaned table; month filters prune folders."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(versions.folders(spark, path)["all"]).select(*TRANSACTION_COLUMNS)


_MARKED_SQL = ", ".join(f"nullif({c}, 'null') AS {c}" for c in MARKED if c != "category")
CLEAN_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM purchases)
SELECT {", ".join(TRANSACTION_COLUMNS)} FROM (
  SELECT * REPLACE ({_MARKED_SQL}, upper(nullif(trim(category, ' '), 'null')) AS category,
    CASE WHEN regexp_full_match(txn_time, '[0-9]{{1,5}}') THEN lpad(txn_time, 6, '0') ELSE txn_time END AS txn_time)
  FROM t)
"""
