"""The transaction table read by name from the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.predicates import month_range


def scan_catalog(spark: SparkSession, table: str = "purchases", start: str | None = None,
                 end: str | None = None, require_category: bool = False) -> DataFrame:
    """Read a catalog table, optionally bounded to a month range.

    The month bounds are a text range on ``month``, which the Parquet scan
    receives as pushed filters (and prunes partitions with when the table is
    partitioned by month).  ``require_category`` drops rows whose category is
    SQL NULL; the text ``null`` is kept.
    """
    df = spark.table(table)
    if start is not None or end is not None:
        df = df.where(month_range(start or "000000", end or "999999"))
    if require_category:
        df = df.where(F.col("category").isNotNull())
    return df


SCAN_CATALOG_SQL = """
SELECT * FROM purchases WHERE month BETWEEN '201601' AND '201612' AND category IS NOT NULL
"""
