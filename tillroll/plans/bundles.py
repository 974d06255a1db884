"""Groups of merchants that many customers have in common."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import known
from tillroll.session import checkpoint_root

LEAST_PERCENT = 1


def merchant_bundles(tx: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """All sets of two or more merchants that at least ``least_percent`` of all known
    customers have bought from, with the customers each set shares.

    A merchant below that share is in no bundle.  Without them a customer's list is short:
    on average it has at most 100 / least_percent times as many merchants as there are
    frequent ones per hundred.  Frequent-pattern growth then splits the lists by merchant.
    """
    spark = tx.sparkSession
    checkpoint_root(spark)
    visits = tx.where(known("customer_id")).select("customer_id", "merchant_id").distinct().checkpoint()
    customers = visits.select("customer_id").distinct().count()
    least = -(-customers * least_percent // 100)
    frequent = visits.groupBy("merchant_id").count().where(F.col("count") >= least).select("merchant_id")
    lists = visits.join(frequent, "merchant_id", "left_semi").groupBy("customer_id").agg(
        F.collect_list("merchant_id").alias("items")).where(F.size("items") > 1).select("items").checkpoint()
    held = lists.count()
    if not held:
        return spark.createDataFrame([], "merchants string, merchant_count int, customers bigint, customer_share double")
    # Half a customer less, so that rounding cannot raise the limit.
    found = FPGrowth(minSupport=min(1.0, (least - 0.5) / held)).fit(lists).freqItemsets.where(
        (F.size("items") > 1) & (F.col("freq") >= least))
    return found.select(F.array_join(F.array_sort("items"), ",").alias("merchants"), F.size("items").alias("merchant_count"),
                        F.col("freq").alias("customers"), (F.col("freq") / F.lit(customers)).alias("customer_share"))
