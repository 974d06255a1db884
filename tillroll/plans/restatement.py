"""Published monthly merchant KPIs and their correction after a re-delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import upsert
from tillroll.session import new_work_dir

KEYS = ["merchant_id", "month"]
MEASURES = ("transactions", "total_amount", "customers")
_COUNTED = ("merchant_id", "month", "customer_id", "amount")


def _kpis(tx: DataFrame) -> DataFrame:
    return tx.groupBy(*KEYS).agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"),
                                 F.count_distinct("customer_id").alias("customers"))


def publish(tx: DataFrame, path: str) -> None:
    """Write the KPIs of every merchant and month as a new keyed table at ``path``."""
    rows = _kpis(tx.select("txn_id", *_COUNTED).dropDuplicates(["txn_id"]))
    upsert.create_table(rows.withColumn("revision", F.lit(0).cast("long")), path, KEYS, "revision", source="published")


def restate(tx: DataFrame, resent: DataFrame, path: str) -> DataFrame:
    """Correct the table that :func:`publish` made of ``tx`` by a re-delivery, and return
    every merchant and month that changed, with its KPIs before and after.

    Only merchants and months of transactions that the re-delivery really changes are
    computed again.  Applying the same re-delivery again changes and returns nothing.
    """
    spark = tx.sparkSession
    row = lambda name: F.struct(*_COUNTED).alias(name)
    found = (resent.select("txn_id", row("new"), F.col("loaded_at").alias("resent_at"))
             .join(tx.select("txn_id", row("old"), "loaded_at"), "txn_id", "left").dropDuplicates(["txn_id"]))
    wins = F.col("loaded_at").isNull() | (F.col("resent_at") >= F.col("loaded_at"))
    folder = new_work_dir(spark, "restated-transactions")
    found.where(wins & ~F.col("new").eqNullSafe(F.col("old"))).select("txn_id", "new", "old").write.parquet(folder)
    changed = spark.read.parquet(folder)

    touched = (changed.select(F.explode(F.array_compact(F.array("new", "old"))).alias("r"))
               .select("r.merchant_id", "r.month").distinct())
    kept = (tx.select("txn_id", *_COUNTED).join(touched, KEYS, "left_semi").dropDuplicates(["txn_id"])
            .join(changed.select("txn_id"), "txn_id", "left_anti"))
    after = _kpis(kept.select(*_COUNTED).unionByName(changed.select("new.*")))

    published = upsert.read_table(spark, path).select(*KEYS, "revision", F.struct(*MEASURES).alias("before"))
    both = touched.join(published, KEYS, "left").join(after.select(*KEYS, F.struct(*MEASURES).alias("after")), KEYS, "left")
    value = lambda side, m: F.col(f"{side}.{m}") if m == "total_amount" else F.coalesce(F.col(f"{side}.{m}"), F.lit(0))
    both = both.select(*KEYS, (F.coalesce("revision", F.lit(0)) + 1).cast("long").alias("revision"),
                       *[value(side, m).alias(f"{m}_{side}") for m in MEASURES for side in ("before", "after")])
    same = [F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after")) for m in MEASURES]
    report = new_work_dir(spark, "restated-kpis")
    both.where(~(same[0] & same[1] & same[2])).write.parquet(report)
    restated = spark.read.parquet(report)
    upsert.upsert(spark, path, restated.select(*KEYS, "revision", *[F.col(f"{m}_after").alias(m) for m in MEASURES]),
                  KEYS, "revision", source="restated")
    return restated.drop("revision").withColumns(
        {f"total_amount_{side}": F.col(f"total_amount_{side}").cast("double") for side in ("before", "after")})


KPI_RESTATEMENT_SQL = """
WITH b AS (SELECT DISTINCT ON (txn_id) * FROM purchases
), a AS (
  SELECT r.* FROM purchase_resend AS r LEFT JOIN b USING (txn_id) WHERE b.txn_id IS NULL OR r.loaded_at >= b.loaded_at
  UNION ALL
  SELECT b.* FROM b LEFT JOIN purchase_resend AS r USING (txn_id) WHERE r.txn_id IS NULL OR r.loaded_at < b.loaded_at
), kb AS (SELECT merchant_id, month, count(*) AS n, sum(amount) AS s, count(DISTINCT customer_id) AS c FROM b GROUP BY ALL
), ka AS (SELECT merchant_id, month, count(*) AS n, sum(amount) AS s, count(DISTINCT customer_id) AS c FROM a GROUP BY ALL)
SELECT merchant_id, month, coalesce(kb.n, 0) AS transactions_before, coalesce(ka.n, 0) AS transactions_after,
  CAST(kb.s AS DOUBLE) AS total_amount_before, CAST(ka.s AS DOUBLE) AS total_amount_after,
  coalesce(kb.c, 0) AS customers_before, coalesce(ka.c, 0) AS customers_after
FROM kb FULL JOIN ka USING (merchant_id, month)
WHERE kb.n IS DISTINCT FROM ka.n OR kb.s IS DISTINCT FROM ka.s OR kb.c IS DISTINCT FROM ka.c
"""
