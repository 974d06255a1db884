"""Per-merchant monthly KPIs maintained from a stream of transactions.

Transactions arrive in load order; a row may arrive months after its transaction date
and still updates its own month (there is no watermark).  Two queries read the stream,
and Spark keeps what they need to know in its streaming state:

``totals``     rows, amounts and categorised rows per merchant and month, written anew
               for the months a micro-batch touched;
``customers``  how many customers a micro-batch saw first, per merchant and month.

A micro-batch writes one folder in each table and reads none.  One that is repeated after
a failure replaces its folder, so a restart from the checkpoint neither loses nor double
counts rows.  The state holds one entry per merchant, month and customer: for more than
fits in memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.tables import read_or_empty

KEYS = ("merchant_id", "month")
TOTALS = ("merchant_id string, month string, transactions bigint, amount_sum decimal(28,2), amounts bigint, "
          "categorised bigint, batch bigint")
CUSTOMERS = "merchant_id string, month string, customers bigint, batch bigint"
RESULT_COLUMNS = ("merchant_id", "month", "customers", "transactions", "avg_amount", "total_amount",
                  "amount_per_customer", "transactions_per_customer")


@dataclass(frozen=True)
class KpiTables:
    totals: str
    customers: str

    @classmethod
    def under(cls, root: str) -> "KpiTables":
        return cls(f"{root.rstrip('/')}/totals", f"{root.rstrip('/')}/customers")


def write_totals(changed: DataFrame, batch_id: int, tables: KpiTables) -> None:
    """Write the new totals of the merchants and months that a micro-batch touched."""
    changed.write.mode("overwrite").parquet(f"{tables.totals}/batch={batch_id}")


def write_new_customers(new: DataFrame, batch_id: int, tables: KpiTables) -> None:
    """Count the customers that no earlier micro-batch saw at the merchant in the month."""
    counts = new.groupBy(*KEYS).agg(F.count("*").alias("customers"))
    counts.write.mode("overwrite").parquet(f"{tables.customers}/batch={batch_id}")


def start(transactions: DataFrame, tables: KpiTables, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start maintaining the KPI tables from a streaming DataFrame of transactions.

    ``available_now`` processes what has arrived and stops (a scheduled
    incremental run); otherwise a ``processing_time`` trigger keeps it running.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "0 seconds"}
    totals = transactions.groupBy(*KEYS).agg(
        F.count("*").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
        F.count("amount").alias("amounts"), F.count("category").alias("categorised"))
    new = transactions.where("customer_id IS NOT NULL").select(*KEYS, "customer_id").dropDuplicates()
    return [frame.writeStream.outputMode(mode).foreachBatch(lambda rows, number, write=write: write(rows, number, tables))
            .option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trigger).start()
            for name, frame, mode, write in (("totals", totals, "update", write_totals), ("customers", new, "append", write_new_customers))]


def results(spark: SparkSession, tables: KpiTables) -> DataFrame:
    """The KPIs of every merchant and month so far."""
    values = ["transactions", "amount_sum", "amounts", "categorised"]
    latest = read_or_empty(spark, tables.totals, TOTALS).groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch").alias("t"))
    counted = read_or_empty(spark, tables.customers, CUSTOMERS).groupBy(*KEYS).agg(F.sum("customers").alias("customers"))
    rows = latest.join(counted, list(KEYS), "left").select(
        *KEYS, F.coalesce("customers", F.lit(0)).alias("customers"), "t.*").withColumn("total_amount", F.col("amount_sum").cast("double"))
    return rows.select(
        *KEYS, "customers", "transactions", F.try_divide("total_amount", "amounts").alias("avg_amount"), "total_amount",
        F.try_divide("total_amount", "customers").alias("amount_per_customer"),
        F.try_divide("categorised", "customers").alias("transactions_per_customer"))
