"""Refunds traced to their purchases while both arrive as a stream, in any order.

Every micro-batch adds its rows to a table.  Then the refunds of all customers and
merchants the batch touched are matched again, by the same rules as in the batch report:
a purchase that arrives months late can still be the one a known refund takes back.  The
latest match of a refund is valid.  Each batch writes folders of its own and reads only
those of earlier batches, so one that is repeated after a failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.predicates import known
from tillroll.operators.spread import lookup
from tillroll.plans.journeys import REFUND_DAYS, refund_matches
from tillroll.sources.tables import read_or_empty

ROWS = "txn_id bigint, merchant_id string, customer_id string, amount decimal(18,2), txn_date date, txn_time string"
MATCHES = "refund_id bigint, merchant_id string, refunded_amount decimal(18,2), purchase_id bigint, days_between int"


@dataclass(frozen=True)
class RefundTables:
    rows: str
    matches: str

    @classmethod
    def under(cls, root: str) -> "RefundTables":
        return cls(f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/matches")


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _write(frame: DataFrame, table: str, batch_id: int) -> str:
    """Write a batch's part, in place of what an earlier attempt at it left."""
    folder = f"{table}/batch={batch_id}"
    frame.write.mode("overwrite").parquet(folder)
    return folder


def _pair() -> Column:
    """Merchant and customer in short; pairs with the same hash are still matched apart."""
    return F.xxhash64("merchant_id", "customer_id")


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(_pair().alias("pair")).distinct()


def _rows_of(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of these merchants' customers, and perhaps of a few more."""
    return rows.where(known("customer_id")).withColumn("pair", _pair()).join(lookup(pairs), "pair", "left_semi").drop("pair")


@contextmanager
def _kept(rows: DataFrame) -> Iterator[DataFrame]:
    """The same rows, computed once and held on the executors' disks while in use."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def apply_batch(batch: DataFrame, batch_id: int, tables: RefundTables, days: int = REFUND_DAYS) -> None:
    """Add one micro-batch of transactions and match the refunds it may change."""
    spark = batch.sparkSession
    folder = _write(batch.select(*_names(ROWS)), tables.rows, batch_id)
    new = spark.read.schema(ROWS).parquet(folder)
    first, last = new.agg(F.min("txn_date"), F.max("txn_date")).first()
    if first is None:
        return
    # A new row can change refunds from its own date on; these need the purchases before them.
    # The dates reach the scan.
    near = spark.read.schema(f"{ROWS}, batch bigint").parquet(tables.rows).where(
        (F.col("batch") <= batch_id) & F.col("txn_date").between(F.date_sub(F.lit(first), days), F.date_add(F.lit(last), days)))
    near = near.where((F.col("txn_date") >= F.lit(first)) | (F.col("amount") > 0))
    # Only customers with a refund at the merchant count, and they are few: the rows of all
    # others are read, but never shuffled.  What is found is used many times, so it is kept:
    # the stored rows are read once for the refunds and once for the rows to match.
    unnamed = new.where((F.col("amount") < 0) & ~F.coalesce(known("customer_id"), F.lit(False)))
    with (_kept(_pairs(near.where((F.col("amount") < 0) & known("customer_id")))) as refunded,
          _kept(_pairs(_rows_of(new, refunded))) as pairs,
          _kept(_rows_of(near, pairs).drop("batch").unionByName(unnamed)) as touched):
        _write(refund_matches(touched, days), tables.matches, batch_id)


def start(transactions: DataFrame, tables: RefundTables, checkpoint: str, days: int = REFUND_DAYS) -> StreamingQuery:
    """Match what has arrived in a streaming DataFrame of transactions, then stop; the next
    start goes on from ``checkpoint``."""
    return (transactions.writeStream.foreachBatch(lambda rows, number: apply_batch(rows, number, tables, days))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def matches(spark: SparkSession, tables: RefundTables) -> DataFrame:
    """Every refund so far with its purchase, if any."""
    written = read_or_empty(spark, tables.matches, f"{MATCHES}, batch bigint")
    fields = _names(MATCHES)[1:]
    latest = written.groupBy("refund_id").agg(F.max_by(F.struct(*fields), "batch").alias("m"))
    return latest.select("refund_id", *[F.col(f"m.{c}") for c in fields])
