"""Keyed upsert of a re-delivery into a bucketed transaction table.

The table is stored as Parquet in buckets, by a hash of the key.  A merge reads only the
buckets that the updates touch, decides one winning row per key, writes new versions
of those buckets beside the old ones and switches to them last
(:mod:`tillroll.sinks.versions`).  A merge that stops before the switch leaves the
table as it was; repeating it is safe.

Winner per key: the update when its order value is not earlier than the latest one
the table holds for the key (ties go to the update); otherwise the table's row.
Repeated rows with one key collapse to one.  Running the same merge twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.spread import spread
from tillroll.sinks import versions

BUCKET = "_bucket"
# Rows a bucket should hold, and the parts it is dealt out in, each to one task.
BUCKET_ROWS = 10_000_000
PART, PARTS = "_part", 32


def bucket_of(key: str | list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*_names(key)), F.lit(buckets)).cast("int")


def _names(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _store(rows: DataFrame, path: str, key: str | list[str], order_by: str, buckets: int, size: int,
           also: dict[str, str] | None = None) -> None:
    """Write the greatest row of each key by ``(order_by, _pri)`` as new versions of the
    buckets, several tasks a bucket, and switch to them and to the parts in ``also``.

    ``rows`` carry ``_pri``; there are about ``size`` of them.  They are shuffled once: rows
    of a key lie in one part of one bucket, where the winner is found and written.
    """
    spark = rows.sparkSession
    folder = versions.new_folder(path)
    cols = [c for c in rows.columns if c != "_pri"]
    parts = rows.withColumns({BUCKET: bucket_of(key, buckets), PART: F.pmod(F.hash(*_names(key)), F.lit(PARTS))})
    best = spread(parts, BUCKET, PART, size=size).groupBy(BUCKET, PART, *_names(key)).agg(
        F.max_by(F.struct(*cols), F.struct(F.col(order_by), F.col("_pri"))).alias("_row"))
    best.select("_row.*", BUCKET).write.partitionBy(BUCKET).parquet(folder)
    written = spark.read.schema(f"{BUCKET} int").parquet(folder).distinct().collect()
    versions.record(spark, path, {**(also or {}), **{str(b): f"{folder}/{BUCKET}={b}" for [b] in written}})


def create_table(df: DataFrame, path: str, key: str | list[str], order_by: str, buckets: int | None = None,
                 source: str = "loaded") -> None:
    """Write ``df`` as a new keyed table with a ``source`` column, keeping the latest
    row of each key.  The number of buckets follows the number of rows unless given,
    and stays with the table."""
    size = df.count()
    buckets = buckets or 1 + size // BUCKET_ROWS
    rows = df.withColumn("source", F.lit(source))
    empty = versions.new_folder(path)
    rows.limit(0).write.parquet(empty)
    _store(rows.withColumn("_pri", F.lit(0)), path, key, order_by, buckets, size, {f"schema/{buckets}": empty})


def _layout(spark: SparkSession, path: str) -> tuple[int, str, dict[int, str]]:
    """Number of buckets, the empty folder with the schema, and each bucket's folder."""
    parts = versions.folders(spark, path)
    [(name, empty)] = [(p, f) for p, f in parts.items() if p.startswith("schema/")]
    return int(name.split("/")[1]), empty, {int(p): f for p, f in parts.items() if p != name}


def _open(spark: SparkSession, empty: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(spark.read.parquet(empty).schema).parquet(empty, *folders)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as its last finished merge left it."""
    _, empty, folders = _layout(spark, path)
    return _open(spark, empty, list(folders.values()))


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: str | list[str], order_by: str,
           source: str = "resent") -> None:
    """Merge ``updates`` into the table at ``path`` by ``key``.

    The rows of the touched buckets and the updates are shuffled once, together.
    """
    buckets, empty, folders = _layout(spark, path)
    updates = updates.withColumn("source", F.lit(source))
    touched = {r.bucket: r["count"] for r in updates.groupBy(bucket_of(key, buckets).alias("bucket")).count().collect()}
    if not touched:
        return
    current = _open(spark, empty, [folders[b] for b in touched if b in folders])
    rows = current.withColumn("_pri", F.lit(0)).unionByName(updates.select(*current.columns, F.lit(1).alias("_pri")))
    _store(rows, path, key, order_by, buckets, current.count() + sum(touched.values()))


RESEND_UPSERT_SQL = """
WITH cur AS (
  SELECT txn_id, arg_max(amount, loaded_at) AS amount, max(loaded_at) AS loaded_at
  FROM purchases GROUP BY txn_id
)
SELECT coalesce(r.txn_id, c.txn_id) AS txn_id,
  CASE WHEN r.txn_id IS NOT NULL AND (c.txn_id IS NULL OR r.loaded_at >= c.loaded_at) THEN r.amount ELSE c.amount END AS amount,
  CASE WHEN r.txn_id IS NOT NULL AND (c.txn_id IS NULL OR r.loaded_at >= c.loaded_at) THEN r.loaded_at ELSE c.loaded_at END AS loaded_at,
  CASE WHEN r.txn_id IS NOT NULL AND (c.txn_id IS NULL OR r.loaded_at >= c.loaded_at) THEN 'resent' ELSE 'loaded' END AS source
FROM cur AS c FULL OUTER JOIN purchase_resend AS r ON r.txn_id = c.txn_id
"""
