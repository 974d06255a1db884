"""A reproducible shuffle of a table's rows into shards, without sorting by a random key.

Rows get global numbers; a pseudorandom permutation of those numbers gives every
row its place, and the place gives shard and slot.  A reader that knows the row
count and the seed can compute where any row number went.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import free_name, text_of
from tillroll.llm.permutation import permuted
from tillroll.session import checkpoint_root

# Rows are numbered bucket by bucket; the table of bucket sizes has so many rows.
BUCKETS = 4096


def numbered(rows: DataFrame, name: str = "row_number") -> DataFrame:
    """The rows with numbers from 0 on, gapless and the same in every run.

    Numbers follow a hash of the whole row, then its values, so only rows that are
    equal in every column share a task of their own.  ``rows`` should be narrow
    and stored, as it is read twice.
    """
    columns = rows.columns
    bucket, before = free_name(rows, "bucket"), free_name(rows, "before")
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)))
    sizes = dealt.groupBy(bucket).agg(F.count("*").alias("n"))
    # At most BUCKETS rows, so one task and a broadcast are enough.
    starts = sizes.select(bucket, (F.sum("n").over(Window.orderBy(bucket)) - F.col("n")).alias(before))
    order = Window.partitionBy(bucket).orderBy(*columns)
    return (dealt.join(F.broadcast(starts), bucket)
            .select(*columns, (F.col(before) + F.row_number().over(order) - 1).alias(name)))


def place(row_number: Column, rows: Column, shards: int, seed: int) -> tuple[Column, Column]:
    """Shard and slot of a row number among ``rows`` rows; shard sizes differ by one at most."""
    to = permuted(row_number, rows, seed)
    return F.pmod(to, F.lit(shards)).cast("int"), F.floor(to / shards).cast("bigint")


def sharded(documents: DataFrame, shards: int = 24, seed: int = 20) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text.

    The size is the text's UTF-8 bytes plus 8; a missing text counts as empty.
    Repeated rows each get a place of their own.  An empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    text = text_of("text")
    narrow = documents.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                              F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")).checkpoint()
    shard, slot = place(F.col("row_number"), F.lit(narrow.count()).cast("bigint"), shards, seed)
    return numbered(narrow).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.alias("shard"),
                                   slot.alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
