"""Load raw tab-separated deliveries into a typed table partitioned by month.

The lines are parsed and written in a single pass, into a folder of their own for
every attempt, partitioned by ``status`` and ``month``: good lines typed, bad lines
as they came with the reason they failed.  When the write has succeeded, a
``committed`` table records which attempt holds each file.  Readers take a file's
rows from its latest recorded attempt only.  Loading a file again therefore replaces
all its rows, wherever they were, and an attempt that stopped is never seen.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import TYPED_TSV_SCHEMA
from tillroll.sources.tables import read_or_empty
from tillroll.sources.tsv import MONTH_PATTERN, classify_lines, delivered_lines

TYPED_TABLE_SCHEMA = T.StructType(TYPED_TSV_SCHEMA.fields + [T.StructField("file_name", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()), T.StructField("file_name", T.StringType()),
])
STORED_SCHEMA = T.StructType(
    [f for f in TYPED_TABLE_SCHEMA.fields if f.name != "month"]
    + [T.StructField(c, T.StringType()) for c in ("reason", "line", "attempt", "status", "month")])
COMMITTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("load_id", T.StringType()),
    T.StructField("attempt", T.StringType()), T.StructField("committed_at", T.TimestampType())])


@dataclass(frozen=True)
class LoadTables:
    """Where a load writes: the parsed lines and the record of finished files."""

    lines: str
    committed: str

    @classmethod
    def under(cls, root: str) -> "LoadTables":
        root = root.rstrip("/")
        return cls(f"{root}/lines", f"{root}/committed")


def load_folder(spark: SparkSession, folder: str, tables: LoadTables, load_id: str | None = None) -> None:
    """Load all text files in ``folder`` as :func:`load_lines` does; a file that is
    delivered again empty loses its rows."""
    lines = delivered_lines(spark.read, folder)
    names = [(unquote(file.rsplit("/", 1)[-1]),) for file in lines.inputFiles()]
    load_lines(lines, tables, load_id, spark.createDataFrame(names, "file_name string"))


def load_lines(lines: DataFrame, tables: LoadTables, load_id: str | None = None, files: DataFrame | None = None) -> None:
    """Load delivered lines (``line_id, file_name, line``) into ``tables``.

    Every file given replaces what was loaded under its name before.  To resume a
    load that stopped, repeat it with its ``load_id``: files finished under that id
    are skipped.  ``files`` names the delivered files where that is known without
    reading the lines.
    """
    spark = lines.sparkSession
    attempt = uuid.uuid4().hex
    files = lines if files is None else files
    if load_id is not None:
        done = read_or_empty(spark, tables.committed, COMMITTED_SCHEMA).where(F.col("load_id") == load_id)
        lines, files = (rows.join(done.select("file_name").distinct(), "file_name", "left_anti") for rows in (lines, files))
    classified = classify_lines(lines, keep=("line_id", "file_name"))
    typed_cols = [f.name for f in TYPED_TSV_SCHEMA.fields if f.name not in ("line_id", "month")]
    good = F.col("reason").isNull()
    out = classified.select(
        "line_id",
        *[F.when(good, F.col(c)).alias(c) for c in typed_cols],
        "file_name",
        "reason",
        F.when(~good, F.col("_line")).alias("line"),
        F.lit(attempt).alias("attempt"),
        F.when(good, F.lit("good")).otherwise(F.lit("bad")).alias("status"),
        # a bad line's month field can be any text; only a six-digit month names a folder
        F.when(F.col("month").rlike(MONTH_PATTERN), F.col("month")).alias("month"),
    )
    # A month is written by as many tasks as its size needs.
    (out.hint("rebalance", "status", "month").write.mode("append").partitionBy("attempt", "status", "month").parquet(tables.lines))
    finished = files.select("file_name").distinct()
    (finished.select("file_name", F.lit(load_id).alias("load_id"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(tables.committed))


def _current(spark: SparkSession, tables: LoadTables, status: str) -> DataFrame:
    """Rows of each file's latest recorded attempt."""
    latest = (read_or_empty(spark, tables.committed, COMMITTED_SCHEMA)
              .groupBy("file_name").agg(F.max_by("attempt", "committed_at").alias("attempt")))
    stored = read_or_empty(spark, tables.lines, STORED_SCHEMA).where(F.col("status") == status)
    return stored.join(latest, ["file_name", "attempt"], "left_semi")


def typed_table(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """The good lines of all loaded files, typed; month filters prune folders."""
    return _current(spark, tables, "good").select(*TYPED_TABLE_SCHEMA.fieldNames())


def quarantine_table(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """The bad lines of all loaded files with the reason they failed."""
    return _current(spark, tables, "bad").select(*QUARANTINE_SCHEMA.fieldNames())


def file_report(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """Per delivered file: good and bad lines and the sum of good amounts,
    computed from what the tables hold."""
    good = typed_table(spark, tables).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("good_lines"), F.sum("amount").cast("double").alias("total_amount"))
    bad = quarantine_table(spark, tables).groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_lines"))
    joined = good.join(bad, "file_name", "full_outer")
    return joined.select(
        "file_name",
        F.coalesce("good_lines", F.lit(0)).alias("good_lines"),
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
        "total_amount")
