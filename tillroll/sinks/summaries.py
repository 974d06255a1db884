"""Summaries of a growing table, stored so that each of its files is read once.

The store remembers which input files it has summarised.  An update reads the files it
does not know yet, whole, and adds their summaries; readers merge what several files say
about one day.  Load times play no part, so rows count however late they arrive.  If a
file was replaced or removed, the summaries made from its folder in the same update are
dropped and the folder's remaining files are read again.  One writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks import versions

# The input folder of a row, as a number; summaries are kept apart by it.
SOURCE = "source_folder"
FILES = "path string, length bigint, modificationTime timestamp, part string"
SAME_FILE = ["path", "length", "modificationTime"]


def _folder() -> Column:
    return F.hex(F.xxhash64(F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)))


def _changes(spark: SparkSession, table: str, store: str) -> tuple[list[Row], list[str]]:
    """The files to read, and the stored parts that no longer hold."""
    # Without its content column this source only lists files.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table).select(*SAME_FILE, _folder().alias(SOURCE))
    parts = [(p,) for p in versions.folders(spark, store)]
    new, stale = files, []
    if parts:
        read = spark.read.schema(FILES).parquet(f"{store}/files").join(spark.createDataFrame(parts, "part string"), "part")
        gone = read.join(files, SAME_FILE, "left_anti").select("part").distinct().checkpoint()
        new = files.join(read.join(gone, "part", "left_anti"), SAME_FILE, "left_anti")
        stale = [r.part for r in gone.collect()]
    return new.collect(), stale


def update(spark: SparkSession, table: str, schema, store: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Bring the store up to date with the Parquet table at path ``table``.

    ``summarise`` gets the new rows with a further column SOURCE and must keep it as a key
    of its result.  The store changes in one step, after the summaries are written.
    """
    new, stale = _changes(spark, table, store)
    if not new and not stale:
        return
    written: dict[str, str | None] = dict.fromkeys(stale)
    if new:
        version = versions.new_folder(store)
        base = table.rstrip("/").rsplit("/", 1)[0]  # partition folders below it stay columns
        rows = spark.read.schema(schema).option("basePath", base).parquet(*[f.path for f in new])
        summarise(rows.select("*", _folder().alias(SOURCE))).write.partitionBy(SOURCE).parquet(version)
        # A file that changes while it is read keeps its old mark here, so the next update finds it.
        part = lambda folder: f"{version.rsplit('=', 1)[1]}/{folder}"
        files = [(f.path, f.length, f.modificationTime, part(f[SOURCE])) for f in new]
        spark.createDataFrame(files, FILES).coalesce(1).write.mode("append").parquet(f"{store}/files")
        filled = {r[0] for r in summarised(spark, version)}
        written |= {part(f[SOURCE]): f"{version}/{SOURCE}={f[SOURCE]}" if f[SOURCE] in filled else "" for f in new}
    versions.record(spark, store, written)


def summarised(spark: SparkSession, version: str) -> list[Row]:
    """The input folders with any summaries in a version."""
    return spark.read.schema(f"{SOURCE} string").parquet(version).distinct().collect()


def read(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The stored summaries, one or more rows for each key."""
    folders = [f for f in versions.folders(spark, store).values() if f]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
