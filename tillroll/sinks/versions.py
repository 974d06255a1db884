"""Parquet tables whose parts are replaced as a whole, safely.

A write puts new versions of its parts beside the old ones and records them last, in
a single small file.  Readers open the latest recorded version of each part only.  A
write that stops half way is never seen, and a DataFrame opened before a write keeps
reading what it opened.  One writer at a time; superseded versions stay on disk until
an operator clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "part string, folder string, number long"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException as exc:  # nothing recorded yet
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds the current version of each part that has not been dropped."""
    latest = _log(spark, path).groupBy("part").agg(F.max_by("folder", "number").alias("folder"))
    return {r.part: r.folder for r in latest.collect() if r.folder is not None}


def new_folder(path: str) -> str:
    """Where the next write may put its parts."""
    return f"{path}/rows/version={uuid.uuid4().hex}"


def record(spark: SparkSession, path: str, written: dict[str, str | None]) -> None:
    """Make the written folders the current versions of their parts; None drops a part."""
    number = (_log(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    rows = [(part, folder, number) for part, folder in written.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")
