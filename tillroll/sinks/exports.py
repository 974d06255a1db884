"""Report exports written by the executors (nothing is collected)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import TSV_MISSING


def json_text(df: DataFrame) -> Column:
    """Each row as one compact JSON object, keys in column order, NULL fields kept."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row as text files under ``path`` (replacing it)."""
    df.select(json_text(df).alias("value")).write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON lines back, with an explicit schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def tsv_text(columns: Sequence[str], missing: str = TSV_MISSING) -> Column:
    """Columns joined by tabs, SQL NULL written as ``missing``; no quoting.

    Decimals keep their scale (``12.50``, ``-3.00``).  NULL is replaced before
    joining because ``concat_ws`` would silently skip it.
    """
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit(missing)) for c in columns])


def write_tsv_text(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write the columns as tab-separated text lines under ``path`` (replacing it)."""
    df.select(tsv_text(columns).alias("value")).write.mode("overwrite").text(path)
