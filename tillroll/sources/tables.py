"""Parquet tables by name and their registration in the session catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillroll.schema import TRANSACTION_SCHEMA

# Tables whose schema is fixed: read with it, so a month-partitioned layout keeps
# its column types.
KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "purchases": TRANSACTION_SCHEMA,
    "purchase_resend": TRANSACTION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a single file or a folder of files
    (possibly partitioned, for example by ``month=yyyyMM``).  Tables with a
    fixed schema are read with it; others take the schema of their files."""
    schema = KNOWN_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return df if schema is None else df.select(*schema.fieldNames())


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Expose each table to SQL and ``spark.table`` under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:  # a table that was never written reads as empty
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
