"""A year's KPI reports of selected merchants, delivered in reading order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.metrics import KPI_COLUMNS
from tillroll.plans import kpi

PACK_SCHEMA = ("position long, key_1 string, key_2 string, customers long, transactions long, avg_amount double, total_amount double, "
               "amount_per_customer double, transactions_per_customer double, report string")


def write_report_pack(tx: DataFrame, merchants: Sequence[str], category: str, year: str | int, path: str) -> None:
    """Write the hourly, customer-district and person-type reports under ``path``, one
    folder each, sorted by their keys with missing ones first.

    Rows are numbered in one task a report; a report has a row for each hour, or for
    each month and district or person type, however large the transaction table is.
    """
    reports = {"hour": kpi.business_hourly(tx, merchants, year),
               "district": kpi.customer_spend(tx, merchants, category, year),
               "person_type": kpi.customer_person_type_all(tx, merchants, year)}
    for name, report in reports.items():
        keys = [c for c in report.columns if c not in KPI_COLUMNS]
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        position = F.row_number().over(Window.orderBy(*keys)).cast("long").alias("position")
        (report.select(position, F.col(keys[0]).alias("key_1"), second.alias("key_2"), *KPI_COLUMNS)
         .sortWithinPartitions("position").write.parquet(f"{path}/report={name}"))


def read_report_pack(spark: SparkSession, path: str) -> DataFrame:
    """All reports of a pack in one table."""
    return spark.read.schema(PACK_SCHEMA).parquet(path).select("report", "position", "key_1", "key_2", *KPI_COLUMNS)


def _ranked_sql(name: str, keys: Sequence[str], report: str) -> str:
    second = keys[1] if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
    order = ", ".join(f"{k} NULLS FIRST" for k in keys)
    return (f"SELECT '{name}' AS report, row_number() OVER (ORDER BY {order}) AS position, {keys[0]} AS key_1, {second} AS key_2,\n"
            f"  {', '.join(KPI_COLUMNS)} FROM ({report})")


SORTED_REPORT_PACK_SQL = "\nUNION ALL\n".join([
    _ranked_sql("hour", ["hour"], kpi.BUSINESS_HOURLY_SQL),
    _ranked_sql("district", ["month", "customer_district"], kpi.CUSTOMER_SPEND_SQL),
    _ranked_sql("person_type", ["month", "person_type"], kpi.CUSTOMER_PERSON_TYPE_ALL_SQL)])
