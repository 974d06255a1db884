"""The six KPI measures every business, sector and customer report returns.

``customers``                 distinct customer ids (NULL not counted, exact)
``transactions``              rows
``avg_amount``                total_amount / rows with an amount
``total_amount``              sum of amount, summed as decimal then cast to double
``amount_per_customer``       total_amount / customers
``transactions_per_customer`` rows with a category / customers; this counts
                              categorised rows, so it can be lower than
                              transactions / customers

A ratio is NULL when its divisor is 0 or its numerator is NULL.  Money is
summed exactly as decimal; only the final value becomes a double, so totals do
not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_COLUMNS = (
    "customers", "transactions", "avg_amount", "total_amount",
    "amount_per_customer", "transactions_per_customer",
)


def sum_as_double(c: str = "amount") -> Column:
    """Exact decimal sum, returned as double (NULL when no value is present)."""
    return F.sum(c).cast("double")


def mean_as_double(c: str = "amount") -> Column:
    """Exact decimal sum divided by the count of present values, as double."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def kpi_aggregates(customer: str = "customer_id", amount: str = "amount",
                   category: str = "category") -> list[Column]:
    """Aggregate expressions feeding :func:`kpi_finish` (one grouped pass)."""
    return [
        F.count_distinct(customer).alias("customers"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum(amount).cast("double").alias("total_amount"),
        F.count(amount).alias("_amounts"),
        F.count(category).alias("_categorised"),
    ]


def kpi_finish(keys: list[str]) -> list[Column]:
    """Projection turning :func:`kpi_aggregates` output into the six measures."""
    return [F.col(k) for k in keys] + [
        F.col("customers"),
        F.col("transactions"),
        F.try_divide(F.col("total_amount"), F.col("_amounts")).alias("avg_amount"),
        F.col("total_amount"),
        F.try_divide(F.col("total_amount"), F.col("customers")).alias("amount_per_customer"),
        F.try_divide(F.col("_categorised"), F.col("customers")).alias("transactions_per_customer"),
    ]
