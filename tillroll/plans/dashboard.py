"""Precomputed six-measure KPIs for every merchant, month and segment
combination, as a merchant portal would serve them.

All 2^k combinations of the segment columns (from merchant-month totals up to
all segments at once) come out of one aggregation.  Only the transactions are
shuffled, once, by merchant and month; everything after that happens where they are.

Plan, and why the distinct count stays cheap:

1. Transactions are pre-aggregated to one row per merchant, month, customer
   and segment values.
2. A window over (merchant, month, customer) counts how many segment
   combinations each customer shows in that merchant-month.
3. A customer with a single combination lands in exactly one group of every
   grouping set, so it is counted by a plain sum.  All such customers of a
   merchant, month and combination are summed to one row.  Only customers
   with several combinations keep rows of their own, for the exact distinct count.

The result is exact; the copies for all segment combinations are made of these sums and
the few customers with several combinations, not of the transactions or all customers,
and they are summed in the task that makes them.

A segment that is part of a combination must be known (not NULL, not the text
``null``) for the row to count in that combination, exactly as in the
business reports; segments outside the combination are not filtered.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import known
from tillroll.operators.spread import spread
from tillroll.schema import SEGMENTS

# A row has up to 16 copies in its task's memory.
TASK_ROWS = 50_000
SUMS = ("_rows", "_amount", "_amounts", "_categorised")


def segment_kpi_dashboard(tx: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """``merchant_id, month, <segments>, segment_set`` and the six measures.

    ``segment_set`` names the segments the row is grouped by, comma-separated
    in the given order (empty for the merchant-month total); segments outside
    the set are NULL in that row.
    """
    segs = list(segments)
    if len(set(segs)) != len(segs):
        raise ValueError(f"repeated segment in {segs}")
    base = ["merchant_id", "month"]
    rows = spread(tx.select(*base, *segs, "customer_id", "amount", "category"), *base, task_rows=TASK_ROWS)
    pre = rows.groupBy(*base, *segs, "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("amount").alias("_amount"),
        F.count("amount").alias("_amounts"),
        F.count("category").alias("_categorised"))
    combos = F.count(F.lit(1)).over(Window.partitionBy(*base, "customer_id"))
    pre = pre.withColumn("_combos", combos)
    single = F.when((F.col("_combos") == 1) & F.col("customer_id").isNotNull(), 1).otherwise(0)
    multi = F.when(F.col("_combos") > 1, F.col("customer_id"))
    sums = pre.groupBy(*base, *segs, multi.alias("_multi")).agg(
        F.sum(single).alias("_single"), *[F.sum(c).alias(c) for c in SUMS])
    # A copy of each sum for every set whose segments are all known; the others are NULL.
    sets = [c for r in range(len(segs) + 1) for c in combinations(segs, r)]
    copies = F.array(*[F.when(reduce(and_, [known(s) for s in c], F.lit(True)), F.struct(
        F.lit(",".join(c)).alias("segment_set"), *[F.when(F.lit(s in c), F.col(s)).alias(s) for s in segs])) for c in sets])
    copied = sums.select(*base, "_multi", "_single", *SUMS, F.explode(F.array_compact(copies)).alias("_set"))
    agg = copied.select(*base, "_set.*", "_multi", "_single", *SUMS).groupBy(*base, "segment_set", *segs).agg(
        (F.sum("_single") + F.count_distinct("_multi")).alias("customers"),
        F.sum("_rows").alias("transactions"),
        F.sum("_amount").cast("double").alias("total_amount"),
        F.sum("_amounts").alias("_amounts"),
        F.sum("_categorised").alias("_categorised"))
    return agg.select(
        *base, *segs, "segment_set",
        "customers", "transactions",
        F.try_divide(F.col("total_amount"), F.col("_amounts")).alias("avg_amount"),
        "total_amount",
        F.try_divide(F.col("total_amount"), F.col("customers")).alias("amount_per_customer"),
        F.try_divide(F.col("_categorised"), F.col("customers")).alias("transactions_per_customer"))
