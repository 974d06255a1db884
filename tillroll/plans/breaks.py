"""Days on which a merchant's daily transactions moved to a lastingly other level."""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 28
PENALTY = 5.0
# Merchants handled together; a task needs memory for some numbers per day for each.
MERCHANTS = 256


def best_breaks(series: np.ndarray, least_days: int = LEAST_DAYS, penalty: float = PENALTY) -> list[list[int]]:
    """The first days of all segments but the first, for each row of ``series``.

    The chosen breaks have the lowest cost of all sets of breaks: squared distance from
    each segment's mean, plus ``penalty * ln(days) * variance`` for every break.  Of equal
    costs fewer breaks win, then earlier ones.  Solved from the last day backwards: the best
    cost from a day on is the cheapest next segment plus the best cost from its end on.
    """
    count, days = series.shape
    total = np.concatenate([np.zeros((count, 1)), np.cumsum(series, 1)], 1)
    squares = np.concatenate([np.zeros((count, 1)), np.cumsum(series * series, 1)], 1)
    variance = squares[:, -1] / days - (total[:, -1] / days) ** 2
    price = penalty * np.log(days) * variance
    equal = 1e-9 * (1 + squares[:, -1:])
    cost = np.full((count, days + 1), np.inf)  # from each day to the end; the end itself is free
    cost[:, days] = 0
    breaks, following = np.zeros((count, days + 1), "i4"), np.full((count, days + 1), days, "i4")
    added = np.repeat(price[:, None], days + 1, 1)
    added[:, days] = 0
    rows = np.arange(count)
    for start in range(days - least_days, -1, -1):
        ends = np.arange(start + least_days, days + 1)
        spread = squares[:, ends] - squares[:, [start]] - (total[:, ends] - total[:, [start]]) ** 2 / (ends - start)
        whole = spread + added[:, ends] + cost[:, ends]
        lowest = whole.min(1, keepdims=True)
        fewest = np.where(whole <= lowest + equal, breaks[:, ends] + (ends < days), days)
        chosen = fewest.argmin(1)
        cost[:, start], breaks[:, start], following[:, start] = whole[rows, chosen], fewest[rows, chosen], ends[chosen]
    found: list[list[int]] = []
    for row in following:
        at, own = int(row[0]), []
        while at < days:
            own.append(at)
            at = int(row[at])
        found.append(own)
    return found


def _breaks(least_days: int, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, MERCHANTS):
                merchants = batch.slice(start, MERCHANTS).to_pylist()
                first, days = merchants[0]["first"], merchants[0]["days"]
                series = np.zeros((len(merchants), days))
                for row, m in zip(series, merchants):
                    row[[s["day"] for s in m["sales"]]] = [s["n"] for s in m["sales"]]
                rows = []
                for row, m, cuts in zip(series, merchants, best_breaks(series, least_days, penalty)):
                    means = [float(row[a:b].mean()) for a, b in zip([0, *cuts], [*cuts, days])]
                    rows += [(m["merchant_id"], first + datetime.timedelta(c), x, y) for c, x, y in zip(cuts, means, means[1:])]
                columns = list(zip(*rows)) or [(), (), (), ()]
                kinds = (pa.string(), pa.date32(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["merchant_id", "break_date", "mean_before", "mean_after"])

    return run


def merchant_sales_breaks(tx: DataFrame, least_days: int = LEAST_DAYS, penalty: float = PENALTY) -> DataFrame:
    """One row per merchant and lasting change, with the mean daily transactions of the
    segments before and after it.  Days run from the table's first to its last; a merchant's
    days without sales count as 0.

    Spark counts the transactions of each merchant and day; Python sees one short series
    per merchant, however many transactions there are.
    """
    daily = tx.select("txn_id", "merchant_id", "txn_date").distinct().groupBy("merchant_id", "txn_date").agg(F.count("*").alias("n"))
    span = tx.agg(F.min("txn_date").alias("first"), (F.datediff(F.max("txn_date"), F.min("txn_date")) + 1).alias("days"))
    series = daily.crossJoin(F.broadcast(span)).groupBy("merchant_id", "first", "days").agg(  # one row of dates
        F.collect_list(F.struct(F.datediff("txn_date", "first").alias("day"), "n")).alias("sales"))
    return series.mapInArrow(_breaks(least_days, penalty), "merchant_id string, break_date date, mean_before double, mean_after double")
