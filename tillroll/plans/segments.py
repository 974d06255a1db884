"""Customer segment reports over typed transaction lines.

Who buys from the merchants: transactions, spend and mean ticket by sex, age
band, income band and digital profile, or by two or three of them at once,
either per month or over the whole month range.  A segment value is missing
only when it was delivered as ``\\N`` (NULL after parsing); an empty field is
a value of its own.

Measures: ``transactions`` counts lines (not customers); ``total_amount`` is
the exact decimal sum as double; ``avg_amount`` is that sum divided by the
number of amounts.  Every segment report is one filter and one grouped
aggregation with map-side partial aggregation, so its shuffle carries one row
per task and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import request as R
from tillroll.functions.metrics import mean_as_double, sum_as_double
from tillroll.functions.predicates import merchant_filter, month_range, present
from tillroll.sources.tsv import GOOD_TSV_LINES_SQL

MEASURES = {
    "count": "transactions",
    "total": "total_amount",
    "average": "avg_amount",
}


def _measure(measure: str):
    if measure == "count":
        return F.count(F.lit(1)).alias("transactions")
    if measure == "total":
        return sum_as_double("amount").alias("total_amount")
    if measure == "average":
        return mean_as_double("amount").alias("avg_amount")
    raise ValueError(f"unknown measure {measure!r}; use one of {sorted(MEASURES)}")


def segment_condition(segments: Sequence[str], merchants: Sequence[str], start: str, end: str,
                      match: str = "exact"):
    """The row filter of a segment report: the merchants, the month range and
    every listed segment present."""
    cond = merchant_filter(merchants, match) & month_range(start, end)
    for s in segments:
        cond = cond & present(s)
    return cond


def segment_report(tx: DataFrame, segments: Sequence[str], measure: str, monthly: bool,
                   merchants: Sequence[str], start: str, end: str, match: str = "exact",
                   sort: bool = False) -> DataFrame:
    """One measure of the merchants' lines in ``start..end`` per segment values.

    ``measure`` is ``count``, ``total`` or ``average``; ``monthly`` adds the
    month as the first key.  Lines with a missing value in any listed segment
    are left out.  ``match`` is ``exact`` or ``substring`` (see
    :func:`tillroll.functions.predicates.merchant_filter`).
    """
    segs = list(segments)
    if not segs or len(set(segs)) != len(segs):
        raise ValueError(f"segments must be a non-empty list without repeats, got {segs}")
    cond = segment_condition(segs, merchants, start, end, match)
    keys = (["month"] if monthly else []) + segs
    out = tx.where(cond).groupBy(*keys).agg(_measure(measure))
    return out.orderBy(*keys) if sort else out


def segment_counts(tx, segments, merchants, start, end, monthly=False, match="exact"):
    """Transactions per segment values (per month when ``monthly``)."""
    return segment_report(tx, segments, "count", monthly, merchants, start, end, match)


def segment_monthly_total(tx, segments, merchants, start, end, match="exact"):
    """Monthly spend per segment values."""
    return segment_report(tx, segments, "total", True, merchants, start, end, match)


def segment_monthly_average(tx, segments, merchants, start, end, match="exact"):
    """Monthly mean amount per segment values."""
    return segment_report(tx, segments, "average", True, merchants, start, end, match)


def segment_period_average(tx, segments, merchants, start, end, match="exact"):
    """Mean amount per segment values over the whole month range."""
    return segment_report(tx, segments, "average", False, merchants, start, end, match)


def segment_period_total(tx, segments, merchants, start, end, match="exact"):
    """Total spend per segment values over the whole month range."""
    return segment_report(tx, segments, "total", False, merchants, start, end, match)


def segment_report_bundle(tx: DataFrame, segments: Sequence[str], merchants: Sequence[str],
                          start: str, end: str, match: str = "exact") -> dict[str, DataFrame]:
    """The period count, monthly total and monthly mean reports from one pass.

    One grouped aggregation per (month, segments) carries line counts, exact
    sums and amount counts; it is small (months x segment values) and is kept
    cached, and the three reports are derived from it, so the lines are read
    and parsed once for all three.  ``base`` is that cached aggregate;
    unpersist it when the reports have been used.
    """
    segs = list(segments)
    cond = segment_condition(segs, merchants, start, end, match)
    monthly = (tx.where(cond).groupBy("month", *segs)
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_sum"),
                    F.count("amount").alias("_amounts"))
               .persist())
    return {
        "base": monthly,
        "counts": monthly.groupBy(*segs).agg(F.sum("_lines").alias("transactions")),
        "monthly_total": monthly.select("month", *segs, F.col("_sum").cast("double").alias("total_amount")),
        "monthly_average": monthly.select(
            "month", *segs, F.try_divide(F.col("_sum").cast("double"), F.col("_amounts")).alias("avg_amount")),
    }


# --- Expected results as SQL (DuckDB dialect) for the standard request --------------------------

_SQL_MEASURES = {
    "count": "count(*) AS transactions",
    "total": "CAST(sum(amount) AS DOUBLE) AS total_amount",
    "average": "CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount",
}


def segment_sql(segments: Sequence[str], measure: str, monthly: bool,
                start: str = R.START, end: str = R.END) -> str:
    keys = ", ".join((["month"] if monthly else []) + list(segments))
    present_sql = " AND ".join(f"{s} IS NOT NULL" for s in segments)
    return GOOD_TSV_LINES_SQL + f"""
SELECT {keys}, {_SQL_MEASURES[measure]}
FROM tsv_good
WHERE merchant_id IN ({R.sql_list(R.MERCHANTS)})
  AND month BETWEEN '{start}' AND '{end}'
  AND {present_sql}
GROUP BY {keys}
ORDER BY {keys}
"""


SEX_COUNTS_SQL = segment_sql(["sex"], "count", False)
AGE_COUNTS_SQL = segment_sql(["age_band"], "count", False)
INCOME_COUNTS_SQL = segment_sql(["income_band"], "count", False)
DIGITAL_COUNTS_SQL = segment_sql(["digital_profile"], "count", False)
SEX_MONTHLY_TOTAL_SQL = segment_sql(["sex"], "total", True)
AGE_MONTHLY_TOTAL_SQL = segment_sql(["age_band"], "total", True)
INCOME_MONTHLY_TOTAL_SQL = segment_sql(["income_band"], "total", True)
DIGITAL_MONTHLY_TOTAL_SQL = segment_sql(["digital_profile"], "total", True)
SEX_MONTHLY_AVERAGE_SQL = segment_sql(["sex"], "average", True)
AGE_MONTHLY_AVERAGE_SQL = segment_sql(["age_band"], "average", True)
INCOME_MONTHLY_AVERAGE_SQL = segment_sql(["income_band"], "average", True)
DIGITAL_MONTHLY_AVERAGE_SQL = segment_sql(["digital_profile"], "average", True)
INCOME_PERIOD_AVERAGE_SQL = segment_sql(["income_band"], "average", False)
DIGITAL_PERIOD_AVERAGE_SQL = segment_sql(["digital_profile"], "average", False)
SEX_PERIOD_TOTAL_SQL = segment_sql(["sex"], "total", False)
AGE_PERIOD_TOTAL_SQL = segment_sql(["age_band"], "total", False)
CROSS2_COUNTS_SQL = segment_sql(["sex", "income_band"], "count", True)
CROSS3_COUNTS_SQL = segment_sql(["sex", "income_band", "age_band"], "count", True)
CROSS2_MONTHLY_TOTAL_SQL = segment_sql(["income_band", "digital_profile"], "total", True)
CROSS3_MONTHLY_TOTAL_SQL = segment_sql(["sex", "income_band", "digital_profile"], "total", True)
CROSS2_MONTHLY_AVERAGE_SQL = segment_sql(["sex", "age_band"], "average", True)
CROSS3_MONTHLY_AVERAGE_SQL = segment_sql(["age_band", "income_band", "digital_profile"], "average", True)

EMPTY_PLACEHOLDER_SQL = GOOD_TSV_LINES_SQL + f""", report AS (
  SELECT income_band, count(*) AS transactions
  FROM tsv_good
  WHERE merchant_id IN ({R.sql_list(R.MERCHANTS)}) AND month BETWEEN '201701' AND '201712'
    AND income_band IS NOT NULL
  GROUP BY income_band
)
SELECT income_band, transactions FROM report
UNION ALL
SELECT 'Empty', CAST(0 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM report)
"""

FILL_MISSING_SEGMENTS_SQL = GOOD_TSV_LINES_SQL + f""", base AS (
  SELECT month, income_band, CAST(sum(amount) AS DOUBLE) AS total_amount
  FROM tsv_good
  WHERE merchant_id IN ({R.sql_list(R.MERCHANTS)}) AND month BETWEEN '{R.START}' AND '{R.END}'
    AND income_band IS NOT NULL
  GROUP BY month, income_band
), expected AS (
  SELECT m.month, d.value AS income_band
  FROM (SELECT DISTINCT month FROM base) AS m
  CROSS JOIN (SELECT DISTINCT value FROM segment_domain WHERE concept = 'income_band') AS d
)
SELECT month, income_band, total_amount FROM base
UNION ALL
SELECT e.month, e.income_band, 0.0 FROM expected AS e
WHERE NOT EXISTS (SELECT 1 FROM base AS b WHERE b.month = e.month AND b.income_band = e.income_band)
"""
