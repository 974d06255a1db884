"""Six-measure KPI reports for a business, its sector and its customers.

Each report is ``filter -> group -> six measures -> order by keys`` over the
transaction table in catalog form (see :mod:`tillroll.functions.metrics` for
the measures).  Filters are plain comparisons on stored columns, so month
ranges, merchant lists, categories and regions reach the Parquet scan as
pushed filters.  The exact distinct customer count is planned by Catalyst as a
two-level aggregation keyed by the report keys plus ``customer_id``, so a hot
merchant or month is spread over customers rather than landing in one task.

``known(c)`` below means: not SQL NULL and not the text ``null``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import request as R
from tillroll.functions.metrics import kpi_aggregates, kpi_finish
from tillroll.functions.predicates import known, merchant_filter, month_range, year_range


def kpi_report(tx: DataFrame, keys: Sequence[str], where: Column | None = None,
               sort: bool = False) -> DataFrame:
    """Keys followed by the six KPI measures, one row per key combination.

    Unordered unless ``sort`` is set: a global sort costs a sampling job and a
    range shuffle, which presentation code can apply when it needs it.
    """
    keys = list(keys)
    df = tx if where is None else tx.where(where)
    out = df.groupBy(*keys).agg(*kpi_aggregates()).select(*kpi_finish(keys))
    return out.orderBy(*keys) if sort and keys else out


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def check_segments(tx: DataFrame, segments: Sequence[str]) -> list[str]:
    """Validate a segment list given at call time."""
    segs = list(segments)
    if not segs:
        raise ValueError("at least one segment column is required")
    if len(set(segs)) != len(segs):
        raise ValueError(f"repeated segment column in {segs}")
    unknown = [s for s in segs if s not in tx.columns]
    if unknown:
        raise ValueError(f"unknown segment column(s) {unknown}")
    if "month" in segs:
        raise ValueError("month is always a key; do not list it as a segment")
    return segs


def business_kpis(tx: DataFrame, merchants: Sequence[str], start: str, end: str,
                  segments: Sequence[str], match: str = "exact", sort: bool = False) -> DataFrame:
    """Monthly KPIs of the given merchants by any list of segment columns.

    Rows of the merchants in ``start..end`` with every segment known; one row
    per month and segment combination.
    """
    segs = check_segments(tx, segments)
    where = _all(merchant_filter(merchants, match), month_range(start, end), *[known(s) for s in segs])
    return kpi_report(tx, ["month", *segs], where, sort=sort)


def business_one_segment(tx, merchants, start, end, segment: str, sort: bool = False) -> DataFrame:
    """Monthly KPIs of the given merchants by one customer segment."""
    return business_kpis(tx, merchants, start, end, [segment], sort=sort)


def business_two_segments(tx, merchants, start, end, segments: Sequence[str], sort: bool = False) -> DataFrame:
    """Monthly KPIs of the given merchants by two customer segments."""
    if len(segments) != 2:
        raise ValueError("exactly two segments expected")
    return business_kpis(tx, merchants, start, end, segments, sort=sort)


def business_three_segments(tx, merchants, start, end, segments: Sequence[str], sort: bool = False) -> DataFrame:
    """Monthly KPIs of the given merchants by three customer segments."""
    if len(segments) != 3:
        raise ValueError("exactly three segments expected")
    return business_kpis(tx, merchants, start, end, segments, sort=sort)


def business_hourly(tx: DataFrame, merchants: Sequence[str], year: str | int, sort: bool = False) -> DataFrame:
    """KPIs of the given merchants over one year by hour of day.

    The hour is the first two characters of ``txn_time`` as stored, so a time
    that lost its leading zero (``93015``) reports as hour ``93``, and a NULL
    time is a group of its own.
    """
    df = tx.where(_all(merchant_filter(merchants), year_range(year)))
    return kpi_report(df.withColumn("hour", F.substring("txn_time", 1, 2)), ["hour"], sort=sort)


def category_monthly(tx: DataFrame, category: str, year: str | int, sort: bool = False) -> DataFrame:
    """Monthly KPIs of one merchant category (exact text) for one year."""
    return kpi_report(tx, ["month"], _all(F.col("category") == category, year_range(year)), sort=sort)


def category_by_region(tx: DataFrame, category: str, year: str | int | None = None, sort: bool = False) -> DataFrame:
    """Monthly KPIs of one category by the merchant's region, known customer
    and region only; all months unless a year is given."""
    conds = [F.col("category") == category, known("customer_id"), known("merchant_region")]
    if year is not None:
        conds.append(year_range(year))
    return kpi_report(tx, ["month", "merchant_region"], _all(*conds), sort=sort)


def category_daily(tx: DataFrame, category: str, month: str, sort: bool = False) -> DataFrame:
    """Daily KPIs of one category for one month."""
    return kpi_report(tx, ["txn_date"], _all(F.col("category") == category, F.col("month") == month), sort=sort)


def _region_category(region: str, category: str) -> list[Column]:
    return [F.col("merchant_region") == region, F.col("category") == category, known("customer_id")]


def region_category_monthly(tx: DataFrame, region: str, category: str, year: str | int, sort: bool = False) -> DataFrame:
    """Monthly KPIs of one category within one merchant region, known customers."""
    return kpi_report(tx, ["month"], _all(*_region_category(region, category), year_range(year)), sort=sort)


def region_category_by_district(tx: DataFrame, region: str, category: str, year: str | int, sort: bool = False) -> DataFrame:
    """As :func:`region_category_monthly`, by merchant district; unknown
    districts (NULL, ``null``) stay as groups of their own."""
    return kpi_report(tx, ["month", "merchant_district"],
                      _all(*_region_category(region, category), year_range(year)), sort=sort)


def region_category_daily(tx: DataFrame, region: str, category: str, month: str, sort: bool = False) -> DataFrame:
    """Daily KPIs of one category within one region for one month."""
    return kpi_report(tx, ["txn_date"],
                      _all(*_region_category(region, category), F.col("month") == month), sort=sort)


def customer_origin(tx: DataFrame, merchants: Sequence[str], category: str, year: str | int, sort: bool = False) -> DataFrame:
    """Monthly KPIs of the merchants in one category by the customer's home
    district, known districts only."""
    return kpi_report(tx, ["month", "customer_district"],
                      _all(merchant_filter(merchants), F.col("category") == category,
                           year_range(year), known("customer_district")), sort=sort)


def customer_spend(tx: DataFrame, merchants: Sequence[str], category: str, year: str | int, sort: bool = False) -> DataFrame:
    """As :func:`customer_origin` with unknown districts kept as groups."""
    return kpi_report(tx, ["month", "customer_district"],
                      _all(merchant_filter(merchants), F.col("category") == category, year_range(year)), sort=sort)


def customer_person_type(tx: DataFrame, merchants: Sequence[str], category: str, year: str | int, sort: bool = False) -> DataFrame:
    """Monthly KPIs of the merchants in one category by known person type."""
    return kpi_report(tx, ["month", "person_type"],
                      _all(merchant_filter(merchants), F.col("category") == category,
                           year_range(year), known("person_type")), sort=sort)


def customer_person_type_all(tx: DataFrame, merchants: Sequence[str], year: str | int, sort: bool = False) -> DataFrame:
    """Monthly KPIs of the merchants over all categories by known person type."""
    return kpi_report(tx, ["month", "person_type"],
                      _all(merchant_filter(merchants), year_range(year), known("person_type")), sort=sort)


# --- Expected results as SQL (DuckDB dialect) for the standard request --------------------------

def kpi_sql(keys: Sequence[str], where: str, source: str = "purchases") -> str:
    """Six-measure report in plain SQL, grouped by ``keys``."""
    k = ", ".join(keys)
    return f"""
SELECT {k},
  count(DISTINCT customer_id) AS customers,
  count(*) AS transactions,
  CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_amount,
  CAST(sum(amount) AS DOUBLE) AS total_amount,
  CAST(sum(amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS amount_per_customer,
  count(category) / nullif(count(DISTINCT customer_id), 0) AS transactions_per_customer
FROM {source}
WHERE {where}
GROUP BY {k}
ORDER BY {k}
"""


def _known_sql(c: str) -> str:
    return f"{c} IS NOT NULL AND {c} <> 'null'"


_MERCHANTS_SQL = f"merchant_id IN ({R.sql_list(R.MERCHANTS)})"
_YEAR_SQL = f"month BETWEEN '{R.START}' AND '{R.END}'"
_CATEGORY_SQL = f"category = '{R.CATEGORY}'"
_REGION_SQL = f"merchant_region = '{R.REGION}'"

BUSINESS_ONE_SEGMENT_SQL = kpi_sql(["month", "sex"], f"{_MERCHANTS_SQL} AND {_YEAR_SQL} AND {_known_sql('sex')}")
BUSINESS_TWO_SEGMENTS_SQL = kpi_sql(
    ["month", "sex", "income_band"],
    f"{_MERCHANTS_SQL} AND {_YEAR_SQL} AND {_known_sql('sex')} AND {_known_sql('income_band')}")
BUSINESS_THREE_SEGMENTS_SQL = kpi_sql(
    ["month", "sex", "income_band", "age_band"],
    f"{_MERCHANTS_SQL} AND {_YEAR_SQL} AND {_known_sql('sex')} AND {_known_sql('income_band')}"
    f" AND {_known_sql('age_band')}")
BUSINESS_KPIS_SEGMENTS = ("person_type", "digital_profile", "age_band", "sex")
BUSINESS_KPIS_SQL = kpi_sql(
    ["month", *BUSINESS_KPIS_SEGMENTS],
    f"{_MERCHANTS_SQL} AND {_YEAR_SQL} AND " + " AND ".join(_known_sql(s) for s in BUSINESS_KPIS_SEGMENTS))
BUSINESS_HOURLY_SQL = kpi_sql(
    ["hour"], f"{_MERCHANTS_SQL} AND {_YEAR_SQL}",
    source="(SELECT *, substr(txn_time, 1, 2) AS hour FROM purchases) AS p")
CATEGORY_MONTHLY_SQL = kpi_sql(["month"], f"{_CATEGORY_SQL} AND {_YEAR_SQL}")
CATEGORY_BY_REGION_SQL = kpi_sql(
    ["month", "merchant_region"],
    f"{_CATEGORY_SQL} AND {_known_sql('customer_id')} AND {_known_sql('merchant_region')}")
CATEGORY_DAILY_SQL = kpi_sql(["txn_date"], f"{_CATEGORY_SQL} AND month = '{R.MONTH}'")
REGION_CATEGORY_MONTHLY_SQL = kpi_sql(
    ["month"], f"{_REGION_SQL} AND {_CATEGORY_SQL} AND {_YEAR_SQL} AND {_known_sql('customer_id')}")
REGION_CATEGORY_BY_DISTRICT_SQL = kpi_sql(
    ["month", "merchant_district"],
    f"{_REGION_SQL} AND {_CATEGORY_SQL} AND {_YEAR_SQL} AND {_known_sql('customer_id')}")
REGION_CATEGORY_DAILY_SQL = kpi_sql(
    ["txn_date"], f"{_REGION_SQL} AND {_CATEGORY_SQL} AND month = '{R.MONTH}' AND {_known_sql('customer_id')}")
CUSTOMER_ORIGIN_SQL = kpi_sql(
    ["month", "customer_district"],
    f"{_MERCHANTS_SQL} AND {_CATEGORY_SQL} AND {_YEAR_SQL} AND {_known_sql('customer_district')}")
CUSTOMER_SPEND_SQL = kpi_sql(["month", "customer_district"], f"{_MERCHANTS_SQL} AND {_CATEGORY_SQL} AND {_YEAR_SQL}")
CUSTOMER_PERSON_TYPE_SQL = kpi_sql(
    ["month", "person_type"],
    f"{_MERCHANTS_SQL} AND {_CATEGORY_SQL} AND {_YEAR_SQL} AND {_known_sql('person_type')}")
CUSTOMER_PERSON_TYPE_ALL_SQL = kpi_sql(
    ["month", "person_type"], f"{_MERCHANTS_SQL} AND {_YEAR_SQL} AND {_known_sql('person_type')}")
