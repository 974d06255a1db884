"""How often customers come back: look-back windows and visit-frequency
histograms.

A look-back window ends at an anchor month.  A horizon of 1 or less covers
only the anchor; a larger horizon ``n`` starts ``n`` months before the anchor
(3 at ``201612`` covers ``201609`` to ``201612``); ``exact_months=True`` makes
the window exactly ``n`` months long instead.

Visits are counted per tax id, merchant, customer **and month** (one visit in
each of three months is three one-time visitors); ``per_month=False`` counts
over the whole window instead.  A count falls in a band: 01 = 1, 02 = 2,
03 = 3-5, 04 = 6-10, 05 = 11-20, 06 = 21 or more.

Plan: because monthly counts do not depend on the horizon, the lines are
aggregated once (one shuffle keyed by tax id, merchant, customer and month),
reduced to a tiny (month, band) table, and only that table is fanned out to
horizons and anchors.  Nothing is scanned once per horizon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import request as R
from tillroll.functions.bands import visit_band
from tillroll.functions.months import shift_month, window_span, window_start
from tillroll.functions.predicates import merchant_filter
from tillroll.sources.tsv import GOOD_TSV_LINES_SQL

VISIT_KEYS = ("tax_id", "merchant_id", "customer_id")


def _windows(anchor: str, horizons: Sequence[int], exact_months: bool) -> Column:
    return F.array(*[
        F.struct(F.lit(int(h)).alias("horizon"),
                 window_start(anchor, int(h), exact_months).alias("window_start"))
        for h in horizons])


def _check_horizons(horizons: Sequence[int]) -> list[int]:
    hs = [int(h) for h in horizons]
    if not hs or len(set(hs)) != len(hs):
        raise ValueError(f"horizons must be a non-empty list without repeats, got {horizons}")
    return hs


def lookback_windows(tx: DataFrame, anchor: str, horizons: Sequence[int],
                     exact_months: bool = False) -> DataFrame:
    """One row per line and horizon whose window holds the line's month:
    ``line_id, horizon, window_start, month``."""
    hs = _check_horizons(horizons)
    earliest = F.least(*[window_start(anchor, h, exact_months) for h in hs]) if len(hs) > 1 \
        else window_start(anchor, hs[0], exact_months)
    in_any = (F.col("month") >= earliest) & (F.col("month") <= F.lit(anchor))
    return (tx.where(in_any)
            .select("line_id", "month", F.explode(_windows(anchor, hs, exact_months)).alias("w"))
            .where(F.col("month") >= F.col("w.window_start"))
            .select("line_id", "w.horizon", "w.window_start", "month"))


def monthly_visits(tx: DataFrame) -> DataFrame:
    """Lines per tax id, merchant, customer and month (NULL ids are values)."""
    return tx.groupBy(*VISIT_KEYS, "month").agg(F.count(F.lit(1)).alias("visits"))


def _histogram(tagged: DataFrame, keys: Sequence[str], weight: str | None) -> DataFrame:
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    return tagged.groupBy(*keys, "band").agg(measure.cast("long").alias("groups"))


def visit_frequency(tx: DataFrame, merchants: Sequence[str], anchor: str, horizons: Sequence[int],
                    match: str = "exact", exact_months: bool = False,
                    per_month: bool = True) -> DataFrame:
    """Visit-frequency histogram per horizon: ``horizon, band, label, groups``
    with one row per non-empty band, ``label`` like ``3M-02``."""
    hs = _check_horizons(horizons)
    windows = _windows(anchor, hs, exact_months)
    earliest = F.least(*[window_start(anchor, h, exact_months) for h in hs]) if len(hs) > 1 \
        else window_start(anchor, hs[0], exact_months)
    base = tx.where(merchant_filter(merchants, match)
                    & (F.col("month") >= earliest) & (F.col("month") <= F.lit(anchor)))
    if per_month:
        per_band = (monthly_visits(base).groupBy("month", visit_band("visits").alias("band"))
                    .agg(F.count(F.lit(1)).alias("n")))
        tagged = (per_band.select("month", "band", "n", F.explode(windows).alias("w"))
                  .where(F.col("month") >= F.col("w.window_start"))
                  .select(F.col("w.horizon").alias("horizon"), "band", "n"))
        hist = _histogram(tagged, ["horizon"], "n")
    else:
        # monthly counts first, so only one row per customer-month is fanned out to horizons
        tagged = (monthly_visits(base).select(*VISIT_KEYS, "month", "visits", F.explode(windows).alias("w"))
                  .where(F.col("month") >= F.col("w.window_start"))
                  .groupBy(F.col("w.horizon").alias("horizon"), *VISIT_KEYS)
                  .agg(F.sum("visits").alias("visits"))
                  .select("horizon", visit_band("visits").alias("band")))
        hist = _histogram(tagged, ["horizon"], None)
    return (hist.select("horizon", "band",
                        F.concat(F.col("horizon").cast("string"), F.lit("M-"), F.col("band")).alias("label"),
                        "groups"))


def visit_frequency_by_merchant(tx: DataFrame, anchor: str, horizons: Sequence[int],
                                exact_months: bool = False) -> DataFrame:
    """Visit-frequency histogram of every merchant at one anchor:
    ``merchant_id, horizon, band, groups`` (one row per non-empty band).

    The lines are aggregated once per (tax id, merchant, customer, month),
    reduced to a (merchant, month, band) table and only that table is fanned
    out to the horizons.
    """
    hs = _check_horizons(horizons)
    windows = _windows(anchor, hs, exact_months)
    earliest = F.least(*[window_start(anchor, h, exact_months) for h in hs]) if len(hs) > 1 \
        else window_start(anchor, hs[0], exact_months)
    base = tx.where((F.col("month") >= earliest) & (F.col("month") <= F.lit(anchor)))
    per_band = (monthly_visits(base).groupBy("merchant_id", "month", visit_band("visits").alias("band"))
                .agg(F.count(F.lit(1)).alias("n")))
    tagged = (per_band.select("merchant_id", "month", "band", "n", F.explode(windows).alias("w"))
              .where(F.col("month") >= F.col("w.window_start"))
              .select("merchant_id", F.col("w.horizon").alias("horizon"), "band", "n"))
    return tagged.groupBy("merchant_id", "horizon", "band").agg(F.sum("n").cast("long").alias("groups"))


def visit_frequency_all_anchors(tx: DataFrame, horizons: Sequence[int],
                                exact_months: bool = False) -> DataFrame:
    """Visit-frequency histogram for every month of the data as anchor, all
    merchants: ``anchor, horizon, band, groups``.

    A month ``m`` lies in the window of anchor ``a`` exactly when ``a`` is ``m``
    or one of the next ``span(h)`` months, so each (month, band) count is
    copied forward to those candidate anchors.  A candidate is a real anchor
    (a month of the data) exactly when some month reaches it with offset 0,
    which a window over the small result checks - no range join, no cross
    join and no second pass over the lines.
    """
    hs = _check_horizons(horizons)
    per_band = (monthly_visits(tx).groupBy("month", visit_band("visits").alias("band"))
                .agg(F.count(F.lit(1)).alias("n")))
    spans = F.array(*[F.struct(F.lit(h).alias("horizon"),
                               window_span(F.lit(h), exact_months).alias("span")) for h in hs])
    fanned = (per_band.select("month", "band", "n", F.explode(spans).alias("h"))
              .select("month", "band", "n", F.col("h.horizon").alias("horizon"),
                      F.explode(F.sequence(F.lit(0), F.col("h.span"))).alias("k"))
              .withColumn("anchor", F.when(F.col("k") == 0, F.col("month"))
                          .otherwise(shift_month("month", F.col("k")))))
    hist = fanned.groupBy("anchor", "horizon", "band").agg(
        F.sum("n").cast("long").alias("groups"), F.max(F.col("k") == 0).alias("_self"))
    is_data_month = F.max("_self").over(Window.partitionBy("anchor"))
    return (hist.withColumn("_anchor_is_month", is_data_month).where("_anchor_is_month")
            .select("anchor", "horizon", "band", "groups"))


# --- Expected results as SQL (DuckDB dialect) for the standard request --------------------------

_BAND_SQL = ("CASE WHEN visits = 1 THEN '01' WHEN visits = 2 THEN '02' WHEN visits <= 5 THEN '03' "
             "WHEN visits <= 10 THEN '04' WHEN visits <= 20 THEN '05' ELSE '06' END")


def _window_start_sql(anchor: str, horizon: str) -> str:
    return (f"CASE WHEN {horizon} <= 1 THEN {anchor} "
            f"ELSE strftime(strptime({anchor}, '%Y%m') - to_months({horizon}), '%Y%m') END")


_HORIZON_VALUES = ", ".join(f"({h})" for h in R.HORIZONS)

LOOKBACK_WINDOWS_SQL = GOOD_TSV_LINES_SQL + f""", h AS (
  SELECT horizon, {_window_start_sql(f"'{R.ANCHOR}'", 'horizon')} AS window_start
  FROM (VALUES {_HORIZON_VALUES}) AS t(horizon)
)
SELECT line_id, horizon, window_start, month
FROM tsv_good JOIN h ON month BETWEEN h.window_start AND '{R.ANCHOR}'
"""

VISIT_FREQUENCY_SQL = GOOD_TSV_LINES_SQL + f""", h AS (
  SELECT horizon, {_window_start_sql(f"'{R.ANCHOR}'", 'horizon')} AS window_start
  FROM (VALUES {_HORIZON_VALUES}) AS t(horizon)
), visits AS (
  SELECT h.horizon, tax_id, merchant_id, customer_id, month, count(*) AS visits
  FROM tsv_good JOIN h ON month BETWEEN h.window_start AND '{R.ANCHOR}'
  WHERE merchant_id IN ({R.sql_list(R.MERCHANTS)})
  GROUP BY h.horizon, tax_id, merchant_id, customer_id, month
)
SELECT horizon, {_BAND_SQL} AS band, horizon || 'M-' || {_BAND_SQL} AS label, count(*) AS groups
FROM visits GROUP BY ALL ORDER BY horizon, band
"""

VISIT_FREQUENCY_BY_MERCHANT_SQL = GOOD_TSV_LINES_SQL + f""", h AS (
  SELECT horizon, {_window_start_sql(f"'{R.ANCHOR}'", 'horizon')} AS window_start
  FROM (VALUES {_HORIZON_VALUES}) AS t(horizon)
), visits AS (
  SELECT h.horizon, tax_id, merchant_id, customer_id, month, count(*) AS visits
  FROM tsv_good JOIN h ON month BETWEEN h.window_start AND '{R.ANCHOR}'
  GROUP BY h.horizon, tax_id, merchant_id, customer_id, month
)
SELECT merchant_id, horizon, {_BAND_SQL} AS band, count(*) AS groups
FROM visits GROUP BY ALL
"""

VISIT_FREQUENCY_ALL_ANCHORS_SQL = GOOD_TSV_LINES_SQL + f""", w AS (
  SELECT anchor, horizon, {_window_start_sql('anchor', 'horizon')} AS window_start
  FROM (SELECT DISTINCT month AS anchor FROM tsv_good) AS a
  CROSS JOIN (VALUES {", ".join(f"({h})" for h in R.ALL_ANCHOR_HORIZONS)}) AS t(horizon)
), visits AS (
  SELECT tax_id, merchant_id, customer_id, month, count(*) AS visits
  FROM tsv_good GROUP BY tax_id, merchant_id, customer_id, month
)
SELECT w.anchor, w.horizon, {_BAND_SQL} AS band, count(*) AS groups
FROM visits JOIN w ON visits.month BETWEEN w.window_start AND w.anchor
GROUP BY ALL ORDER BY 1, 2, 3
"""
