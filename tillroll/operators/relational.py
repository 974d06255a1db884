"""Keyed aggregates, joins and set operations on whole tables.

Each function is a thin, named composition of DataFrame operators with the
semantics spelled out (how NULLs group, whether repeats survive), so reports
and jobs can say what they mean.  Where a plain Spark call would do something
different from what the name promises, the difference is handled here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _and(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def project_columns(tx: DataFrame) -> DataFrame:
    """Select, repeat and nest: ``txn_id, merchant_id, outlet`` (a copy of the
    merchant id) and ``profile``, a struct of sex and age band as stored."""
    return tx.select("txn_id", "merchant_id", F.col("merchant_id").alias("outlet"),
                     F.struct("sex", "age_band").alias("profile"))


def conditional_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Rows matching each predicate, all counted in one pass (0 on empty input)."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()])


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "total_amount") -> DataFrame:
    """Sum of ``value`` per key (NULL keys form their own group), as double."""
    return df.groupBy(*keys).agg(F.sum(value).cast("double").alias(name))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per simple or composite key (NULL is a value of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def global_sum(df: DataFrame, value: str, name: str = "total_amount") -> DataFrame:
    """Sum of a whole column as double; NULL when no value is present."""
    return df.agg(F.sum(value).cast("double").alias(name))


def _sorted_multiset(pairs: Column) -> Column:
    """Expand sorted ``(value, n)`` pairs into a list with each value ``n`` times."""
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["value"], p["n"].cast("int"))))


def collect_by_key(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Every value per key as an ascending list (NULLs first), repeats kept.

    Values are first counted per (key, value), so the shuffle and the
    per-key state hold one entry per distinct value rather than one per row;
    the list is expanded back to full length only in the final projection.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("value"), "n"))).alias("_pairs"))
    return pairs.select(key, _sorted_multiset(F.col("_pairs")).alias(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULL equal to NULL.

    Planned as an aggregation on all columns with map-side partial
    aggregation, so even a row repeated millions of times is collapsed inside
    each input task before anything is shuffled.
    """
    return df.distinct()


def inner_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join; one output row per matching pair."""
    return left.join(right, key if isinstance(key, str) else list(key), "inner")


def cogroup(left: DataFrame, right: DataFrame, key: str, value: str,
            names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """For each key on either side, both sides' values as ascending lists
    (NULLs first, repeats kept); a side without the key gives an empty list."""
    a, b = names
    tagged = (left.select(key, F.col(value).alias("value"), F.lit(0).alias("_side"))
              .unionByName(right.select(key, F.col(value).alias("value"), F.lit(1).alias("_side"))))
    counted = tagged.groupBy(key, "_side", "value").agg(F.count(F.lit(1)).alias("n"))
    pair = F.struct("value", "n")
    grouped = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, pair))).alias("_a"),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, pair))).alias("_b"))
    return grouped.select(key, _sorted_multiset(F.col("_a")).alias(a), _sorted_multiset(F.col("_b")).alias(b))


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenation matched by column name, duplicates kept."""
    return left.unionByName(right)


def _narrow(right: DataFrame, left: DataFrame, narrow_by: str | None) -> DataFrame:
    """Rows of ``right`` whose ``narrow_by`` value occurs in ``left``.

    Whole-row comparisons only ever match rows sharing that key, so when the
    left side is the small one this semi-join cuts the large side down before
    the all-column shuffle (the key set is broadcast when it is small enough).
    """
    if narrow_by is None:
        return right
    return right.join(left.select(narrow_by).distinct(), narrow_by, "left_semi")


def intersect_rows(left: DataFrame, right: DataFrame, narrow_by: str | None = None) -> DataFrame:
    """Distinct whole rows present on both sides (NULL equal to NULL)."""
    return left.intersect(_narrow(right, left, narrow_by))


def subtract_rows(left: DataFrame, right: DataFrame, narrow_by: str | None = None) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right``, all columns compared
    null-safely; repeats in ``left`` all stay (unlike ``DataFrame.subtract``,
    which removes them, and ``exceptAll``, which subtracts counts)."""
    r = _narrow(right, left, narrow_by)
    cols = left.columns
    la, ra = left.alias("_l"), r.alias("_r")
    cond = _and([F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols])
    return la.join(ra, cond, "left_anti").select(*[F.col(f"_l.{c}").alias(c) for c in cols])


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` order (NULLs first), which
    makes the cap repeatable; planned as a per-task top-n, not a full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def sample_rows(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a Parquet table kept independently with probability ``fraction``.

    A hash of the seed, the row's file and its place in that file decides, so the
    same seed and files give the same rows however Spark splits the scan.  ``table``
    must be the scan itself; select columns afterwards.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return table.where(F.pmod(place, F.lit(1 << 53)) < int(fraction * (1 << 53)))


def explode_characters(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """One row per Unicode code point of ``column``: ``*keep, pos (1-based), ch``.
    NULL and empty values give no rows."""
    chars = F.regexp_extract_all(F.col(column), F.lit(r"(?s)."), 0)
    return (df.where(F.col(column).isNotNull())
            .select(*keep, F.posexplode(chars).alias("_p", "ch"))
            .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "ch"))


def register_view(df: DataFrame, name: str) -> None:
    """Expose a DataFrame to SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)


# --- Expected results as SQL (DuckDB dialect) for the standard jobs -------------------------------

PROJECT_COLUMNS_SQL = """
SELECT txn_id, merchant_id, merchant_id AS outlet, {'sex': sex, 'age_band': age_band} AS profile
FROM purchases
"""
FILTER_KNOWN_SQL = "SELECT txn_id, sex FROM purchases WHERE sex IS NOT NULL AND sex <> 'null'"
FILTER_CONTAINS_SQL = "SELECT txn_id, customer_district FROM purchases WHERE contains(customer_district, 'CAÑA')"
FILTER_PREFIX_SQL = "SELECT txn_id, merchant_id FROM purchases WHERE starts_with(merchant_id, '1000000')"
FILTER_COMPOUND_SQL = """
SELECT txn_id, amount, sex, income_band, category FROM purchases
WHERE amount BETWEEN 100.00 AND 500.00
  AND (sex = 'F' OR income_band IN ('HIGH', 'VERY HIGH'))
  AND category <> 'SUPERMARKETS'
"""
LIMIT_ROWS_SQL = """
SELECT txn_id, merchant_id, amount, month, loaded_at FROM purchases
ORDER BY txn_id ASC NULLS FIRST, loaded_at ASC NULLS FIRST LIMIT 1000
"""
CONDITIONAL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE sex = 'F') AS female, count(*) FILTER (WHERE sex = 'M') AS male FROM purchases
"""
SUM_BY_KEY_SQL = "SELECT tax_id, CAST(sum(amount) AS DOUBLE) AS total_amount FROM purchases GROUP BY tax_id"
COUNT_BY_KEY_SQL = """
SELECT category, merchant_region, count(*) AS rows FROM purchases GROUP BY category, merchant_region
"""
CUSTOMER_AMOUNTS_SQL = """
SELECT customer_id, amount, count(*) AS rows FROM purchases
WHERE customer_id IS NOT NULL AND customer_id <> 'null' GROUP BY customer_id, amount
"""
GLOBAL_SUM_SQL = "SELECT CAST(sum(amount) AS DOUBLE) AS total_amount FROM purchases"
COLLECT_BY_KEY_SQL = """
SELECT customer_id, list(amount ORDER BY amount ASC NULLS FIRST) AS amounts
FROM purchases WHERE customer_id IS NOT NULL AND customer_id <> 'null' GROUP BY customer_id
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM purchases"
INNER_JOIN_SQL = """
SELECT r.txn_id, p.amount AS amount_loaded, r.amount AS amount_resent
FROM purchase_resend AS r JOIN purchases AS p ON p.txn_id = r.txn_id
"""
COGROUP_SQL = """
WITH ids AS (SELECT txn_id FROM purchases UNION SELECT txn_id FROM purchase_resend)
SELECT ids.txn_id,
  coalesce((SELECT list(amount ORDER BY amount ASC NULLS FIRST) FROM purchases AS p WHERE p.txn_id = ids.txn_id),
           []::DECIMAL(18,2)[]) AS loaded,
  coalesce((SELECT list(amount ORDER BY amount ASC NULLS FIRST) FROM purchase_resend AS r WHERE r.txn_id = ids.txn_id),
           []::DECIMAL(18,2)[]) AS resent
FROM ids
"""
UNION_ALL_SQL = """
SELECT 'loaded' AS source, txn_id, amount, loaded_at FROM purchases
UNION ALL
SELECT 'resent' AS source, txn_id, amount, loaded_at FROM purchase_resend
"""
INTERSECT_ROWS_SQL = """
SELECT txn_id, amount, loaded_at FROM (SELECT * FROM purchase_resend INTERSECT SELECT * FROM purchases) AS t
"""
SUBTRACT_ROWS_SQL = """
SELECT r.txn_id, r.amount, r.loaded_at FROM purchase_resend AS r
WHERE NOT EXISTS (
  SELECT 1 FROM purchases AS p WHERE
    p.txn_id IS NOT DISTINCT FROM r.txn_id AND p.merchant_id IS NOT DISTINCT FROM r.merchant_id
    AND p.tax_id IS NOT DISTINCT FROM r.tax_id AND p.customer_id IS NOT DISTINCT FROM r.customer_id
    AND p.amount IS NOT DISTINCT FROM r.amount AND p.month IS NOT DISTINCT FROM r.month
    AND p.txn_date IS NOT DISTINCT FROM r.txn_date AND p.txn_time IS NOT DISTINCT FROM r.txn_time
    AND p.category IS NOT DISTINCT FROM r.category AND p.merchant_region IS NOT DISTINCT FROM r.merchant_region
    AND p.merchant_district IS NOT DISTINCT FROM r.merchant_district
    AND p.customer_district IS NOT DISTINCT FROM r.customer_district
    AND p.person_type IS NOT DISTINCT FROM r.person_type AND p.sex IS NOT DISTINCT FROM r.sex
    AND p.income_band IS NOT DISTINCT FROM r.income_band AND p.digital_code IS NOT DISTINCT FROM r.digital_code
    AND p.digital_profile IS NOT DISTINCT FROM r.digital_profile AND p.age_band IS NOT DISTINCT FROM r.age_band
    AND p.loaded_at IS NOT DISTINCT FROM r.loaded_at)
"""
SQL_VIEW_SQL = "SELECT DISTINCT merchant_id, category FROM purchases"
