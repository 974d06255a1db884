"""Values from a key's earlier rows, also where one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.spread import spread

# A key with more rows than this is handled in parts, one for each value of its first order column.
HOT_ROWS = 1_000_000
# Only the largest keys are told apart, so that their list stays short; any other key has
# at most this fraction of all rows.
HOT_KEYS = 10_000


def earlier_values(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Mapping[str, Column],
                   hot_rows: int = HOT_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """Add for each name the last non-NULL value among the key's earlier rows.

    ``order`` must tell a key's rows apart.  A key's rows are sorted in one task.  Those of
    a very large key are cut by the first order column (a date, say): each part is handled
    on its own, and the last values of all parts, one row each, are passed on to later ones.
    Keys are counted in ``counted`` where that is given: a table that holds at least these
    rows and is faster to read.
    """
    counted = rows if counted is None else counted
    key = F.xxhash64(*keys)  # two keys with one hash are both cut, which changes nothing
    large = counted.groupBy(key.alias("key")).count().where(F.col("count") > hot_rows)
    hot = [r.key for r in large.orderBy(F.desc("count")).limit(HOT_KEYS).collect()]
    named = rows.withColumns({f"_{n}": v for n, v in values.items()})
    part = F.when(key.isin(hot), F.col(order[0])) if hot else F.lit(None)
    named = named.withColumn("_part", part) if hot else named
    cut = [*keys, "_part"] if hot else list(keys)
    named = spread(named, *cut, size=counted.count())
    before = Window.partitionBy(*cut).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = named.withColumns({n: F.last(f"_{n}", ignorenulls=True).over(before) for n in values})
    if hot:
        at = F.struct(*order)
        ends = named.where("_part IS NOT NULL").groupBy(*cut).agg(*[
            F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), at)).alias(f"_{n}") for n in values])
        parts = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        passed = ends.select(*cut, *[F.last(f"_{n}", ignorenulls=True).over(parts).alias(f"_passed_{n}") for n in values])
        found = found.join(passed, cut, "left").withColumns({n: F.coalesce(n, f"_passed_{n}") for n in values})
    return found.select(*rows.columns, *values)
