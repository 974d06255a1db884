"""Row filters: missing values, merchant lists and month ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import CATALOG_MISSING


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known(c: str | Column, marker: str | None = CATALOG_MISSING) -> Column:
    """True when the value is present: not SQL NULL and not exactly ``marker``.

    The catalog table spells a missing value either as NULL or as the text
    ``null``; other spellings (``NULL``, the empty string) are real values.
    """
    col = _col(c)
    cond = col.isNotNull()
    if marker is not None:
        cond = cond & (col != F.lit(marker))
    return cond


def present(c: str | Column) -> Column:
    """True when the value is not SQL NULL (raw lines turn ``\\N`` into NULL)."""
    return _col(c).isNotNull()


def merchant_filter(merchants: Sequence[str], match: str = "exact",
                    column: str = "merchant_id") -> Column:
    """Keep the listed merchants.

    ``match="exact"`` is an IN list (pushed to the Parquet scan).
    ``match="substring"`` keeps a row when its merchant id occurs inside at
    least one requested id, the loose matching line-based merchant lists use
    (asking for ``101`` also keeps ``10`` and an empty id).
    An empty list keeps nothing.
    """
    col = F.col(column)
    if not merchants:
        return F.lit(False)
    if match == "exact":
        return col.isin(list(merchants))
    if match == "substring":
        requested = F.array(*[F.lit(m) for m in merchants])
        return F.exists(requested, lambda m: F.contains(m, col))
    raise ValueError(f"unknown merchant match {match!r}; use 'exact' or 'substring'")


def month_range(start: str, end: str, column: str = "month") -> Column:
    """``start <= month <= end`` compared as ``yyyyMM`` text (pushed to the scan)."""
    return F.col(column).between(F.lit(start), F.lit(end))


def year_range(year: str | int, column: str = "month") -> Column:
    """All months of one year, written as a text range so the scan can prune it."""
    y = str(year)
    return month_range(f"{y}01", f"{y}12", column)
