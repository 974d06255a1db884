"""Month arithmetic on ``yyyyMM`` text.

Months are turned into a running month number (``year * 12 + month - 1``) so
shifting by ``n`` months is integer arithmetic that never fails on a bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(month: str | Column) -> Column:
    """Running month number of a ``yyyyMM`` text (NULL if not six digits)."""
    m = _col(month)
    digits = F.when(m.rlike(r"^[0-9]{6}\z"), m)
    return F.substring(digits, 1, 4).cast("int") * 12 + F.substring(digits, 5, 2).cast("int") - 1


def month_of_index(index: Column) -> Column:
    """``yyyyMM`` text of a running month number."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def shift_month(month: str | Column, n: int | Column) -> Column:
    """The month ``n`` months after ``month`` (``n`` may be negative)."""
    step = n if isinstance(n, Column) else F.lit(n)
    return month_of_index(month_index(month) + step)


def window_span(horizon: Column, exact_months: bool = False) -> Column:
    """How many months before the anchor a look-back window starts.

    A horizon of 1 or less starts at the anchor.  A larger horizon ``n`` starts
    ``n`` months before it, so the window holds ``n + 1`` months (3 at
    ``201612`` covers ``201609`` to ``201612``).  With ``exact_months`` the
    window holds exactly ``n`` months.
    """
    back = horizon - 1 if exact_months else horizon
    return F.when(horizon <= 1, F.lit(0)).otherwise(back)


def window_start(anchor: str | Column, horizon: int | Column, exact_months: bool = False) -> Column:
    """First month (``yyyyMM``) of the look-back window ending at ``anchor``."""
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    a = F.lit(anchor) if isinstance(anchor, str) else anchor
    return shift_month(a, -window_span(h, exact_months))
