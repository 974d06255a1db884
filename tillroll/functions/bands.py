"""Visit-frequency bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def visit_band(visits: str | Column) -> Column:
    """Band label of a visit count: 01 = 1, 02 = 2, 03 = 3-5, 04 = 6-10,
    05 = 11-20, 06 = 21 or more."""
    v = F.col(visits) if isinstance(visits, str) else visits
    return (F.when(v <= 1, "01").when(v == 2, "02").when(v <= 5, "03")
            .when(v <= 10, "04").when(v <= 20, "05").otherwise("06"))
