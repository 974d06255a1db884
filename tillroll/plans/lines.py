"""Line-level derived measures over raw delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tsv import GOOD_TSV_LINES_SQL, parse_amount


def derived_columns(good: DataFrame) -> DataFrame:
    """Add gross, mid and next-installment columns to good lines.

    Expects ``line_id``, ``amount`` (decimal), ``fee`` (raw text of the fee
    field) and ``installments`` (raw text).  The fee is a decimal only when it
    is plain decimal text like the amount, else NULL; ``gross = amount + fee``
    stays decimal; ``mid`` is half of it as double; ``installments_next`` is the
    installment count plus one when that field is all digits.  NULL in, NULL out.
    """
    fee = parse_amount(F.col("fee"))
    inst = F.col("installments")
    gross = F.col("amount") + fee
    return good.select(
        "line_id", "amount", fee.alias("fee"), gross.alias("gross"),
        (gross.cast("double") / 2).alias("mid"),
        F.when(inst.rlike(r"^[0-9]+\z"), F.try_add(inst.try_cast("bigint"), F.lit(1))).alias("installments_next"),
    )


DERIVED_COLUMNS_SQL = GOOD_TSV_LINES_SQL + r"""
SELECT line_id, amount, fee, amount + fee AS gross, CAST(amount + fee AS DOUBLE) / 2 AS mid,
  CASE WHEN regexp_full_match(f[11], '[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) + 1 END AS installments_next
FROM (
  SELECT *, CASE WHEN regexp_full_match(f[14], '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(f[14] AS DECIMAL(18,2)) END AS fee
  FROM tsv_good
) AS t
"""
