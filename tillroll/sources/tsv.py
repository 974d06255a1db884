"""Raw tab-separated transaction lines -> typed rows, with bad lines set aside.

A delivered line is *good* when, after removing one trailing carriage return,
it splits on tabs into at least 58 fields, field 12 (the amount) is plain
decimal text with at most two decimals and field 25 (the month) is six digits.
Fields are zero-based and taken as they are; ``\\N`` means missing and becomes
NULL, while an empty field stays the empty string.  Every other line is *bad*
and keeps its line id and the first reason it failed.

Parsing is a single projection of built-in expressions, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillroll.schema import AMOUNT_TYPE, TSV_MIN_FIELDS, TSV_MISSING, TSV_POSITIONS

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
MONTH_PATTERN = r"^[0-9]{6}\z"

AMOUNT_POS = TSV_POSITIONS["amount"]
MONTH_POS = TSV_POSITIONS["month"]


def split_fields(line: str | Column = "line") -> Column:
    """The tab-separated fields of a line, one trailing carriage return removed,
    trailing empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    without_cr = F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    return F.split(without_cr, "\t", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a zero-based position as stored (NULL past the end)."""
    return F.get(fields, position)


def field_value(fields: Column, position: int) -> Column:
    """Field at a position with ``\\N`` read as NULL."""
    return F.nullif(field(fields, position), F.lit(TSV_MISSING))


def parse_amount(text: Column) -> Column:
    """Decimal(18,2) of amount text that matches the amount pattern, else NULL."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def bad_line_reason(fields: Column, line: Column) -> Column:
    """Why a line is not good, or NULL for a good line."""
    amount_text = field(fields, AMOUNT_POS)
    return (
        F.when(line.isNull(), F.lit("no_line"))
        .when(F.size(fields) < TSV_MIN_FIELDS, F.lit("short_line"))
        .when(~amount_text.rlike(AMOUNT_PATTERN), F.lit("bad_amount"))
        .when(amount_text.try_cast(AMOUNT_TYPE).isNull(), F.lit("amount_out_of_range"))
        .when(~field(fields, MONTH_POS).rlike(MONTH_PATTERN), F.lit("bad_month"))
    )


def classify_lines(lines: DataFrame, positions: Mapping[str, int] | None = None,
                   keep: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Every line with ``reason`` (NULL when good) and the typed fields.

    ``positions`` maps output column names to zero-based field positions
    (default: the standard transaction fields).  ``amount`` is typed as
    decimal(18,2); every other field is a string with ``\\N`` as NULL.

    The line is split once, inside a one-row generator: filters on the fields
    cannot be pushed below a generator's output, so Catalyst does not inline
    the split into every predicate that reads a field.
    """
    positions = dict(TSV_POSITIONS if positions is None else positions)
    split = lines.select(
        *keep,
        F.inline(F.array(F.struct(F.col(line_col).alias("_line"),
                                  split_fields(line_col).alias("_fields")))))
    fields = F.col("_fields")
    typed = []
    for name, pos in positions.items():
        if name == "amount":
            typed.append(parse_amount(field(fields, pos)).alias(name))
        else:
            typed.append(field_value(fields, pos).alias(name))
    return split.select(*keep, "_line", bad_line_reason(fields, F.col("_line")).alias("reason"), *typed)


def delivered_name() -> Column:
    """The plain name of the file a row was read from (Spark reports it URL-encoded,
    but for plus signs)."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")


def delivered_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The lines of all text files in a folder as ``line_id, file_name, line``.

    Takes ``spark.read`` or ``spark.readStream``.  Only a line feed ends a line.  Lines
    of text files have no id of their own, so ``line_id`` is NULL.  Large files are
    read by several tasks.
    """
    text = reader.format("text").option("lineSep", "\n").load(folder)
    return text.select(F.lit(None).cast("long").alias("line_id"), delivered_name(),
                       F.col("value").alias("line"))


@dataclass(frozen=True)
class TsvScan:
    """Result of :func:`scan_tsv`: the typed good rows and the bad lines."""

    good: DataFrame
    bad: DataFrame


def scan_tsv(lines: DataFrame, positions: Mapping[str, int] | None = None,
             keep: Sequence[str] = ("line_id",), line_col: str = "line") -> TsvScan:
    """Parse raw lines by field position into an explicit schema.

    ``good`` has the ``keep`` columns followed by one column per position.
    ``bad`` has the ``keep`` columns, ``reason`` and the raw ``line``.
    Repeated lines are separate rows.  Both are lazy views of one parse.
    """
    classified = classify_lines(lines, positions, keep, line_col)
    names = list(TSV_POSITIONS if positions is None else positions)
    good = classified.where(F.col("reason").isNull()).select(*keep, *names)
    bad = (classified.where(F.col("reason").isNotNull())
           .select(*keep, "reason", F.col("_line").alias("line")))
    return TsvScan(good=good, bad=bad)


# Expected results as SQL (DuckDB dialect): the good lines of ``purchase_tsv`` as typed
# columns, as a WITH-clause prefix for queries over ``tsv_good``.
GOOD_TSV_LINES_SQL = r"""
WITH tsv_split AS (
  SELECT line_id, file_name, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM purchase_tsv
), tsv_good AS (
  SELECT line_id, file_name, f,
    nullif(f[7], '\N') AS merchant_id,
    CAST(f[13] AS DECIMAL(18,2)) AS amount,
    nullif(f[15], '\N') AS customer_id,
    nullif(f[18], '\N') AS tax_id,
    f[26] AS month,
    nullif(f[44], '\N') AS sex,
    nullif(f[47], '\N') AS income_band,
    nullif(f[48], '\N') AS digital_code,
    nullif(f[49], '\N') AS digital_profile,
    nullif(f[58], '\N') AS age_band
  FROM tsv_split
  WHERE len(f) >= 58
    AND regexp_full_match(f[13], '-?[0-9]+(\.[0-9]{1,2})?')
    AND regexp_full_match(f[26], '[0-9]{6}')
)
"""

SCAN_TSV_SQL = GOOD_TSV_LINES_SQL + """
SELECT line_id, merchant_id, amount, customer_id, tax_id, month, sex, income_band,
       digital_code, digital_profile, age_band
FROM tsv_good
"""
