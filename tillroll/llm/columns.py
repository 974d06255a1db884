"""Small column expressions the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_GAP = r"[ \t-\r]+"

# A table of at most this many short rows may be sent to every executor.
BROADCAST_ROWS = 50_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(column: str | Column) -> Column:
    """The text, a missing one as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The text's words in order; none for an empty text."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def running_totals(values: Column, block: int = 256) -> Column:
    """Inclusive running sums of an array of longs.

    Works in blocks, so that the time grows little faster than the array.
    """
    zero = F.lit(0).cast("bigint")
    none = F.array().cast("array<bigint>")

    def sums(array: Column) -> Column:
        return F.aggregate(array, none, lambda done, v: F.concat(
            done, F.array(F.coalesce(F.get(done, F.size(done) - 1), zero) + v)))

    def joined(parts: Column) -> Column:
        ends = sums(F.transform(parts, lambda p: F.get(p, F.size(p) - 1)))
        return let(ends, lambda total: F.flatten(F.transform(parts, lambda p, i: F.transform(
            p, lambda v: v + F.coalesce(F.get(total, i - 1), zero)))))

    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int"))
    parts = F.transform(starts, lambda b: sums(F.slice(values, b * block + 1, F.lit(block))))
    return F.when(F.size(values) == 0, none).otherwise(let(parts, joined))


def free_name(frame: DataFrame, wish: str) -> str:
    """A column name that the frame does not use yet (names differ by more than case)."""
    used = {c.lower() for c in frame.columns}
    while wish.lower() in used:
        wish += "_"
    return wish


def small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table, marked for broadcasting if it has at most ``rows`` rows.

    Counts them, so pass a table that is stored or cheap to compute.  A larger
    one is returned as it is and joined through a shuffle.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
