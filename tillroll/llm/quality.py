"""Rules that tell prose from junk, with thresholds that follow the corpus.

Every language and source has its own idea of normal.  Mergeable quantile
sketches of each measure give the usual range per language and source; a document
far outside it is rejected, as is one that is too short or mostly repeats itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import WORD_GAP, free_name, let, small, text_of, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Groups with fewer documents use the thresholds of their whole language, and
# small languages those of the corpus.
MIN_GROUP = 100


@dataclass(frozen=True)
class Measure:
    """A measure and how far outside the middle half of a group it may lie:
    ``reach`` times the width of that half, which counts as ``least`` at least."""

    name: str
    least: float
    reach: float = 3.0
    both_sides: bool = False


MEASURES = (
    Measure("symbols_per_word", 0.05),
    Measure("repeated_lines", 0.15),
    Measure("word_length", 0.7, both_sides=True),
)


def repeated_words(w: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more,
    the first such run included.

    Runs are told apart by a 64-bit hash; sorting brings equal ones together, so
    the time hardly grows faster than the text.
    """
    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(let(placed, covered))

    def covered(runs: Column) -> Column:
        at = lambda i: F.get(runs, i)["h"]
        twice = F.filter(runs, lambda r, i: r["h"].eqNullSafe(at(i + 1)) | r["h"].eqNullSafe(at(i - 1)))
        places = F.sort_array(F.transform(twice, lambda r: r["i"].cast("bigint")))
        start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).cast("bigint").alias("last"))
        return F.aggregate(places, start, lambda s, p: F.struct(
            (s["n"] + F.least(F.lit(3).cast("bigint"), p - s["last"])).alias("n"), p.alias("last")), lambda s: s["n"])

    runs = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                       lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) < 4, F.lit(0).cast("bigint")).otherwise(let(runs, count))


def measured(documents: DataFrame, text_column: str = "text", repeats: bool = True) -> tuple[DataFrame, str]:
    """The documents with a struct column of measures, and that column's name."""
    name = free_name(documents, "measures")
    text = text_of(text_column)
    lines = let(F.split(text, "\n"), lambda a: F.filter(a, lambda x: x.rlike("[^ \t-\r]")))

    def measures(w: Column) -> Column:
        n, chars = F.size(w).cast("bigint"), F.length(F.array_join(w, "")).cast("bigint")
        symbols = (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]", ""))).cast("bigint")
        return F.struct(n.alias("n_words"), chars.alias("word_chars"), symbols.alias("n_symbols"),
                        *([repeated_words(w).alias("n_repeat_words")] if repeats else []))

    counted = documents.withColumn(name, F.struct(let(words(text), measures).alias("w"), let(lines, lambda a: F.struct(
        F.size(a).cast("bigint").alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).cast("bigint").alias("n_dup_lines"))).alias("l")))
    w, l = F.col(name)["w"], F.col(name)["l"]
    n = w["n_words"]
    return counted.withColumn(name, F.struct(
        n.alias("n_words"), w["word_chars"].alias("word_chars"), w["n_symbols"].alias("n_symbols"), l["n_dup_lines"].alias("n_dup_lines"),
        *([w["n_repeat_words"].alias("n_repeat_words")] if repeats else []),
        F.try_divide(w["n_symbols"], n).alias("symbols_per_word"), F.try_divide(w["word_chars"], n).alias("word_length"),
        F.try_divide(l["n_dup_lines"], l["n_lines"]).alias("repeated_lines"))), name


def thresholds(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
               source_column: str = "source") -> DataFrame:
    """``(lang, source, limits)`` for every pair that occurs: the lowest and highest
    usual value of each measure, from sketches of all documents with a word."""
    found, m = measured(documents.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"),
                                         F.col(source_column).alias("source")), repeats=False)
    sketches = [F.kll_sketch_agg_double(F.col(m)[x.name]).alias(x.name) for x in MEASURES]
    rows = F.count(F.when(F.col(m)["n_words"] > 0, 1)).alias("n")
    by_pair = found.groupBy("lang", "source").agg(rows, *sketches).checkpoint()

    def merged(keys: list[str]) -> DataFrame:
        parts = [F.kll_merge_agg_double(x.name).alias(f"{x.name}_{len(keys)}") for x in MEASURES]
        return by_pair.where("n > 0").groupBy(*keys).agg(F.sum("n").alias(f"n_{len(keys)}"), *parts)

    languages = merged(["lang"]).withColumnRenamed("lang", "of_lang")
    corpus = merged([])
    all_levels = (by_pair.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")), "left").join(F.broadcast(corpus), how="left"))

    def limits(x: Measure) -> Column:
        sketch = (F.when(F.col("n") >= MIN_GROUP, F.col(x.name)).when(F.col("n_1") >= MIN_GROUP, F.col(f"{x.name}_1"))
                  .otherwise(F.col(f"{x.name}_0")))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        width = F.greatest(at(0.75) - at(0.25), F.lit(x.least)) * x.reach
        low = at(0.25) - width if x.both_sides else F.lit(None).cast("double")
        return F.struct(low.alias("low"), (at(0.75) + width).alias("high")).alias(x.name)

    return all_levels.select("lang", "source", F.when(F.col("n_0") > 0, F.struct(*[limits(x) for x in MEASURES])).alias("limits"))


def judged(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
           source_column: str = "source") -> tuple[DataFrame, str]:
    """The documents with a struct column that holds their measures, ``base_failed``
    (too few words, or too many of them repeated) and ``kept``; and its name.

    A missing text counts as empty and fails.  Missing languages and sources are
    groups of their own.
    """
    limits = small(thresholds(documents, text_column, lang_column, source_column).checkpoint()).select(
        F.struct("lang", "source", "limits").alias("group"))
    found, m = measured(documents, text_column)
    group = free_name(found, "group")
    limits = limits.withColumnRenamed("group", group)
    found = found.join(limits, F.col(lang_column).eqNullSafe(F.col(group)["lang"])
                       & F.col(source_column).eqNullSafe(F.col(group)["source"]), "left")
    value = F.col(m)
    failed = (value["n_words"] < MIN_WORDS) | (100 * value["n_repeat_words"] > MAX_REPEAT_PERCENT * value["n_words"])
    usual = F.lit(True)
    for x in MEASURES:
        limit = F.col(group)["limits"][x.name]
        usual &= F.coalesce(value[x.name] <= limit["high"], F.lit(True))
        if x.both_sides:
            usual &= F.coalesce(value[x.name] >= limit["low"], F.lit(True))
    return found.withColumn(m, F.struct(value.alias("measures"), failed.alias("base_failed"),
                                        (~failed & usual).alias("kept"))).drop(group), m


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    found, verdict = judged(documents)
    return found.where(F.col(verdict)["kept"]).drop(verdict)


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document."""
    found, verdict = judged(documents.select("doc_id", "text", "lang", "source"))
    m = F.col(verdict)["measures"]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *[m[n].alias(n) for n in names], F.col(verdict)["base_failed"].alias("base_failed"),
                        F.col(verdict)["kept"].alias("kept"))
