"""Mixing sources to target weights by drawing fixed-length blocks of words.

Each source's documents form one long run of words, cut into blocks.  The mix is a
row of slots.  Every source owns as many slots as its target needs; its draws go
through a pseudorandom permutation of its blocks, again and again until its slots
are full, and a second permutation deals the slots of all output shards to the
draws.  The sources' counts in a shard are thus those of a random draw without
replacement: multinomial, given that every source meets its target in total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import free_name, let, small, text_of, words
from tillroll.llm.permutation import permuted
from tillroll.session import checkpoint_root

BLOCK_WORDS = 64
MAX_REPEATS = 3
BUCKETS = 1024
SHARDS = 24
# Slots of a shard that one task writes when documents stay whole.
FILE_SLOTS = 16_384


def targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, size)``.

    Sources in code-point order, a missing one last, weigh 1, 2, 3, 1, 2, 3, ...
    and share the total of all sizes by weight.  No target exceeds MAX_REPEATS
    times its source; what is above goes to the others by weight.  One row per
    source, so one task orders them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", (F.pmod(rank - 1, F.lit(3)) + 1).cast("double").alias("weight"))
    cap = (F.col("source_size") * MAX_REPEATS).cast("double")
    s = s.withColumn("cap", cap)
    # The sources that fill up first, relative to their weight, stand first.  With the
    # first k of them full, the rest share what is left; the right k gives the highest share.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    s = s.withColumn("share", left / weights)
    return s.select("source", "source_size",
                    F.least("cap", F.max("share").over(everything) * F.col("weight")).alias("target"))


def _drawn(documents: DataFrame, seed: int, numbered: bool = False, whole: bool = False) -> tuple[DataFrame, str]:
    """The documents with a struct column ``m``: ``source_size``, ``target``, and
    ``parts``, the document's share of each block as ``(from, to, draws)`` in words.

    If ``numbered``, a part also has ``at``, its place in the block, and ``first``, the
    number of the block's first draw among the ``all_slots`` draws of all sources; each
    further draw of the block comes ``blocks`` later.  If ``whole``, a document belongs to
    the block where it starts, with all its words."""
    names = [free_name(documents, n) for n in ("bucket", "before", "offset", "plan", "m")]
    bucket, before, offset, plan, m = names
    # Text takes no part in the order of a source's words, so equal sizes and ids may swap.
    dealt = documents.withColumn(bucket, F.pmod(F.xxhash64("doc_id", "size"), F.lit(BUCKETS)).cast("int"))
    sums = dealt.groupBy("source", bucket).agg(F.sum("size").alias("size")).checkpoint()
    earlier = Window.partitionBy("source").orderBy(bucket)
    starts = sums.select(F.struct("source", F.col(bucket).alias("bucket"),
                                  (F.sum("size").over(earlier) - F.col("size")).alias("words")).alias(offset))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS).cast("bigint")
    slots = F.coalesce(F.round(F.try_divide("target", F.col("source_size")) * blocks), F.lit(0)).cast("bigint")
    plans = targets(sums).withColumn("blocks", blocks).withColumn("slots", slots)
    if numbered:
        others = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        plans = plans.withColumn("earlier_slots", F.coalesce(F.sum("slots").over(others), F.lit(0))).withColumn(
            "all_slots", F.sum("slots").over(Window.partitionBy()))
    plans = plans.select(F.struct(*plans.columns).alias(plan))
    group = Window.partitionBy("source", bucket).orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn(before, F.sum("size").over(group) - F.col("size"))
    placed = placed.join(small(starts), F.col("source").eqNullSafe(F.col(offset)["source"]) & (F.col(bucket) == F.col(offset)["bucket"]))
    placed = placed.join(small(plans), F.col("source").eqNullSafe(F.col(plan)["source"]))
    start, p = F.col(offset)["words"] + F.col(before), F.col(plan)
    end = start + F.col("size")

    def part(block: Column) -> Column:
        first = F.greatest(block * BLOCK_WORDS, start)

        def fields(turn: Column) -> Column:
            chosen = turn < F.pmod(p["slots"], p["blocks"])
            numbers = [(first - block * BLOCK_WORDS).alias("at"), (p["earlier_slots"] + turn).alias("first")] if numbered else []
            last = end if whole else F.least((block + 1) * BLOCK_WORDS, end)
            return F.struct((first - start).alias("from"), (last - start).alias("to"),
                            (F.floor(p["slots"] / p["blocks"]) + chosen.cast("int")).cast("int").alias("draws"), *numbers)

        return let(permuted(block, p["blocks"], F.xxhash64(F.lit(seed), p["source"])), fields)

    own = F.floor(start / BLOCK_WORDS)
    touched = F.array(own) if whole else F.sequence(own, F.floor((end - 1) / BLOCK_WORDS))
    parts = F.when(F.col("size") > 0, F.transform(touched, part))
    kept = ["source_size", "target", *["blocks", "all_slots"] * numbered]
    return placed.withColumn(m, F.struct(*[p[c].alias(c) for c in kept], parts.alias("parts"))).drop(
        bucket, before, offset, plan), m


def mix_report(documents: DataFrame, seed: int = 10) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    A document without words has size 0 and is never taken.  No word is taken
    more than MAX_REPEATS times.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select("doc_id", "source", F.size(words(text_of("text"))).cast("bigint").alias("size")).checkpoint()
    drawn, m = _drawn(sizes, seed)
    taken = F.aggregate(F.col(m)["parts"], F.lit(0).cast("bigint"), lambda n, p: n + (p["to"] - p["from"]) * p["draws"])
    return drawn.select("doc_id", "size", F.col(m)["source_size"].alias("source_size"), F.col(m)["target"].alias("target"),
                        F.coalesce(taken, F.lit(0)).cast("bigint").alias("taken"))


def mixed(documents: DataFrame, seed: int = 10, shards: int = SHARDS, whole: bool = False) -> DataFrame:
    """The mix itself, with the columns of ``documents``: one partition for every
    output shard, in the order of its slots.

    A slot holds one drawn block, as one row for each document with words in it.  So
    a document may come in parts, more than once, or not at all.  A document that
    lies in one block keeps its text as it is.

    If ``whole``, no document is cut: a block stands for the documents that start in it.
    Sources then meet their targets up to the chance which of their documents are drawn.
    A shard is split into runs of FILE_SLOTS slots, so that the number of tasks follows
    the size of the mix.
    """
    checkpoint_root(documents.sparkSession)
    own, shard, slot, at = (free_name(documents, n) for n in ("own", "shard", "slot", "at"))
    rest = [c for c in documents.columns if c.lower() != "text"]
    rows = documents.select(F.struct(*rest).alias(own), "text", "doc_id", "source",
                            F.size(words(text_of("text"))).cast("bigint").alias("size"))
    drawn, m = _drawn(rows, seed, numbered=True, whole=whole)
    units = F.regexp_extract_all("text", F.lit(r"[ \t-\r]*[^ \t-\r]+"), 0)

    def cut(u: Column, p: Column) -> Column:
        return F.when((p["from"] == 0) & (p["to"] == F.size(u)), F.col("text")).otherwise(F.regexp_replace(
            F.array_join(F.slice(u, (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")), ""), r"^[ \t-\r]+", ""))

    def draws(p: Column, text: Column) -> Column:
        return F.transform(F.array_repeat(F.lit(0), p["draws"]), lambda _, i: F.struct(
            permuted(p["first"] + i * F.col(m)["blocks"], F.col(m)["all_slots"], seed).alias("place"), p["at"].alias("at"), text.alias("text")))

    taken = F.filter(F.col(m)["parts"], lambda p: p["draws"] > 0)
    if whole:
        pieces = F.flatten(F.transform(taken, lambda p: draws(p, F.col("text"))))
    else:
        pieces = let(units, lambda u: F.flatten(F.transform(taken, lambda p: let(cut(u, p), lambda text: draws(p, text)))))
    dealt = drawn.select(own, F.explode(pieces).alias("piece")).select(
        *[F.col("piece.text").alias(c) if c.lower() == "text" else F.col(own)[c].alias(c) for c in documents.columns],
        F.pmod("piece.place", F.lit(shards)).cast("int").alias(shard), F.floor(F.col("piece.place") / shards).alias(slot),
        F.col("piece.at").alias(at))
    if whole:
        return dealt.repartition(shard, F.floor(F.col(slot) / FILE_SLOTS)).sortWithinPartitions(shard, slot, at).drop(shard, slot, at)
    return dealt.repartitionById(shards, shard).sortWithinPartitions(slot, at).drop(shard, slot, at)
