"""Groups of texts whose SimHash fingerprints differ in a few bits."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import free_name, let, text_of, words
from tillroll.llm.components import connected_components
from tillroll.llm.simhash import distance, hex_digits, vote
from tillroll.session import checkpoint_root, new_work_dir


def shingle_hashes(text: Column, length: int) -> Column:
    """XXH64 (seed 42) of each run of ``length`` words, joined by single spaces,
    repeats included; a shorter text is one shingle, a text without words has none.
    Only the letters A to Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))

    def runs(w: Column) -> Column:
        count = F.greatest(F.size(w) - (length - 1), F.least(F.size(w), F.lit(1)))
        run = lambda x, i: F.xxhash64(F.concat_ws(" ", x, *[F.get(w, i + k) for k in range(1, length)]))
        return F.transform(F.slice(w, F.lit(1), count), run)

    return let(words(lower), runs)


def links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``bits`` (0 to 3) bits apart.

    Multi-index hashing over the two 32-bit halves: if two fingerprints differ in
    at most r bits, then in at most ceil((r-1)/2) of the upper or at most
    floor((r-1)/2) of the lower half.  Every fingerprint is stored under either
    half, looks up all values within that distance, and is compared in full.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3")
    ball = [0, *(1 << i for i in range(32))]
    upper = ball if bits >= 2 else [0]
    lower = ball if bits >= 3 else [0]
    high = F.shiftrightunsigned("fingerprint", 32)
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1))
    side = F.lit(1 << 32)
    masks = lambda values: F.array(*[F.lit(v).cast("bigint") for v in values])
    probes = F.concat(F.transform(masks(upper), lambda m: high.bitwiseXOR(m)),
                      F.transform(masks(lower), lambda m: low.bitwiseXOR(m) + side))
    table = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(F.array(high, low + side)).alias("key"))
    probe = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(probes).alias("key"))
    return (probe.join(table, "key").where((F.col("a") < F.col("b")) & (distance(F.col("a"), F.col("b")) <= bits))
            .select("a", "b"))


def _grouped(texts: DataFrame, keys: list[str], first: Column, shingle_words: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """``(*keys, fingerprint)`` for each of ``texts(id, row, text)``, and
    ``(fingerprint, first)`` with the smallest ``first`` of the fingerprint's group."""
    checkpoint_root(texts.sparkSession)
    hashes = texts.select("id", "row", shingle_hashes(text_of("text"), shingle_words).alias("hashes"))
    prints = vote(hashes, ["id", "row"], "hashes").select(*keys, "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(first).alias("own_first"))
    groups = connected_components(links(distinct.select("fingerprint"), bits))
    # The smallest node of a component is a fingerprint; its smallest id is wanted.
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"))
    smallest = named.groupBy("component").agg(F.min("own_first").alias("first"))
    linked = named.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "first")
    return prints, distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("first", "own_first").alias("first"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row: texts belong together when
    a chain of fingerprints, each at most ``bits`` bits from the next, joins them;
    ``component_id`` is the smallest id in the group.

    Missing and blank texts have fingerprint zero and are linked like any other.
    Rows without an id belong to the group of their text but cannot name it.
    Copies are counted as one fingerprint before any pair is formed.  An empty
    table gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    prints, groups = _grouped(texts, ["id"], F.col("id"), shingle_words, bits)
    # Stored, the groups are a plain side of the join, and Spark can split a fingerprint that
    # very many texts share over several tasks.
    return prints.join(groups.checkpoint(), "fingerprint").select(
        F.col("id").alias(id_column), hex_digits(F.col("fingerprint")).alias("fingerprint"), F.col("first").alias("component_id"))


def keep_first(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group exactly one row stays, one
    with the smallest id.  Ids may repeat or be missing; a row without one stays only
    if its whole group has none."""
    row = free_name(documents, "row")
    # Stored, so that a row has the same number whenever it is read.
    folder = new_work_dir(documents.sparkSession, "documents")
    documents.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    stored = documents.sparkSession.read.parquet(folder)
    texts = stored.select(F.col(id_column).alias("id"), F.col(row).alias("row"), F.col(text_column).alias("text"))
    first = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    _, groups = _grouped(texts, ["id", "row"], first, shingle_words, bits)
    return stored.join(groups.select(F.col("first.row").alias(row)).hint("shuffle_hash"), row, "left_semi").drop(row)
