"""SimHash fingerprints of 64 bits and the search for fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import let, words

BITS = 64


def vote(frame: DataFrame, keys: list[str], hashes: str, weighted: bool = False) -> DataFrame:
    """One fingerprint per key: a bit is set where over half the weight sets it.

    ``hashes`` holds an array of 64-bit hashes, or of ``(hash, weight)`` pairs if
    ``weighted``.  No hashes give 0.  The hashes are spread over rows and summed
    before anything is shuffled; each sum counts two bits, one in either half of
    a long, so a text may have up to 2^31 units of weight.
    """
    rows = frame.select(*keys, F.explode_outer(hashes).alias("_h"))
    h, w = (F.col("_h.hash"), F.col("_h.weight").cast("bigint")) if weighted else (F.col("_h"), F.lit(1).cast("bigint"))
    pair = F.lit((1 << 32) + 1)
    counts = [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(pair) * w).alias(f"_s{j}") for j in range(BITS // 2)]
    total = F.sum(F.when(h.isNotNull(), w)).alias("_n")
    sums = rows.groupBy(*keys).agg(total, *counts)

    def bit(j: int) -> Column:
        s = F.col(f"_s{j % 32}")
        votes = F.shiftrightunsigned(s, 32) if j >= 32 else s.bitwiseAND(F.lit((1 << 32) - 1))
        value = (1 << j) - (1 << 64 if j == 63 else 0)
        return F.when(votes * 2 > F.col("_n"), F.lit(value).cast("bigint")).otherwise(F.lit(0).cast("bigint"))

    parts = [bit(j) for j in range(BITS)]
    while len(parts) > 1:
        parts = [a.bitwiseOR(b) for a, b in zip(parts[::2], parts[1::2])]
    return sums.select(*keys, parts[0].alias("fingerprint"))


def hex_digits(fingerprint: Column) -> Column:
    """The fingerprint as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The cosine similarity of two texts' weighted terms, estimated from the
    share of differing bits: 1 for equal fingerprints, 0 from half the bits on."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def weighted_terms(text: Column) -> Column:
    """``(hash, weight)`` of each pair of neighbouring words, the single word of a
    one-word text, nothing for a text without words.

    Short function words fill every text of a language; a pair therefore weighs
    as many units as it has characters, 16 at most.
    """
    def pairs(w: Column) -> Column:
        count = F.greatest(F.size(w) - 1, F.least(F.size(w), F.lit(1)))
        return F.transform(F.slice(w, F.lit(1), count), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1)).alias("hash"),
            F.least(F.lit(16), F.length(x) + F.coalesce(F.length(F.get(w, i + 1)), F.lit(0))).alias("weight")))

    return let(words(text), pairs)


def fingerprints(frame: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with the fingerprint (a long) of their text's weighted terms.

    Equal texts get equal fingerprints.  A missing, empty or blank text gets 0.
    Rows that repeat a key vote together, so the keys should tell texts apart.
    """
    terms = weighted_terms(F.coalesce(F.col(text), F.lit("")))
    return vote(frame.select(*keys, terms.alias("_terms")), keys, "_terms", weighted=True)


def near(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs ``(query, match)`` of different fingerprints at most ``radius`` bits apart.

    Both frames hold distinct fingerprints in column ``fingerprint``.  The bits
    are cut into blocks.  Two fingerprints within the radius agree in at least
    ``blocks - radius`` of them, so the fingerprints are stored once for every
    choice of so many blocks, under the bits of those blocks; a query looks up
    its own bits in each table and compares whole fingerprints there.  A pair is
    reported by the first of its tables only.
    """
    if not 0 < radius < blocks:
        raise ValueError("radius must be at least 1 and below the number of blocks")
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    chosen = [signed(sum(masks[i] for i in c)) for c in combinations(range(blocks), blocks - radius)]
    tables = F.array(*[F.lit(m).cast("bigint") for m in chosen])

    def stored(frame: DataFrame, name: str) -> DataFrame:
        rows = frame.select(F.col("fingerprint").alias(name), F.posexplode(tables).alias("table", "mask"))
        return rows.select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    differing = F.col("query").bitwiseXOR(F.col("match"))
    first = F.array_position(F.transform(tables, lambda m: differing.bitwiseAND(m) == 0), True) - 1
    return (stored(queries, "query").join(stored(table, "match"), ["table", "key"])
            .where((F.col("query") != F.col("match")) & (F.bit_count(differing) <= radius) & (first == F.col("table")))
            .select("query", "match"))
