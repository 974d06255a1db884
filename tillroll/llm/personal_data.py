"""Finding and masking personal data in texts with Spark's own functions.

Regular expressions propose spans, checksums confirm them (Luhn for cards, mod 97
for bank accounts), and words just before a span raise its score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import free_name, let, running_totals, text_of

# How much text before a candidate counts as its context.
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans.  Its quantifiers are possessive and its matches
    start at the start of a run, so that a long run without a match is read once.
    ``sign`` is a character class without which no match is possible.  A span
    scores ``base``, plus ``context_score`` if a context word precedes it, and
    stays from ``THRESHOLD`` on.
    """

    name: str
    sign: str
    pattern: str
    base: float
    context: str = ""
    context_score: float = 0.0


THRESHOLD = 0.5
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# A word just before a number that takes it out of a list such as "Tel: 1, 2, not 3".
DENIED = r"\b(?:not|nicht|pas)\W*$"
# ISO country codes by the length of their bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
# Groups of four, the rest last; what follows the full length is not part of the number.
IBAN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                for n, c in IBAN_COUNTRIES.items())
PHONE_WORDS = r"\b(?:phone|tel|telephone|telefon|téléphone|teléfono|call|mobile|móvil|handy|fax)\b"

# In the order in which spans that start together are listed.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 1.0),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.8),
    Kind("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", 0.8, r"\b(?:card|visa|mastercard|karte|carte|tarjeta)\b", 0.2),
    Kind("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", 0.8, PHONE_WORDS, 0.2),
    Kind("iban", "[0-9]", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{IBAN})(?![A-Za-z0-9])",
         0.6, r"\b(?:iban|account|konto|compte|cuenta)\b", 0.4),
    Kind("local_phone", "[0-9]", r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[ -][0-9]{3}[ -]?[0-9]{3,4}(?![0-9.-])", 0.3, PHONE_WORDS, 0.4),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """Whether a candidate passes the checks of its kind."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(14, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        bare = F.replace(value, F.lit(" "), F.lit(""))
        symbols = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4)), "")
        # Letters count as 10 (A) to 35 (Z).
        rest = F.aggregate(symbols, F.lit(0), lambda r, c: F.when(c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97)
                           .when(c == "", r).otherwise((r * 100 + F.ascii(c) - 55) % 97))
        return F.length(bare).between(15, 34) & (rest == 1)
    return F.lit(True)


def _spans_of(kind: Kind, text: Column) -> Column:
    """``(start, rank, end, kind, score)`` of the text's confirmed spans of one kind."""
    shape = "array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>"
    none = F.array().cast(shape)
    rank = [k.name for k in KINDS].index(kind.name)

    def located(hits: Column) -> Column:
        # The text is gap, hit, gap, hit, ..., gap: lengths give the places.
        def with_gaps(gaps: Column) -> Column:
            lengths = F.transform(hits, lambda m, i: (F.length(m) + F.length(F.get(gaps, i))).cast("bigint"))
            return let(running_totals(lengths), lambda ends: F.filter(
                F.transform(hits, lambda m, i: span(m, F.get(gaps, i), F.get(ends, i), earlier(hits, gaps, i))),
                lambda s: s["score"] >= THRESHOLD))

        return let(F.split(text, kind.pattern, -1), with_gaps)

    def tail(part: Column) -> Column:
        return F.substring(part, -CONTEXT_CHARS, CONTEXT_CHARS)

    def earlier(hits: Column, gaps: Column, i: Column) -> Column:
        # The text before a hit's own gap. No hit is empty, so this many always fill the context.
        first, count = F.greatest(i - CONTEXT_CHARS, F.lit(0)) + 1, F.least(i, F.lit(CONTEXT_CHARS))
        return F.array_join(F.zip_with(F.slice(gaps, first, count), F.slice(hits, first, count), lambda g, m: F.concat(tail(g), tail(m))), "")

    def span(value: Column, gap: Column, end: Column, before: Column) -> Column:
        score = F.lit(kind.base)
        if kind.context:
            own = F.lower(tail(gap))
            near = own.rlike(kind.context) | (~own.rlike(DENIED) & F.lower(tail(F.concat(before, tail(gap)))).rlike(kind.context))
            score = F.when(near, F.lit(kind.base + kind.context_score)).otherwise(score)
        return F.struct((end - F.length(value)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"),
                        F.when(_valid(kind.name, value), score).otherwise(F.lit(0.0)).alias("score"))

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), 0),
                lambda hits: F.when(F.size(hits) == 0, none).otherwise(located(hits).cast(shape)))
    return F.when(text.rlike(kind.sign), found).otherwise(none)


def personal_data(text: Column) -> Column:
    """All confirmed spans of a text in order of their start, as an array of
    ``(start, rank, end, kind, score)``; places count code points, ``end`` is exclusive.

    Spans of one kind never overlap, those of different kinds may.  A local phone
    number needs a context word and gives way to any other span it overlaps.  A
    missing or empty text has none.
    """
    text = text_of(text)
    *sure, local = [_spans_of(k, text) for k in KINDS]
    return let(F.concat(*sure), lambda found: F.sort_array(F.concat(found, F.filter(local, lambda s: ~F.exists(
        found, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"]))))))


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets, such as
    ``<email>``; overlapping spans become one mask, named by the first of them."""
    state = "struct<at:bigint,pieces:array<struct<from:bigint,to:bigint,mark:string>>>"
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().alias("pieces")).cast(state)

    def add(done: Column, s: Column) -> Column:
        piece = F.struct(done["at"].alias("from"), s["start"].alias("to"), F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("mark"))
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["pieces"].alias("pieces"))) \
            .otherwise(F.struct(s["end"].alias("at"), F.concat(done["pieces"], F.array(piece)).alias("pieces"))).cast(state)

    def cut(done: Column) -> Column:
        # The pieces keep the mask's own start only; a widened mask ends where the next piece starts.
        parts = F.transform(done["pieces"], lambda p: F.concat(
            text.substr((p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")), p["mark"]))
        return F.concat(F.array_join(parts, ""), text.substr((done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(let(F.aggregate(spans, start, add), cut))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The spans of every document: ``id, spans``."""
    return documents.select(id_column, personal_data(F.col(text_column)).alias("spans"))


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with personal data masked in their text; missing texts stay missing."""
    spans = free_name(documents, "spans")
    found = documents.withColumn(spans, personal_data(F.col(text_column)))
    return found.withColumn(text_column, masked(F.col(text_column), F.col(spans))).drop(spans)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document: spans found of each base kind, a digest of the base
    spans, and all spans as text (see :func:`listed`)."""
    found = find_personal_data(documents)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
