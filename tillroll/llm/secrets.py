"""Finding keys, passwords and tokens in texts.

Patterns find what is named a secret or has a known shape.  A battery of randomness
tests finds the others: a long run of letters and digits is reported if it looks more
random than words, names and counters of its length could.  Three tests ask whether the
run is

* written text, whose letters are unevenly frequent (chi-squared against a uniform
  alphabet; the alphabet is inferred from the characters, from hexadecimal to base 64),
* made of words and numbers, which change between lower case, upper case and digits
  only now and then (number of runs of one character class),
* a counter or an alphabet in order (serial correlation of neighbouring characters).

A run must refute all three, so its p-value is the largest of the three.  A short run
cannot refute much, however random it is.  Which p-values count is decided over the
whole corpus so that at most ``FALSE_SHARE`` of the reported runs are expected to be
ordinary (Benjamini-Hochberg), for each class of lengths on its own: the many short runs
do not drown a long one, nor does a long one vouch for them.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import new_work_dir

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_CHARS = 6
# Runs of full length: a shorter one cannot start inside a run that failed.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Without one of these, ignoring case, no assignment is possible.
NAMES = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
SEPARATORS = "+/_-"
HEX_DIGITS = "0123456789abcdef"
ALPHABETS = (HEX_DIGITS, HEX_DIGITS.upper(), string.ascii_uppercase + "234567", string.digits + string.ascii_lowercase,
             string.digits + string.ascii_uppercase, string.digits + string.ascii_uppercase + string.ascii_lowercase)
# Chance that two letters of a European text are equal, and the least excess over chance that
# ordinary runs of any alphabet show.
COINCIDENCE, LEAST_EXCESS = 0.065, 0.8
# How often words and numbers written together change their class, and how strongly neighbours in counters agree.
CLASS_CHANGES, ORDERED = 0.15, 0.8

FALSE_SHARE = 0.01
# p-values are counted in steps of a tenth of a power of ten, rounded up.
STEPS, LAST_STEP = 10, 400

_CLASS = str.maketrans({**dict.fromkeys(string.digits, "0"), **dict.fromkeys(string.ascii_lowercase, "a"),
                        **dict.fromkeys(string.ascii_uppercase, "A")})


def _below(z: float) -> float:
    """The chance that a normal variable is below ``z``."""
    return math.erfc(-z / math.sqrt(2)) / 2


def _uneven(run: str, size: int) -> float:
    """p-value of 'written text': its letters would be this evenly frequent."""
    n = len(run)
    excess = n * max(size * COINCIDENCE - 1, LEAST_EXCESS)
    score = size / n * sum(c * c for c in Counter(run).values()) - n
    return _below((score - (size - 1 + excess)) / math.sqrt(2 * (size - 1) + 4 * excess))


def _class_changes(run: str) -> float:
    """p-value of 'words and numbers': they would change their class this often."""
    classes = run.translate(_CLASS)
    changes, chances = sum(map(str.__ne__, classes, classes[1:])), len(run) - 1
    expected = chances * CLASS_CHANGES
    return _below((expected - changes + 0.5) / math.sqrt(expected * (1 - CLASS_CHANGES)))


def _ordered(run: str, alphabet: str) -> float:
    """p-value of 'a counter': its neighbours would agree this little."""
    codes = [alphabet.index(c) for c in run]
    mean = sum(codes) / len(codes)
    spread = sum((c - mean) ** 2 for c in codes)
    if not spread:
        return 1.0
    r = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread
    return _below((math.atanh(max(-0.999, min(0.999, r))) - math.atanh(ORDERED)) * math.sqrt(len(run) - 3))


def ordinary(run: str) -> float:
    """The chance that an ordinary run of this length looks as random as ``run``.

    1 for runs of letters or digits only: words, and numbers such as accounts."""
    bare = run.translate({ord(c): None for c in SEPARATORS})
    if len(bare) < 8 or bare.isalpha() or bare.isdigit():
        return 1.0
    alphabet = next(a for a in ALPHABETS if not set(bare).difference(a))
    return max(_uneven(bare, len(alphabet)), _class_changes(bare), _ordered(bare, alphabet))


def named_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, rank, end)`` of assigned secrets, access keys and long hexadecimal numbers,
    in order; ``rank`` is the kind's place in KINDS."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= ASSIGNED_CHARS]
    return sorted(spans)


def random_runs(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``(start, end, length class, step)`` of the runs that overlap no span in ``taken``;
    ``step`` is high where an ordinary run is unlikely."""
    found = []
    for m in CANDIDATE.finditer(text):
        if not any(start < m.end() and m.start() < end for start, _, end in taken):
            chance = max(ordinary(m[0]), 10.0 ** (-LAST_STEP / STEPS))
            found.append((m.start(), m.end(), len(m[0]).bit_length(), int(-math.log10(chance) * STEPS)))
    return found


def _scanned():
    base = pa.list_(pa.struct({"start": pa.int64(), "rank": pa.int32(), "end": pa.int64()}))
    runs = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "size": pa.int32(), "step": pa.int32()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [named_spans(t or "") for t in batch.column(1).to_pylist()]
            others = [random_runs(t or "", s) for t, s in zip(batch.column(1).to_pylist(), spans)]
            as_rows = lambda rows, names: [[dict(zip(names, r)) for r in row] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(as_rows(spans, ("start", "rank", "end")), base),
                 pa.array(as_rows(others, ("start", "end", "size", "step")), runs)], names=["id", "named", "runs"])

    return run


def least_steps(counts: list[tuple[int, int, int]], share: float = FALSE_SHARE) -> dict[int, int]:
    """For each length class the lowest step that is reported, from ``(class, step, runs)``;
    a class without any is left out."""
    least = {}
    for size in {c[0] for c in counts}:
        own = sorted(((step, n) for s, step, n in counts if s == size), reverse=True)
        total, above = sum(n for _, n in own), 0
        for step, n in own:
            above += n
            if 10.0 ** (-step / STEPS) <= share * above / total:
                least[size] = step
    return least


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", share: float = FALSE_SHARE) -> DataFrame:
    """``(id, spans)`` for every row: an array of ``(start, rank, end, kind)`` in order of
    start; places count code points, ``end`` is exclusive.

    Spans of one kind never overlap; random runs overlap no other span.  A missing or
    empty text has none.  Which random runs count depends on all texts together.  The
    findings are stored in the shared work folder between the two steps.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    folder = new_work_dir(spark, "secrets")
    texts.mapInArrow(_scanned(), f"id {kind}, named array<struct<start:bigint,rank:int,end:bigint>>, "
                                 "runs array<struct<start:bigint,end:bigint,size:int,step:int>>").write.parquet(folder)
    found = spark.read.parquet(folder)
    # At most LAST_STEP rows for each of some 30 length classes.
    counts = found.select(F.explode("runs").alias("r")).groupBy("r.size", "r.step").count()
    least = least_steps([tuple(r) for r in counts.collect()], share)

    def reported(run: Column) -> Column:
        chosen = F.lit(False)
        for size, step in least.items():
            chosen = chosen | ((run["size"] == size) & (run["step"] >= step))
        return chosen

    random = F.transform(F.filter("runs", reported), lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("rank"), r["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("named", random)), lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind")))
    return found.select(F.col("id").alias(id_column), spans.alias("spans"))


def secrets_report(documents: DataFrame) -> DataFrame:
    """One row per document: secrets of each named kind, a digest of these spans, and all
    spans as text, ``kind:start:end`` joined by commas."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    named = F.filter("spans", lambda s: s["rank"] < 3)
    return find_secrets(documents).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(named), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
