"""Which tokens of two tokenizers cover the same text.

Both token sequences cover the same bytes.  Where a token of either ends at the same
byte, the text can be cut.  The alignment looks for such a shared end near the middle
of the text by bisection, then does the same on either side; what holds no shared end
is one group.  Tokens of a group are linked if their bytes overlap.

How well a link stands out is judged over the whole corpus: by the number of documents
in which the two ids are linked.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import small
from tillroll.llm.tokens import byte_symbols
from tillroll.session import new_work_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A worker's memory of aligned words; a full one starts anew.
REMEMBERED = 600_000
# A lone space between two words, and white space that is not such a space.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r"\s | \s")
# An id pair in one long: the first id above, the second in the lower 32 bits.
SHIFT = 32
# Tables of pair counts up to this many rows are sent to every executor.
PAIR_ROWS = 500_000

ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "links array<struct<pair:bigint,times:bigint>>")


def shared_groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut two token sequences over the same bytes at all shared ends.

    Takes the byte offsets at which tokens end, in rising order; both lists end alike.
    Returns ``(from_a, to_a, from_b, to_b)`` for every group, in order.
    """
    groups, todo = [], [(0, len(ends_a), 0, len(ends_b))] if ends_a else []
    while todo:
        part = a, a_end, b, b_end = todo.pop()
        if a_end - a == 1 or b_end - b == 1:  # one token covers it all
            groups.append(part)
            continue
        # The shared ends next to the middle, before and after it, enclose one group.
        middle = (a + a_end) // 2
        left, start = middle - 1, b
        while left >= a:
            at = bisect_left(ends_b, ends_a[left], b, b_end)
            if ends_b[at] == ends_a[left]:
                start = at + 1
                todo.append((a, left + 1, b, start))
                break
            left -= 1
        right = middle
        while ends_b[at := bisect_left(ends_b, ends_a[right], start, b_end)] != ends_a[right]:
            right += 1
        groups.append((left + 1, right + 1, start, at + 1))
        if right + 1 < a_end:
            todo.append((right + 1, a_end, at + 1, b_end))
    groups.sort()
    return groups


def overlapping(ends_a: list[int], ends_b: list[int], group: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """The places of all token pairs in a group whose bytes overlap."""
    i, a_end, j, b_end = group
    pairs = []
    while i < a_end and j < b_end:
        pairs.append((i, j))
        at_a, at_b = ends_a[i], ends_b[j]
        i, j = i + (at_a <= at_b), j + (at_b <= at_a)
    return pairs


# How this kind of byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _quick_encoder(byte_file: str, tokens: list[bytes]):
    """A faster encoder with the same results, if the file holds plain byte pairs numbered
    in the order in which they merge; otherwise None."""
    import tiktoken

    with open(byte_file, encoding="utf-8") as f:
        parts = json.load(f)
    split, merges = parts["pre_tokenizer"] or {}, parts["model"].get("merges") or []
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    vocabulary = parts["model"]["vocab"]
    merged = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" "))) for m in merges]
    if merged != list(range(256, 256 + len(merges))):
        return None
    ranks = {tokens[i]: i for i in range(256 + len(merges))}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class TokenAligner:
    """Aligns texts, each with a space before it, as both tokenizers see them.

    Where no token of either vocabulary goes on over a space, a lone space between two
    words is a shared cut.  Then every distinct word is aligned once and remembered.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        value = {symbol: byte for byte, symbol in byte_symbols().items()}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(value[c] for c in n) if all(c in value for c in n) else n.encode() for n in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any(LONE_SPACE.search(t.decode(errors="replace")) for t in self.bytes_a + self.bytes_b)
        self.quick = _quick_encoder(byte_file, self.bytes_a)
        self.digits = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.known: dict[str, tuple | None] = {}

    def _learn(self, parts: list[str]) -> None:
        spaced = [" " + p for p in parts]
        if self.quick:
            ids = map(self.quick, spaced)
        else:
            ids = (e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False))
        for part, a, b in zip(parts, ids, self.b.encode(parts, num_threads=1)):
            self.known[part] = self._aligned(part, a, b)

    def _aligned(self, text: str, a: list[int], b: list[int]) -> tuple | None:
        """``(tokens of a, tokens of b, groups, links, groups as text, linked pairs)``, or
        None if the tokens do not spell the text."""
        tokens_a, tokens_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(tokens_a) == b"".join(tokens_b) == b" " + text.encode():
            return None
        ends_a, ends_b = list(accumulate(map(len, tokens_a))), list(accumulate(map(len, tokens_b)))
        groups = shared_groups(ends_a, ends_b)
        digits, links, named = self.digits, array("q"), []
        for group in groups:
            i, i_end, j, j_end = group
            if i_end - i == 1 == j_end - j:  # most groups
                links.append(a[i] << SHIFT | b[j])
                named.append(f"{digits[a[i]]}|{digits[b[j]]}")
            else:
                links.extend([a[k] << SHIFT | b[m] for k, m in overlapping(ends_a, ends_b, group)])
                named.append(",".join([digits[k] for k in a[i:i_end]]) + "|" + ",".join([digits[k] for k in b[j:j_end]]))
        return len(a), len(b), len(groups), len(links), ";".join(named), links.tobytes()

    def parts(self, text: str) -> list[str]:
        if not self.by_word:
            return [text]
        return LONE_SPACE.split(text) if OTHER_SPACE.search(text) or text[:1] == " " or text[-1:] == " " else text.split(" ")

    def __call__(self, text: str | None) -> dict:
        parts = self.parts(text) if text else []
        if len(self.known) > REMEMBERED:
            self.known = {}
        if new := set(parts).difference(self.known):
            self._learn(list(new))
        found = [self.known[p] for p in parts]
        if not found or None in found:
            return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": []}
        n_a, n_b, n_groups, n_links, named, links = zip(*found)
        pairs, times = np.unique(np.frombuffer(b"".join(links), "i8"), return_counts=True)
        return {"n_a": sum(n_a), "n_b": sum(n_b), "n_groups": sum(n_groups), "n_links": sum(n_links),
                "groups_sha256": hashlib.sha256(";".join(named).encode()).hexdigest(), "links": (pairs, times)}


@lru_cache(maxsize=1)
def _worker_aligner(byte_file: str, piece_file: str) -> TokenAligner:
    """The aligner of this Python worker, which keeps the words it knows from task to task."""
    return TokenAligner(byte_file, piece_file)


def _aligned_batches(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _worker_aligner(byte_file, piece_file)
        for batch in batches:
            rows = [align(t) for t in batch.column(2).to_pylist()]
            sizes = [len(r["links"][0]) if r["links"] else 0 for r in rows]
            whole = lambda k: np.concatenate([np.empty(0, "i8"), *[r["links"][k] for r in rows if r["links"]]])
            links = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()),
                                             pa.StructArray.from_arrays([pa.array(whole(0)), pa.array(whole(1))], ["pair", "times"]))
            numbers = [pa.array([r[c] for r in rows], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *numbers, pa.array([r["groups_sha256"] for r in rows], pa.string()), links],
                names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return run


def align_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", byte_file: str | None = None,
                    piece_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align every text and count the linked pairs.

    Returns ``(row, id, n_a, n_b, n_groups, n_links, groups_sha256, links)`` for each
    document, ``links`` holding its distinct pairs and how often each occurs, and
    ``(pair, documents, best)`` for each pair: the number of documents that link it, and
    whether no other pair of its first id is in more.  A missing or empty text, and one
    that either tokenizer does not give back byte for byte, has no tokens.  Ids may repeat
    or be missing.  Files default to those in the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    in_folder = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    folder = new_work_dir(spark, "aligned")
    texts.mapInArrow(_aligned_batches(byte_file or in_folder(BYTE_FILE), piece_file or in_folder(PIECE_FILE)),
                     f"row bigint, id {texts.schema['id'].dataType.simpleString()}, {ALIGNED}").write.parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    pairs = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    own_first = Window.partitionBy(F.shiftright("pair", SHIFT))  # at most one row per id of the other tokenizer
    pairs.withColumn("best", F.col("documents") == F.max("documents").over(own_first)).write.parquet(f"{folder}/pairs")
    return aligned, spark.read.parquet(f"{folder}/pairs")


def alignment_report(documents: DataFrame) -> DataFrame:
    """One row per document: its tokens, groups and links, how many links are the most
    common of their first id, the links' document counts added up, and a digest of the groups."""
    aligned, pairs = align_documents(documents)
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.pair", "link.times")
    sums = links.join(small(pairs, PAIR_ROWS), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    known = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return aligned.drop("links").join(sums, "row", "left").select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", known("n_best"), known("count_sum"), "groups_sha256")
