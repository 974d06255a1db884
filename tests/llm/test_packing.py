"""Packing plans and places, and token files read back, over small tables."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import token_files, tokens
from tillroll.llm.packing import packed, packed_documents, plan
from tillroll.session import new_work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")

# Invented texts with odd characters, empty and missing ones, and a long one.
TEXTS = ["Don't I'M it's", "été ÉTÉ, Ünder! x|y", None, "", " \n\t ", "a<|endoftext|>b c", "Σας ΟΔΟΣ 12,5%", "日本語 テスト",
         "word " * 9000, "a b\x1cc\r\nd", "don't stop", "don't stop"]


def expected_ids(text):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokens.tokenizer_path())
    return np.array([*encoder.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], "<u4")


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_and_is_near_the_bound(seed):
    r = random.Random(seed)
    counts = Counter(r.randrange(1, r.choice([5, 60, 101])) for _ in range(r.choice([1, 7, 3000])))
    patterns = plan(dict(counts), 100)
    used = Counter()
    for times, lengths in patterns:
        assert sum(n * k for n, k in lengths.items()) <= 100
        used.update({n: k * times for n, k in lengths.items()})
    assert used == counts
    bound = -(-sum(n * k for n, k in counts.items()) // 100)
    best = max(bound, sum(k for n, k in counts.items() if n > 50))
    assert sum(t for t, _ in patterns) <= best * 1.02 + 1


def test_places_are_gapless(spark):
    r = random.Random(3)
    rows = [(i, r.choice([1, 1, 1, 7, 33, 50, 64, 100]), "x") for i in range(500)]
    got = packed(spark.createDataFrame(rows, "id long, length long, offset_ string"), capacity=100).collect()
    by_sequence = defaultdict(list)
    for x in got:
        by_sequence[x.sequence_id].append((x.offset, x.length))
    assert sorted((x.id, x.length) for x in got) == [(i, n) for i, n, _ in rows]
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100


def test_documents_are_cut_only_when_too_long(spark):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = defaultdict(list)
    for x in packed_documents(frame).collect():
        pieces[x.doc_id].append(x)
    for i, text in enumerate(TEXTS):
        ids, found = expected_ids(text), sorted(pieces[i], key=lambda x: x.piece)
        assert [(x.start, x.length, x.ids_crc32) for x in found] == [
            (s, len(ids[s:s + 4096]), zlib.crc32(ids[s:s + 4096])) for s in range(0, len(ids), 4096)]
    assert packed_documents(frame.limit(0)).count() == 0


def test_token_files_round_trip(spark):
    frame = spark.createDataFrame([(5 * i % 61, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int")
    folder = new_work_dir(spark, "test-tokens")
    token_files.write_token_files(frame, folder)
    at, want = 0, []
    for i, text in sorted(((5 * i % 61, t) for i, t in enumerate(TEXTS)), key=lambda x: x[0]):
        ids = expected_ids(text)
        want.append((i, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted(tuple(r) for r in token_files.read_token_files(spark, folder).collect()) == want


def test_coder_round_trip_across_checkpoints():
    r = np.random.default_rng(1)
    ids = np.minimum(r.geometric(0.01, 700_001), 5000).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled(np.bincount(ids)))
    words, checkpoints = coder.encode(ids)
    assert (coder.decode(words, checkpoints, len(ids)) == ids).all()
    p = np.bincount(ids)[ids] / len(ids)
    assert len(words) * 8 < -np.log2(p).sum() * 1.01 + 1024 * 32
