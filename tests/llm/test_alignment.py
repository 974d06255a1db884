"""Token alignment against a plain one over whole texts."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tillroll.llm import alignment

SCHEMA = "doc_id long, text string, links string"


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.TokenAligner(os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE))


def plain_alignment(t, text):
    """All overlaps and shared ends of the whole text's tokens, by comparing every byte."""
    if not text:
        return None
    a, b = t.a.encode(" " + text, add_special_tokens=False).ids, t.b.encode(text)
    if b"".join(t.bytes_a[i] for i in a) != (" " + text).encode() or b"".join(t.bytes_b[i] for i in b) != (" " + text).encode():
        return None
    owner = lambda ids, table: [k for k, i in enumerate(ids) for _ in table[i]]
    own_a, own_b = owner(a, t.bytes_a), owner(b, t.bytes_b)
    links = [(a[i], b[j]) for i, j in sorted(set(zip(own_a, own_b)))]
    groups, start = [], 0
    for at in range(1, len(own_a) + 1):
        if at == len(own_a) or (own_a[at] != own_a[at - 1] and own_b[at] != own_b[at - 1]):
            part = lambda ids, own: ",".join(str(ids[k]) for k in sorted(set(own[start:at])))
            groups.append(part(a, own_a) + "|" + part(b, own_b))
            start = at
    return len(a), len(b), groups, links


def odd_texts():
    r = random.Random(2)
    words = ["the", "Straße", "naïve", "co-operate", "don't", "12345", "!!", "\n", "\n\n", "\t", " ", "  ", " ", "日本語", "é", "<|endoftext|>",
             "</s>", "<0x41>", "antidisestablishmentarianism", "🙂", "▁", " ", "a", "\r\n", "́", "x=1;"]
    texts = [" ".join(r.choice(words[:-9]) for _ in range(r.randrange(1, 25))) for _ in range(150)]
    texts += ["".join(r.choice(words + [" "] * 20) for _ in range(r.randrange(1, 25))) for _ in range(250)]
    return [None, "", " ", "a", "the the the", " lead", "trail ", "▁"] + texts


def test_matches_a_plain_alignment(spark, tokenizers):
    texts = odd_texts()
    want = [plain_alignment(tokenizers, t) for t in texts]
    assert 100 < sum(w is not None for w in want) < len(texts)
    documents = Counter(p for w in want if w for p in set(w[3]))
    best = Counter()
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_report(rows).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(want):
        if w is None:
            assert got[i] == (0, 0, 0, 0, 0, 0, ""), repr(texts[i])
            continue
        n_a, n_b, groups, links = w
        assert got[i] == (n_a, n_b, len(groups), len(links), sum(documents[p] == best[p[0]] for p in links),
                          sum(documents[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest()), repr(texts[i])


def test_shared_groups_of_random_cuts():
    r = random.Random(1)
    for _ in range(300):
        n = r.randrange(1, 40)
        a, b = (sorted({n, *r.sample(range(1, n + 1), r.randrange(n))}) for _ in "ab")
        cuts = [0, *sorted(set(a) & set(b))]
        want = [(sum(x <= s for x in a), sum(x <= e for x in a), sum(x <= s for x in b), sum(x <= e for x in b)) for s, e in zip(cuts, cuts[1:])]
        assert alignment.shared_groups(a, b) == want


def test_repeated_ids_and_no_rows(spark, tokenizers):
    assert alignment.alignment_report(spark.createDataFrame([], SCHEMA)).collect() == []
    got = alignment.alignment_report(spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, "a", "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in got) == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]


def test_a_long_text_is_aligned_in_proportion(tokenizers):
    ends = list(range(1, 200_000))
    assert alignment.shared_groups([ends[-1]], ends) == [(0, 1, 0, len(ends))]
    assert len(alignment.shared_groups(ends, [e for e in ends if e < 50_000 or e > 150_000])) == 99_998
