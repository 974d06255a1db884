"""SimHash fingerprints and near-duplicate groups against brute force over small texts."""

import random
import re

import pytest
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import keep_first, near_duplicates
from tillroll.llm.simhash import near

WORD = re.compile(r"[^ \t-\r]+")


def brute_fingerprint(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    w = WORD.findall((text or "").translate(table))
    runs = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_groups(rows, bits=2):
    prints = {i: brute_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {(i, f"{prints[i]:016x}", group[i]) for i in prints}


def made_up_texts(seed=5):
    """Invented texts: random words, copies, one-word edits of long texts, odd rows."""
    r = random.Random(seed)
    vocabulary = ["Tree", "sky", "été", "ÉTÉ", "Run", "blue", "stone", "x", "river,", "Über"]
    base = [" ".join(r.choice(vocabulary) + str(r.randrange(40)) for _ in range(700)) for _ in range(4)]
    texts = base + [b + " end" for b in base] + [b.replace("Tree", "tree") for b in base] + base[:2]
    texts += [None, "", " \n\t", "one", "ONE", "two words", "a b c", "a  b\nc", "Ünder a b c"]
    return list(enumerate(texts, start=10))


def test_groups_match_brute_force(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, row int")
    got = near_duplicates(frame)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert {tuple(r) for r in got.collect()} == brute_groups(rows)


def test_keep_first_keeps_one_of_each_group(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in keep_first(frame).collect()}
    assert kept == {g for _, _, g in brute_groups(rows)}


def test_keep_first_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c"), (2, "a b c"), (2, "only here"), (1, "a b c"), (None, "no id"), (None, "no id"), (None, "a b c")]
    kept = keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == ["(1, 'a b c')", "(2, 'only here')", "(None, 'no id')"]


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "c")], schema))
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got.collect()) == [(-1, -1), (-1, 3), (3, 3), (3, 3)]


@pytest.mark.parametrize("bits", [0, 1, 3])
def test_other_distances(spark, bits):
    rows = made_up_texts(bits)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bits=bits)
    assert {tuple(r) for r in got.collect()} == brute_groups(rows, bits)


def test_components_of_a_long_chain(spark):
    nodes = list(range(1, 60))
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(100, 101), (101, 101)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(n, 1) for n in nodes} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("radius, blocks", [(1, 3), (3, 6)])
def test_block_tables_find_every_fingerprint_in_the_radius(spark, radius, blocks):
    r = random.Random(7)
    centres = [r.getrandbits(64) for _ in range(6)]
    values = set(centres)
    for c in centres:
        for flips in range(6):
            for _ in range(4):
                values.add(c ^ sum(1 << b for b in r.sample(range(64), flips)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    frame = spark.createDataFrame(signed, "fingerprint long")
    got = [tuple(x) for x in near(frame, frame, radius, blocks).collect()]
    m = (1 << 64) - 1
    want = {(a, b) for a, in signed for b, in signed if a != b and ((a ^ b) & m).bit_count() <= radius}
    assert len(got) == len(set(got)) and set(got) == want
