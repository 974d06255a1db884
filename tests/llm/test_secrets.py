"""Secrets in texts: the named kinds against a plain scanner, random runs among ordinary ones.
All keys and passwords here are made up for the test."""

import hashlib
import random
import string

from tillroll.llm import secrets

SCHEMA = "doc_id long, text string, spans string"
WORD_CHARS = set(string.ascii_letters + string.digits + "+/_.=-")


def run_end(text, at, allowed):
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def plain_scan(text):
    """The named kinds, found character by character."""
    spans = []
    at = 0
    while at < len(text):  # assignments
        end = None
        for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
            if text[at:at + len(name)].isascii() and text[at:at + len(name)].lower() == name:
                p = at + len(name)
                p += text[p:p + 1] in ('"', "'")
                p = run_end(text, p, " ")
                if text[p:p + 1] in (":", "="):
                    p = run_end(text, p + 1, " ")
                    p += text[p:p + 1] in ('"', "'")
                    end = run_end(text, p, WORD_CHARS)
                    if end == p:
                        end = None
                    elif end - p >= 6:
                        spans.append((at, 0, end, "assign"))
                break
        at = end or at + 1
    for rank, kind, first, allowed, least in ((1, "access", "AKIA", set(string.ascii_uppercase + string.digits), 20),
                                              (2, "hex", "", set("0123456789abcdef"), 24)):
        at = 0
        while at < len(text):
            end = run_end(text, at + len(first), allowed) if text.startswith(first, at) else at
            if end > at + len(first):
                if end - at >= least:
                    spans.append((at, rank, end, kind))
                at = end
            else:
                at += 1
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))


def odd_texts():
    r = random.Random(4)
    pieces = ["password", "PassWd", "secret", "token", "API_key", "apikey", "AKIA", "AKIAAKIA", "ſecret", "toKen", '"', "'", " ", "  ", ":", "=", "é",
              "abc", "x", "0123456789abcdef", "deadbeef", "ABCDEFGHIJKLMNOP", "QRSTUV0123", "\n", ".", "-", "g", "secret=token:"]
    return [None, "", " "] + ["".join(r.choice(pieces) for _ in range(r.randrange(1, 30))) for _ in range(600)]


def test_named_kinds_match_a_plain_scanner(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in secrets.secrets_report(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = plain_scan(t or "")
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), t
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(want.count(k) for k in ("assign", "access", "hex"))
        assert not set(want.split(",")).difference(got[i].spans.split(",")) or not want


def test_random_runs_are_told_from_ordinary_ones(spark):
    r = random.Random(8)
    key = lambda n: "".join(r.choice(string.ascii_letters + string.digits) for _ in range(n))
    keys = [(i, f"see {key(40)} here") for i in range(40)]
    ordinary = ["Donaudampfschifffahrtsgesellschaft", "/usr/share/python3/site-packages/module2", "2016-07-01_monthly_report_final2",
                "0123456789abcdefghijklmnopqrstuvwxyz", "4556737586899855", "zzzzzzzzzzzzzzzz11111111111111", "getCustomerNameFromTable2"]
    texts = keys + [(100 + i, f"see {o} here") for i, o in enumerate(ordinary * 20)]
    got = {x.doc_id: x.spans for x in secrets.secrets_report(spark.createDataFrame([(i, t, "") for i, t in texts], SCHEMA)).collect()}
    assert {i for i, s in got.items() if s} == {i for i, _ in keys}
    assert set(got[i] for i, _ in keys) == {"random:4:44"}


def test_least_steps_follow_the_share_of_false_reports():
    # Four runs of one class with p-values 1e-4, 1e-3, 0.1 and 1; limits at 1%: 0.0025, 0.005, 0.0075, 0.01
    assert secrets.least_steps([(6, 40, 1), (6, 30, 1), (6, 10, 1), (6, 0, 1), (5, 10, 9)]) == {6: 30}
    assert secrets.least_steps([]) == {}


def test_empty_table_and_long_text(spark):
    assert secrets.secrets_report(spark.createDataFrame([], SCHEMA)).collect() == []
    long = "token " * 300_000 + "secret = abcdef"
    (row,) = secrets.secrets_report(spark.createDataFrame([(None, long, "")], SCHEMA)).collect()
    assert row.spans == f"assign:{len(long) - 15}:{len(long)}"
