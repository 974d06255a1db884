"""Bundles, breaks, scores and forecasts against brute force."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tillroll import jobs
from tillroll.plans import breaks, bundles, scores
from tillroll.sources.tables import read_table


def plain_bundles(visits, percent):
    by_customer = defaultdict(set)
    for c, m in visits:
        if c not in (None, "null"):
            by_customer[c].add(m)
    n = len(by_customer)
    counts = Counter(s for own in by_customer.values() for k in range(2, len(own) + 1) for s in combinations(sorted(own), k))
    return {(",".join(s), len(s), c, c / n) for s, c in counts.items() if c * 100 >= percent * n}


@pytest.mark.parametrize("customers, percent", [(100, 7), (57, 10), (3, 100)])
def test_bundles_match_brute_force(spark, customers, percent):
    r = random.Random(customers)
    visits = [(f"c{i}", f"m{int(r.random() ** 2 * 9)}") for i in range(customers) for _ in range(r.randrange(1, 9))]
    visits += visits[:20] + [("null", "m0"), (None, "m1")]
    got = bundles.merchant_bundles(spark.createDataFrame(visits, "customer_id string, merchant_id string"), percent)
    assert {tuple(x) for x in got.collect()} == plain_bundles(visits, percent)


def test_no_bundles(spark):
    assert bundles.merchant_bundles(spark.createDataFrame([("a", "m"), ("b", "n")], "customer_id string, merchant_id string")).collect() == []
    assert bundles.merchant_bundles(spark.createDataFrame([], "customer_id string, merchant_id string")).collect() == []


def test_every_part_of_a_bundle_is_listed(spark, small_dir):
    found = {tuple(r.merchants.split(",")): r.customers for r in jobs.merchant_bundles(spark, small_dir).collect()}
    assert found
    for b, n in found.items():
        assert all(found[b[:i] + b[i + 1:]] >= n for i in range(len(b)) if len(b) > 2)


def plain_breaks(row, least, penalty):
    n = len(row)
    mean = Fraction(sum(row), n)
    price = penalty * math.log(n) * float(sum((x - mean) ** 2 for x in row) / n)

    def cost(cuts):
        parts = [row[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
        return float(sum(sum((x - Fraction(sum(p), len(p))) ** 2 for x in p) for p in parts)) + len(cuts) * price

    every = [c for k in range(n // least) for c in combinations(range(least, n - least + 1), k) if all(b - a >= least for a, b in zip(c, c[1:]))]
    best = min(map(cost, every))
    return list(min((c for c in every if cost(c) <= best + 1e-7), key=lambda c: (len(c), c)))


def test_breaks_match_brute_force():
    r = random.Random(6)
    rows = [[r.randrange(3) + (i >= a) * r.randrange(6) for i in range(15)] for a in range(3, 14) for _ in range(8)]
    rows += [[2] * 15, [0, 0, 0, 5, 5, 5, 0, 0, 0, 5, 5, 5, 0, 0, 0], [0] * 14 + [9]]
    assert breaks.best_breaks(np.array(rows, float), 3, 0.4) == [plain_breaks(row, 3, 0.4) for row in rows]


def test_planted_breaks_are_found_and_steady_sales_stay_quiet(spark):
    # Made-up sales: "up" doubles on day 100, "steady" never changes, "late" starts on day 150.
    daily = {"up": lambda d: 4 + 4 * (d >= 100) + d % 2, "steady": lambda d: 3 + d % 3, "late": lambda d: 5 * (d >= 150)}
    rows = [(m, d, k) for m, f in daily.items() for d in range(200) for k in range(f(d))]
    tx = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)] + [(0, *rows[0])], "txn_id long, merchant_id string, d int, k int").selectExpr(
        "txn_id", "merchant_id", "date_add(DATE'2016-01-01', d) AS txn_date")
    got = {(r.merchant_id, str(r.break_date), r.mean_before, r.mean_after) for r in breaks.merchant_sales_breaks(tx).collect()}
    assert got == {("up", "2016-04-10", 4.5, 8.5), ("late", "2016-05-30", 0.0, 5.0)}


def test_values_at_exact_ranks(spark):
    r = random.Random(1)
    for values in ([r.randrange(10**6) for _ in range(5000)], [1] * 900 + [2] * 100, [7], [3, 1, 2]):
        frame = spark.createDataFrame([(v,) for v in values], "v long")
        ordered = sorted(values)
        want = [ordered[-(-k * len(values) // 5) - 1] for k in range(1, 5)]
        assert scores.values_at_ranks(frame, ["v"], 5) == {"v": want}


def test_forecasts_use_earlier_months_only_and_beat_repeating_the_last(spark, sf_dir):
    tx = read_table(spark, sf_dir, "purchases")
    got = {(r.merchant_id, r.month): r for r in scores.merchant_sales_forecast(tx).collect()}
    earlier = {(r.merchant_id, r.month): r for r in scores.merchant_sales_forecast(tx.where("month < '201609'")).collect()}
    months = sorted({m for _, m in got})
    assert months == [f"2016{m:02}" for m in range(1, 13)] + ["201701"]
    both = [k for k in earlier if k in got]
    assert len(both) > 1000 and all(abs(earlier[k].forecast - got[k].forecast) < 1e-9 for k in both)
    counts = Counter((r.merchant_id, r.month) for r in tx.select("txn_id", "merchant_id", "month").distinct().collect())
    first = {}
    for merchant, month in sorted(counts, key=lambda k: k[1]):
        first.setdefault(merchant, month)
    assert set(got) == {(m, month) for m, start in first.items() for month in months if month > start}
    past = [k for k in got if k[1] <= "201612"]
    assert all(got[k].transactions == counts[k] for k in past) and all(got[k].transactions is None for k in got if k[1] == "201701")
    before = lambda month: "201512" if month == "201601" else f"{int(month) - 1}"
    off = sum(abs(got[k].forecast - counts[k]) for k in past)
    assert off <= 0.9 * sum(abs(counts[k[0], before(k[1])] - counts[k]) for k in past)
    assert abs(sum(got[k].forecast for k in past) / sum(counts[k] for k in past) - 1) < 0.1
