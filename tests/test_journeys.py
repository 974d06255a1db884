"""Reports on customers' histories over small made-up purchases, and with large keys cut into parts."""

import datetime
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.operators import history
from tillroll.plans import journeys


def purchases(spark, rows):
    """From (txn_id, customer, merchant, day, time, amount)."""
    day = datetime.date(2016, 1, 1)
    full = [(i, c, m, day + datetime.timedelta(d), t, None if a is None else Decimal(a)) for i, c, m, d, t, a in rows]
    return spark.createDataFrame(full, "txn_id long, customer_id string, merchant_id string, txn_date date, txn_time string, amount decimal(18,2)")


@pytest.mark.parametrize("hot_rows", [10**6, 20, 0])
def test_earlier_values_with_and_without_large_keys(spark, hot_rows):
    r = random.Random(3)
    rows = [(r.choice("aaaaabcd"), r.randrange(12), i, r.choice([None, None, i])) for i in range(400)]
    want = {i: max(((d2, i2, v2) for k2, d2, i2, v2 in rows if k2 == k and (d2, i2) < (d, i) and v2 is not None), default=(0, 0, None))[2] for k, d, i, _ in rows}
    frame = spark.createDataFrame(rows, "k string, day int, id int, v int")
    got = history.earlier_values(frame, ["k"], ["day", "id"], {"last": F.col("v")}, hot_rows)
    assert got.columns == ["k", "day", "id", "v", "last"]
    assert {x["id"]: x["last"] for x in got.collect()} == want


def test_refunds_of_one_customer(spark):
    rows = [(1, "c", "m", 0, "101500", 50), (2, "c", "m", 1, None, 20), (3, "c", "m", 2, "93015", 20), (4, "c", "m", 2, "093015", -20),
            (5, "c", "m", 3, "100000", -30), (6, "c", "m", 3, "100000", -60), (7, "c", "n", 3, "100000", -1), (8, "null", "m", 4, "100000", -1),
            (9, "c", "m", 366, "100000", -50), (10, "c", "m", 365, "100000", -50), (11, "c", "m", 367, None, None), (12, "c", "m", 400, "1", 0)]
    got = {r.refund_id: (r.purchase_id, r.days_between) for r in journeys.refund_matches(purchases(spark, rows + rows[:4])).collect()}
    assert got == {4: (3, 0), 5: (1, 3), 6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None), 10: (1, 365)}


def test_many_refunds_of_one_customer_match_brute_force(spark):
    r = random.Random(9)
    rows = [(i, r.choice("cd"), "m", r.randrange(700), f"{r.randrange(24):02}0000", r.choice([1, 1, 1, -1]) * r.randrange(1, 60)) for i in range(500)]
    key = lambda x: (x[3], x[4], x[0])
    want = {}
    for x in (x for x in rows if x[5] < 0):
        fits = [y for y in rows if y[1] == x[1] and y[5] >= -x[5] and key(y) < key(x) and x[3] - y[3] <= 365]
        want[x[0]] = max(fits, key=key)[0] if fits else None
    assert {x.refund_id: x.purchase_id for x in journeys.refund_matches(purchases(spark, rows)).collect()} == want


def test_trips_run_over_midnight_and_year_ends(spark):
    rows = [(1, "c", "m", -1, "230000", 5), (2, "c", "n", 0, "45959", 7), (3, "c", "m", 0, "105958", None), (4, "c", "m", 0, "165958", 1),
            (5, "c", "m", 0, "250000", 1), (6, "c", "m", 0, None, 1), (7, "null", "m", 0, "010000", 1)]
    got = journeys.shopping_trips(purchases(spark, rows + rows[:1])).select(
        F.date_format("trip_start", "MM-dd HH:mm:ss"), F.date_format("trip_end", "MM-dd HH:mm:ss"), "purchases", "merchants", "total_amount")
    assert_same_rows(got.collect(), [("12-31 23:00:00", "01-01 10:59:58", 3, 2, 12.0), ("01-01 16:59:58", "01-01 16:59:58", 1, 1, 1.0)])


@pytest.mark.parametrize("merchants", [1, 12])
def test_flow_rank_solves_its_equations(spark, merchants):
    r = random.Random(merchants)
    rows = [(i, f"c{r.randrange(30)}", f"m{int(r.random() ** 2 * merchants)}", r.randrange(9), None, 1) for i in range(200)]
    rows += [(1000, "x", "m0", 0, None, 1), (1001, "x", "end", 1, None, 1), (1002, "y", "alone", 1, None, 1)]
    names = sorted({x[2] for x in rows})
    n, flow = len(names), np.zeros((len(names),) * 2)
    last = {}
    for _, c, m, _, _, _ in sorted(rows, key=lambda x: (x[3], x[0])):
        if last.get(c, m) != m:
            flow[names.index(last[c]), names.index(m)] += 1
        last[c] = m
    out = flow.sum(1)
    steps = np.where(out[:, None] > 0, flow / np.maximum(out, 1)[:, None], 1 / n)
    score = np.linalg.solve(np.eye(n) - 0.85 * steps.T, np.full(n, 0.15 / n))
    got = {x.merchant_id: x for x in journeys.merchant_flow_rank(purchases(spark, rows)).collect()}
    assert sorted(got) == names and abs(sum(x.score for x in got.values()) - 1) < 1e-9
    for i, m in enumerate(names):
        assert (got[m].moves_in, got[m].moves_out) == (flow[:, i].sum(), out[i])
        assert abs(got[m].score - score[i]) < 1e-4 * score[i]
