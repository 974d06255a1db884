"""Hand-worked cases on a nine-row table that separate the subtle behaviours."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.functions.bands import visit_band
from tillroll.functions.months import window_start
from tillroll.functions.predicates import known
from tillroll.operators import relational
from tillroll.plans import kpi, recurrence, segments

# A nine-row table made up for the test: merchants, customers and amounts are invented.
SCHEMA = ("tax_id string, merchant_id string, customer_id string, month string, amount decimal(18,2), "
          "category string, sex string, customer_district string")
ROWS = [
    ("T1", "101", "c1", "201701", Decimal("10.00"), "FOOD", "F", "D1"),
    ("T1", "101", "c1", "201701", Decimal("30.00"), "FOOD", "F", "D1"),
    ("T1", "101", "c2", "201701", Decimal("20.00"), None, "F", "D2"),
    ("T1", "101", "c3", "201701", Decimal("40.00"), "FOOD", "M", "D2"),
    ("T1", "101", "c1", "201702", Decimal("100.00"), "FOOD", "F", "D1"),
    ("T1", "101", None, "201702", Decimal("5.00"), "FOOD", "M", None),
    ("T1", "101", "c4", "201702", Decimal("7.00"), "FOOD", None, "D1"),
    ("T2", "10", "c5", "201701", Decimal("1000.00"), "FOOD", "M", "D3"),
    ("T1", "101", "c1", "201611", Decimal("50.00"), "FOOD", "F", "D1"),
]


@pytest.fixture(scope="module")
def tx(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_kpi_by_sex(tx):
    out = kpi.business_one_segment(tx, ["101"], "201701", "201702", "sex")
    assert_same_rows(out.collect(), [
        ("201701", "F", 2, 3, 20.0, 60.0, 30.0, 1.0),
        ("201701", "M", 1, 1, 40.0, 40.0, 40.0, 1.0),
        ("201702", "F", 1, 1, 100.0, 100.0, 100.0, 1.0),
        ("201702", "M", 0, 1, 5.0, 5.0, None, None),
    ])


def test_counts_exact_and_substring(tx):
    exact = segments.segment_counts(tx, ["sex"], ["101"], "201701", "201702")
    assert_same_rows(exact.collect(), [("F", 4), ("M", 2)])
    sub = segments.segment_counts(tx, ["sex"], ["101"], "201701", "201702", match="substring")
    assert_same_rows(sub.collect(), [("F", 4), ("M", 3)])


def test_period_mean_and_total(tx):
    mean = segments.segment_period_average(tx, ["sex"], ["101"], "201701", "201702")
    assert_same_rows(mean.collect(), [("F", 40.0), ("M", 22.5)])
    total = segments.segment_period_total(tx, ["sex"], ["101"], "201701", "201702")
    assert_same_rows(total.collect(), [("F", 160.0), ("M", 45.0)])


def test_unknown_district_kept_or_dropped(tx):
    origin = kpi.customer_origin(tx, ["101"], "FOOD", "2017")
    spend = kpi.customer_spend(tx, ["101"], "FOOD", "2017")
    assert origin.count() == 3
    assert spend.count() == 4


def test_visit_frequency_default_windows(tx):
    out = recurrence.visit_frequency(tx, ["101"], "201702", [1, 3])
    assert_same_rows(out.select("label", "groups").collect(), [("1M-01", 3), ("3M-01", 6), ("3M-02", 1)])


def test_visit_frequency_exact_months_whole_window(tx):
    out = recurrence.visit_frequency(tx, ["101"], "201702", [1, 3], exact_months=True, per_month=False)
    assert_same_rows(out.select("label", "groups").collect(), [("1M-01", 3), ("3M-01", 4), ("3M-03", 1)])


def test_all_anchors_agree_with_single_anchor(tx):
    every = recurrence.visit_frequency_all_anchors(tx.where(F.col("merchant_id") == "101"), [1, 3])
    at = every.where(F.col("anchor") == "201702").select("horizon", "band", "groups")
    single = recurrence.visit_frequency(tx, ["101"], "201702", [1, 3]).select("horizon", "band", "groups")
    assert_same_rows(at.collect(), single.collect())


def test_band_edges(spark):
    visits = [1, 2, 3, 5, 6, 10, 11, 20, 21]
    df = spark.createDataFrame([(v,) for v in visits], "v int")
    got = [r[0] for r in df.select(visit_band("v")).collect()]
    assert got == ["01", "02", "03", "03", "04", "04", "05", "05", "06"]


def test_window_starts_cross_years(spark):
    row = spark.range(1).select(*[window_start("201512", h).alias(f"h{h}") for h in (1, 3, 6, 12, 24)]).first()
    assert list(row) == ["201512", "201509", "201506", "201412", "201312"]


def test_known_marker(spark):
    df = spark.createDataFrame([("null",), (None,), ("NULL",), ("",), ("F",)], "sex string")
    assert sorted(r[0] for r in df.where(known("sex")).collect()) == ["", "F", "NULL"]


def test_subtract_keeps_left_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r[0] for r in relational.subtract_rows(left, right).collect()) == [1, 1]


def test_segment_list_validation(tx):
    with pytest.raises(ValueError):
        kpi.business_kpis(tx, ["101"], "201701", "201702", [])
    with pytest.raises(ValueError):
        kpi.business_kpis(tx, ["101"], "201701", "201702", ["sex", "sex"])
    with pytest.raises(ValueError):
        kpi.business_kpis(tx, ["101"], "201701", "201702", ["shoe_size"])
