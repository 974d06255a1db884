"""Identities between reports, independence from partitioning, and
property-based checks of the scalar building blocks."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll import jobs
from tillroll import request as R
from tillroll.functions.months import shift_month
from tillroll.plans import kpi, recurrence, segments
from tillroll.schema import TSV_POSITIONS
from tillroll.sources.tables import read_table
from tillroll.sources.tsv import scan_tsv


@pytest.fixture(scope="module")
def tx(spark, sf_dir):
    return read_table(spark, sf_dir, "purchases")


@pytest.fixture(scope="module")
def lines(spark, sf_dir):
    return scan_tsv(read_table(spark, sf_dir, "purchase_tsv")).good


def test_known_districts_are_the_spend_report_without_unknowns(tx):
    origin = kpi.customer_origin(tx, R.MERCHANTS, R.CATEGORY, R.YEAR)
    spend = kpi.customer_spend(tx, R.MERCHANTS, R.CATEGORY, R.YEAR)
    known_spend = spend.where(F.col("customer_district").isNotNull() & (F.col("customer_district") != "null"))
    assert_same_rows(origin.collect(), known_spend.collect())


def test_monthly_totals_add_up_to_period_totals(lines):
    monthly = segments.segment_monthly_total(lines, ["sex"], R.MERCHANTS, R.START, R.END)
    summed = monthly.groupBy("sex").agg(F.sum("total_amount").alias("total_amount"))
    period = segments.segment_period_total(lines, ["sex"], R.MERCHANTS, R.START, R.END)
    assert_same_rows(summed.collect(), period.collect(), digits=2)


def test_dashboard_total_set_is_the_merchant_month_report(spark, small_dir):
    dash = jobs.segment_kpi_dashboard(spark, small_dir).where(F.col("segment_set") == "")
    plain = kpi.kpi_report(read_table(spark, small_dir, "purchases"), ["merchant_id", "month"])
    assert_same_rows(dash.select(*plain.columns).collect(), plain.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(tx, lines, parts):
    a = kpi.business_kpis(tx, R.MERCHANTS, R.START, R.END, ["sex", "age_band"])
    b = kpi.business_kpis(tx.repartition(parts), R.MERCHANTS, R.START, R.END, ["sex", "age_band"])
    assert_same_rows(a.collect(), b.collect())
    c = recurrence.visit_frequency(lines, R.MERCHANTS, R.ANCHOR, R.HORIZONS)
    d = recurrence.visit_frequency(lines.repartition(parts), R.MERCHANTS, R.ANCHOR, R.HORIZONS)
    assert_same_rows(c.collect(), d.collect())


@pytest.mark.parametrize("report", [kpi.customer_spend, kpi.customer_person_type])
def test_named_reports_sort_on_request(tx, report):
    rows = [tuple(r[:2]) for r in report(tx, R.MERCHANTS, R.CATEGORY, R.YEAR, sort=True).collect()]
    assert rows and rows == sorted(rows, key=lambda r: (r[0], r[1] is not None, (r[1] or "").encode()))


def _python_shift(month: str, n: int) -> str:
    y, m = int(month[:4]), int(month[4:])
    idx = y * 12 + m - 1 + n
    return f"{idx // 12:04d}{idx % 12 + 1:02d}"


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 1)), st.integers(-60, 60))
def test_month_shift_matches_calendar(spark, day, n):
    month = day.strftime("%Y%m")
    got = spark.range(1).select(shift_month(F.lit(month), n)).first()[0]
    assert got == _python_shift(month, n)
    expected = dt.date(day.year, day.month, 1)
    for _ in range(abs(n)):
        if n > 0:
            expected = (expected + dt.timedelta(days=32)).replace(day=1)
        else:
            expected = (expected - dt.timedelta(days=1)).replace(day=1)
    assert got == expected.strftime("%Y%m")


# Field values made up for the test: any text without tabs or line breaks.
FIELD = st.text(alphabet=st.characters(blacklist_characters="\t\r\n", blacklist_categories=("Cs",)), max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(FIELD, st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False),
                          st.sampled_from(["201501", "201612"]), FIELD), min_size=1, max_size=20))
def test_raw_lines_round_trip(spark, rows):
    lines = []
    for i, (merchant, amount, month, sex) in enumerate(rows):
        fields = ["\\N"] * 58
        fields[TSV_POSITIONS["merchant_id"]] = merchant
        fields[TSV_POSITIONS["amount"]] = f"{amount:.2f}"
        fields[TSV_POSITIONS["month"]] = month
        fields[TSV_POSITIONS["sex"]] = sex
        lines.append((i, "\t".join(fields)))
    good = scan_tsv(spark.createDataFrame(lines, "line_id long, line string")).good
    got = sorted((r["line_id"], r["merchant_id"], r["amount"], r["month"], r["sex"]) for r in good.collect())
    want = [(i, None if m == "\\N" else m, Decimal(f"{a:.2f}"), mo, None if s == "\\N" else s)
            for i, (m, a, mo, s) in enumerate(rows)]
    assert got == want
