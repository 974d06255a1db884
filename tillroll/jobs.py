"""Ready-to-run jobs: each takes a session and a folder of Parquet tables
(``<data_dir>/<table>.parquet``) and returns the report as a lazy DataFrame.

The jobs answer the standard request of :mod:`tillroll.request`.  Jobs over
the catalog form register ``purchases`` (and friends) in the session catalog
and read them by name; jobs over raw deliveries parse ``purchase_tsv`` lines
by field position.  Jobs that write (exports, loads, merges) put their output
under the shared checkpoint folder and return a DataFrame over what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import request as R
from tillroll.functions.predicates import known, merchant_filter
from tillroll.operators import completion, relational, upsert
from tillroll.plans import (approx, breaks, bundles, cleaning, customer_days, dashboard, journeys, kpi, loyalty, partners, recurrence,
                            report_pack, restatement, scores, sector)
from tillroll.plans import lines as relational_lines
from tillroll.plans import merchants as merchants_plan
from tillroll.plans import segments as segments_plan
from tillroll.schema import TSV_POSITIONS
from tillroll.session import lasting_dir, new_work_dir
from tillroll.sinks import exports, tsv_load
from tillroll.sources import catalog as catalog_source
from tillroll.sources import concepts as concepts_source
from tillroll.sources import json_lines as json_source
from tillroll.sources.concepts import concept_positions, parse_concepts
from tillroll.sources.tables import read_table, register_tables, table_path
from tillroll.sources import tsv as tsv_source
from tillroll.sources.tsv import GOOD_TSV_LINES_SQL


CONTAINS_TEXT = "CA\u00d1A"   # 'CAÑA' in composed (NFC) form
PREFIX_TEXT = "1000000"


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    register_tables(spark, data_dir, ["purchases"])
    return spark.table("purchases")


# --- business, sector and customer KPIs (catalog form) ---------------------------------

def business_one_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard merchants by sex."""
    return kpi.business_one_segment(_purchases(spark, data_dir), R.MERCHANTS, R.START, R.END, "sex")


def business_two_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard merchants by sex and income band."""
    return kpi.business_two_segments(_purchases(spark, data_dir), R.MERCHANTS, R.START, R.END,
                                     ["sex", "income_band"])


def business_three_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard merchants by sex, income band and age band."""
    return kpi.business_three_segments(_purchases(spark, data_dir), R.MERCHANTS, R.START, R.END,
                                       ["sex", "income_band", "age_band"])


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard merchants by four segments named at call time."""
    return kpi.business_kpis(_purchases(spark, data_dir), R.MERCHANTS, R.START, R.END,
                             list(kpi.BUSINESS_KPIS_SEGMENTS))


def business_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs of the standard merchants for the year by hour of day."""
    return kpi.business_hourly(_purchases(spark, data_dir), R.MERCHANTS, R.YEAR)


def category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard category for the year."""
    return kpi.category_monthly(_purchases(spark, data_dir), R.CATEGORY, R.YEAR)


def category_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard category by merchant region, all months."""
    return kpi.category_by_region(_purchases(spark, data_dir), R.CATEGORY)


def category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs of the standard category for the standard month."""
    return kpi.category_daily(_purchases(spark, data_dir), R.CATEGORY, R.MONTH)


def region_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard category in the standard region."""
    return kpi.region_category_monthly(_purchases(spark, data_dir), R.REGION, R.CATEGORY, R.YEAR)


def region_category_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard category in the standard region by merchant district."""
    return kpi.region_category_by_district(_purchases(spark, data_dir), R.REGION, R.CATEGORY, R.YEAR)


def region_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs of the standard category in the standard region for the standard month."""
    return kpi.region_category_daily(_purchases(spark, data_dir), R.REGION, R.CATEGORY, R.MONTH)


def customer_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard merchants and category by customer district."""
    return kpi.customer_origin(_purchases(spark, data_dir), R.MERCHANTS, R.CATEGORY, R.YEAR)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """As customer_origin with unknown districts kept."""
    return kpi.customer_spend(_purchases(spark, data_dir), R.MERCHANTS, R.CATEGORY, R.YEAR)


def customer_person_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard merchants and category by person type."""
    return kpi.customer_person_type(_purchases(spark, data_dir), R.MERCHANTS, R.CATEGORY, R.YEAR)


def customer_person_type_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs of the standard merchants, all categories, by person type."""
    return kpi.customer_person_type_all(_purchases(spark, data_dir), R.MERCHANTS, R.YEAR)


# --- customer segment reports (raw delivered lines) -----------------------------------

def _tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsv_source.scan_tsv(read_table(spark, data_dir, "purchase_tsv")).good


def _segments(spark, data_dir, segments, measure, monthly) -> DataFrame:
    return segments_plan.segment_report(_tsv(spark, data_dir), segments, measure, monthly,
                                        R.MERCHANTS, R.START, R.END)


def sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the standard merchants per customer sex."""
    return _segments(spark, data_dir, ["sex"], "count", False)


def age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the standard merchants per age band."""
    return _segments(spark, data_dir, ["age_band"], "count", False)


def income_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the standard merchants per income band."""
    return _segments(spark, data_dir, ["income_band"], "count", False)


def digital_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the standard merchants per digital profile."""
    return _segments(spark, data_dir, ["digital_profile"], "count", False)


def sex_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per customer sex."""
    return _segments(spark, data_dir, ["sex"], "total", True)


def age_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per age band."""
    return _segments(spark, data_dir, ["age_band"], "total", True)


def income_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per income band."""
    return _segments(spark, data_dir, ["income_band"], "total", True)


def digital_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per digital profile."""
    return _segments(spark, data_dir, ["digital_profile"], "total", True)


def sex_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean amount per customer sex."""
    return _segments(spark, data_dir, ["sex"], "average", True)


def age_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean amount per age band."""
    return _segments(spark, data_dir, ["age_band"], "average", True)


def income_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean amount per income band."""
    return _segments(spark, data_dir, ["income_band"], "average", True)


def digital_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean amount per digital profile."""
    return _segments(spark, data_dir, ["digital_profile"], "average", True)


def income_period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per income band over the whole year."""
    return _segments(spark, data_dir, ["income_band"], "average", False)


def digital_period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per digital profile over the whole year."""
    return _segments(spark, data_dir, ["digital_profile"], "average", False)


def sex_period_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per sex over the whole year."""
    return _segments(spark, data_dir, ["sex"], "total", False)


def age_period_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per age band over the whole year."""
    return _segments(spark, data_dir, ["age_band"], "total", False)


def _concept_rows(spark: SparkSession, data_dir: str, concepts: str) -> DataFrame:
    """Lines with the segment columns named in ``concepts`` resolved through the
    segment registry, plus the amount."""
    lines = read_table(spark, data_dir, "purchase_tsv")
    domain = read_table(spark, data_dir, "segment_domain")
    positions = {"merchant_id": TSV_POSITIONS["merchant_id"], "amount": TSV_POSITIONS["amount"],
                 "month": TSV_POSITIONS["month"]}
    positions.update(concept_positions(domain, concepts))
    return tsv_source.scan_tsv(lines, positions).good


def _cross(spark, data_dir, concepts: str, measure: str) -> DataFrame:
    return segments_plan.segment_report(_concept_rows(spark, data_dir, concepts), parse_concepts(concepts),
                                        measure, True, R.MERCHANTS, R.START, R.END)


def cross2_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transactions per sex and income band, concepts named at call time."""
    return _cross(spark, data_dir, "sex income_band", "count")


def cross3_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transactions per sex, income band and age band."""
    return _cross(spark, data_dir, "sex income_band age_band", "count")


def cross2_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per income band and digital profile."""
    return _cross(spark, data_dir, "income_band digital_profile", "total")


def cross3_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per sex, income band and digital profile."""
    return _cross(spark, data_dir, "sex income_band digital_profile", "total")


def cross2_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean amount per sex and age band."""
    return _cross(spark, data_dir, "sex age_band", "average")


def cross3_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean amount per age band, income band and digital profile."""
    return _cross(spark, data_dir, "age_band income_band digital_profile", "average")


def empty_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-band counts of the standard merchants for 2017, or one
    ``('Empty', 0)`` row when there are none."""
    rows = _tsv(spark, data_dir).where(
        segments_plan.segment_condition(["income_band"], R.MERCHANTS, "201701", "201712"))
    report = segments_plan.segment_report(rows, ["income_band"], "count", False, R.MERCHANTS, "201701", "201712")
    return completion.empty_placeholder(report, "income_band", "transactions", evidence=rows)


def fill_missing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per income band with zero rows for expected bands a month lacks."""
    report = segments_plan.segment_monthly_total(_tsv(spark, data_dir), ["income_band"],
                                                 R.MERCHANTS, R.START, R.END)
    domain = read_table(spark, data_dir, "segment_domain")
    return completion.fill_missing_segments(report, "income_band", domain, "total_amount")


def domain_cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of the data paired with every expected income band."""
    months = _purchases(spark, data_dir).select("month").distinct()
    domain = read_table(spark, data_dir, "segment_domain")
    return completion.pair_with_domain(months, domain, "income_band")


# --- per-merchant reports (raw delivered lines) ----------------------------------------

def merchant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per merchant over every good line."""
    return merchants_plan.merchant_sales(_tsv(spark, data_dir))


def merchant_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant id and amount of every line whose merchant id contains the busiest outlet's id."""
    return merchants_plan.merchant_sales_detail(_tsv(spark, data_dir), R.MERCHANTS[0])


def merchant_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per merchant, a missing customer counted as one."""
    return merchants_plan.merchant_unique_customers(_tsv(spark, data_dir))


def merchant_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per merchant and customer."""
    return merchants_plan.merchant_customer_transactions(_tsv(spark, data_dir))


def merchant_visit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per distinct customer for each merchant."""
    return merchants_plan.merchant_visit_rate(_tsv(spark, data_dir))


def merchant_digital_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per merchant and digital-use code."""
    return merchants_plan.merchant_digital_mix(_tsv(spark, data_dir))


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard row per merchant."""
    return merchants_plan.merchant_profile(_tsv(spark, data_dir))


# --- customer recurrence (raw delivered lines) -----------------------------------------

def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good line tagged with every standard look-back window holding it."""
    return recurrence.lookback_windows(_tsv(spark, data_dir), R.ANCHOR, R.HORIZONS)


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-frequency histogram of the standard merchants for the standard horizons."""
    return recurrence.visit_frequency(_tsv(spark, data_dir), R.MERCHANTS, R.ANCHOR, R.HORIZONS)


def visit_frequency_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-frequency histogram of every merchant at the standard anchor and horizons."""
    return recurrence.visit_frequency_by_merchant(_tsv(spark, data_dir), R.ANCHOR, R.HORIZONS)


def merchant_vs_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's monthly sales, transactions and customers beside its category's."""
    return sector.merchant_vs_sector(_purchases(spark, data_dir))


def merchant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and lost customers of every merchant and month."""
    return loyalty.merchant_retention(_purchases(spark, data_dir))


def customer_wallet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of its customers' yearly spending in its category each merchant wins."""
    return loyalty.customer_wallet_share(_purchases(spark, data_dir))


def shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every merchant, the ten others that share most of its customers."""
    return partners.shared_customers(_purchases(spark, data_dir))


def visit_frequency_all_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-frequency histogram for every month as anchor, all merchants."""
    return recurrence.visit_frequency_all_anchors(_tsv(spark, data_dir), R.ALL_ANCHOR_HORIZONS)


# --- raw-line scans ------------------------------------------------------------------------

def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed good lines of the raw delivery."""
    return _tsv(spark, data_dir)


def scan_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines with merchant, month and the concepts 'income_band digital_profile'."""
    lines = read_table(spark, data_dir, "purchase_tsv")
    domain = read_table(spark, data_dir, "segment_domain")
    return concepts_source.scan_concepts(lines, domain, "income_band digital_profile")


def filter_merchant_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines whose merchant id occurs inside one of two requested ids."""
    tx = _tsv(spark, data_dir)
    return (tx.where(merchant_filter([R.MERCHANTS[0], "1000000012"], match="substring"))
            .select("line_id", "merchant_id", "amount"))


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and offset columns from numeric fields of each good line."""
    lines = read_table(spark, data_dir, "purchase_tsv")
    good = tsv_source.scan_tsv(lines, {"amount": TSV_POSITIONS["amount"], "fee": 13, "installments": 10}).good
    return relational_lines.derived_columns(good)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee records from JSON lines; invalid lines set aside."""
    return json_source.scan_json(read_table(spark, data_dir, "staff_json")).good


def explode_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per character of each valid employee name."""
    staff = json_source.scan_json(read_table(spark, data_dir, "staff_json")).good
    return relational.explode_characters(staff, "name", ["line_id"])


# --- table work on the catalog form ----------------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids with the merchant id repeated and a nested profile."""
    return relational.project_columns(_purchases(spark, data_dir))


def filter_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose sex is known."""
    return _purchases(spark, data_dir).where(known("sex")).select("txn_id", "sex")


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose customer district contains 'CAÑA' (case-sensitive)."""
    return (_purchases(spark, data_dir).where(F.col("customer_district").contains(CONTAINS_TEXT))
            .select("txn_id", "customer_district"))


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose merchant id starts with '1000000'."""
    return (_purchases(spark, data_dir).where(F.col("merchant_id").startswith(PREFIX_TEXT))
            .select("txn_id", "merchant_id"))


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid-sized tickets of women or high earners outside supermarkets."""
    tx = _purchases(spark, data_dir)
    cond = (F.col("amount").between(F.lit(100).cast("decimal(18,2)"), F.lit(500).cast("decimal(18,2)"))
            & ((F.col("sex") == "F") | F.col("income_band").isin("HIGH", "VERY HIGH"))
            & (F.col("category") != R.CATEGORY))
    return tx.where(cond).select("txn_id", "amount", "sex", "income_band", "category")


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1000 transactions by id and load time."""
    tx = _purchases(spark, data_dir).select("txn_id", "merchant_id", "amount", "month", "loaded_at")
    return relational.limit_rows(tx, 1000, ["txn_id", "loaded_at"])


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of the transaction rows."""
    sample = relational.sample_rows(read_table(spark, data_dir, "purchases"), 0.01, 7)
    return sample.select("txn_id", "merchant_id", "customer_id", "amount", "month", "category")


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of female and of male customers, in one pass."""
    return relational.conditional_counts(
        _purchases(spark, data_dir), {"female": F.col("sex") == "F", "male": F.col("sex") == "M"})


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount per company tax id."""
    return relational.sum_by_key(_purchases(spark, data_dir), ["tax_id"], "amount")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category and merchant region."""
    return relational.count_by_key(_purchases(spark, data_dir), ["category", "merchant_region"])


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all transaction amounts."""
    return relational.global_sum(_purchases(spark, data_dir), "amount")


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount per known customer as a sorted list."""
    tx = _purchases(spark, data_dir).where(known("customer_id"))
    return relational.collect_by_key(tx, "customer_id", "amount", "amounts")


def customer_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each known customer paid which amount: what the sorted lists of
    ``collect_by_key`` hold, without a value that grows with a customer's history."""
    tx = _purchases(spark, data_dir).where(known("customer_id"))
    return relational.count_by_key(tx, ["customer_id", "amount"])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table without repeated rows."""
    return relational.distinct_rows(_purchases(spark, data_dir))


def _resend(spark: SparkSession, data_dir: str) -> DataFrame:
    register_tables(spark, data_dir, ["purchase_resend"])
    return spark.table("purchase_resend")


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each re-delivered transaction paired with the loaded rows of the same id."""
    resent = _resend(spark, data_dir).select("txn_id", F.col("amount").alias("amount_resent"))
    loaded = _purchases(spark, data_dir).select("txn_id", F.col("amount").alias("amount_loaded"))
    return relational.inner_join(resent, loaded, "txn_id").select("txn_id", "amount_loaded", "amount_resent")


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction id, the amounts held by the loaded and re-delivered tables."""
    return relational.cogroup(_purchases(spark, data_dir), _resend(spark, data_dir), "txn_id", "amount",
                              ("loaded", "resent"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and re-delivered transactions together, duplicates kept."""
    cols = ["txn_id", "amount", "loaded_at"]
    return relational.union_all(
        _purchases(spark, data_dir).select(F.lit("loaded").alias("source"), *cols),
        _resend(spark, data_dir).select(F.lit("resent").alias("source"), *cols))


def intersect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows present in both tables."""
    both = relational.intersect_rows(_resend(spark, data_dir), _purchases(spark, data_dir), narrow_by="txn_id")
    return both.select("txn_id", "amount", "loaded_at")


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered rows not already loaded, whole rows compared."""
    rest = relational.subtract_rows(_resend(spark, data_dir), _purchases(spark, data_dir), narrow_by="txn_id")
    return rest.select("txn_id", "amount", "loaded_at")


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchant and category pairs, through SQL on a named view."""
    relational.register_view(read_table(spark, data_dir, "purchases"), "transactions")
    return spark.sql("SELECT DISTINCT merchant_id, category FROM transactions")


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog table for the standard year, rows with a category."""
    register_tables(spark, data_dir, ["purchases"])
    return catalog_source.scan_catalog(spark, "purchases", R.START, R.END, require_category=True)


# --- Expected results as SQL (DuckDB dialect) for the compositions above ------------------------------

SCAN_CONCEPTS_SQL = GOOD_TSV_LINES_SQL + """
SELECT line_id, merchant_id, month, income_band, digital_profile FROM tsv_good
"""
FILTER_MERCHANT_SUBSTRING_SQL = GOOD_TSV_LINES_SQL + f"""
SELECT line_id, merchant_id, amount FROM tsv_good
WHERE contains('{R.MERCHANTS[0]}', merchant_id) OR contains('1000000012', merchant_id)
"""


# --- portal precomputation and estimates --------------------------------------------------

def segment_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-measure KPIs for every merchant, month and segment combination."""
    return dashboard.segment_kpi_dashboard(_purchases(spark, data_dir))


def approx_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with exact transactions per merchant and month."""
    return approx.approx_customers_monthly(_purchases(spark, data_dir))


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the daily summaries of the transactions in ``data_dir`` are kept: the first
    job builds them, later ones, also of other applications, only add new files."""
    return lasting_dir(spark, f"{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def _sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _store(spark, data_dir, "customer-sketches")
    approx.update_sketch_store(spark, table_path(data_dir, "purchases"), path)
    return approx.read_sketch_store(spark, path)


def customer_sketches_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily customer sketches per merchant and category."""
    return _sketches(spark, data_dir).select(
        "merchant_id", "category", "month", "txn_date", "transactions", "customer_sketch")


def approx_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per merchant and month, from the stored daily
    sketches instead of the transactions."""
    return approx.customers_from_sketches(_sketches(spark, data_dir), ["merchant_id", "month"])


def category_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per category and quarter, from the stored daily
    sketches."""
    return approx.category_customers(_sketches(spark, data_dir))


def customers_kept_between_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers of every merchant who came in both of two quarters, for every
    pair of quarters, from the stored daily sketches."""
    return approx.customers_kept_between_quarters(_sketches(spark, data_dir))


def customers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers per category and age band in the standard periods, from
    stored days."""
    path = _store(spark, data_dir, "customer-days")
    customer_days.update_customer_days(spark, table_path(data_dir, "purchases"), path)
    return customer_days.customers_in_periods(customer_days.read_customer_days(spark, path), R.PERIODS, ["category", "age_band"])


# --- customers' histories ---------------------------------------------------------------------

def customer_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its customer's segments as known at that time."""
    return journeys.customer_profile_as_of(_purchases(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund with the purchase it most likely takes back."""
    return journeys.refund_matches(_purchases(spark, data_dir))


def shopping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's purchases joined into shopping trips."""
    return journeys.shopping_trips(_purchases(spark, data_dir))


def merchant_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants scored by the customers that come to them from other merchants."""
    return journeys.merchant_flow_rank(_purchases(spark, data_dir))


# --- patterns, scores and forecasts --------------------------------------------------------

def merchant_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All groups of merchants that at least 1% of the customers have in common."""
    return bundles.merchant_bundles(_purchases(spark, data_dir))


def merchant_sales_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which merchants' daily transactions changed lastingly."""
    return breaks.merchant_sales_breaks(_purchases(spark, data_dir))


def merchant_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected transactions of every merchant for a past year and the coming month."""
    return scores.merchant_sales_forecast(_purchases(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers rated by how recently, how often and for how much they buy."""
    return scores.customer_value_scores(_purchases(spark, data_dir))


def implausible_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions more than 100 times above what their merchant usually takes."""
    return scores.implausible_amounts(_purchases(spark, data_dir))


# --- exports and loads (write under the shared checkpoint folder) -----------------------------

def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sex transaction counts written as JSON lines; returns the written lines."""
    report = segments_plan.segment_report(_tsv(spark, data_dir), ["sex"], "count", False,
                                          R.MERCHANTS, R.START, R.END, sort=False)
    out = new_work_dir(spark, "export-json")
    exports.write_json_lines(report, out)
    return spark.read.text(out).select(F.col("value").alias("json"))


def export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest outlet's December 2016 transactions as tab-separated text."""
    rows = _purchases(spark, data_dir).where(
        (F.col("merchant_id") == R.MERCHANTS[0]) & (F.col("month") == R.END))
    out = new_work_dir(spark, "export-text")
    exports.write_tsv_text(rows, EXPORT_TEXT_COLUMNS, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


EXPORT_TEXT_COLUMNS = ("txn_id", "merchant_id", "customer_id", "amount", "month", "category")

_SEGMENT_EXPORTS = (
    ("counts", False, "transactions", "bigint"),
    ("monthly_total", True, "total_amount", "double"),
    ("monthly_average", True, "avg_amount", "double"),
)


def segment_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sex count, monthly total and monthly mean written as JSON lines, one
    folder per report; returns the three reports read back in one table."""
    bundle = segments_plan.segment_report_bundle(_tsv(spark, data_dir), ["sex"], R.MERCHANTS, R.START, R.END)
    root = new_work_dir(spark, "segment-export")
    parts = []
    for name, monthly, column, kind in _SEGMENT_EXPORTS:
        folder = f"{root}/{name}"
        exports.write_json_lines(bundle[name], folder)
        schema = ("month string, " if monthly else "") + f"sex string, {column} {kind}"
        back = exports.read_json_lines(spark, folder, schema)
        month = F.col("month") if monthly else F.lit(None).cast("string")
        parts.append(back.select(F.lit(name).alias("report"), month.alias("month"), "sex",
                                 F.col(column).cast("double").alias("value")))
    bundle["base"].unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sorted_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard merchants' hourly, district and person-type KPIs of the year, written
    in sorted order; returns the written reports in one table."""
    path = new_work_dir(spark, "report-pack")
    report_pack.write_report_pack(_purchases(spark, data_dir), R.MERCHANTS, R.CATEGORY, R.YEAR, path)
    return report_pack.read_report_pack(spark, path)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned transaction table, written in month folders."""
    path = new_work_dir(spark, "clean")
    cleaning.store_clean(_purchases(spark, data_dir), path)
    return cleaning.read_clean(spark, path)


def tsv_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into a month-partitioned typed table with a quarantine,
    then report good and bad lines and amounts per delivered file."""
    tables = tsv_load.LoadTables.under(new_work_dir(spark, "tsv-load"))
    tsv_load.load_lines(read_table(spark, data_dir, "purchase_tsv"), tables)
    return tsv_load.file_report(spark, tables)


def resend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the re-delivery into a keyed copy of the transaction table."""
    path = new_work_dir(spark, "upsert-target")
    upsert.create_table(_purchases(spark, data_dir), path, "txn_id", "loaded_at")
    upsert.upsert(spark, path, _resend(spark, data_dir), "txn_id", "loaded_at")
    return upsert.read_table(spark, path).select("txn_id", "amount", "loaded_at", "source")


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly merchant KPIs, correct them by the re-delivery, and report
    every merchant and month that changed."""
    path = new_work_dir(spark, "published-kpis")
    restatement.publish(_purchases(spark, data_dir), path)
    return restatement.restate(_purchases(spark, data_dir), _resend(spark, data_dir), path)


EXPORT_JSON_SQL = GOOD_TSV_LINES_SQL + f"""
SELECT '{{"sex":' || to_json(sex) || ',"transactions":' || CAST(count(*) AS VARCHAR) || '}}' AS json
FROM tsv_good
WHERE merchant_id IN ({R.sql_list(R.MERCHANTS)}) AND month BETWEEN '{R.START}' AND '{R.END}' AND sex IS NOT NULL
GROUP BY sex
"""
EXPORT_TEXT_SQL = f"""
SELECT concat_ws(chr(9), coalesce(CAST(txn_id AS VARCHAR), '\\N'), coalesce(merchant_id, '\\N'),
  coalesce(customer_id, '\\N'), coalesce(CAST(amount AS VARCHAR), '\\N'), coalesce(month, '\\N'),
  coalesce(category, '\\N')) AS line
FROM purchases WHERE merchant_id = '{R.MERCHANTS[0]}' AND month = '{R.END}'
"""
SEGMENT_REPORT_EXPORT_SQL = GOOD_TSV_LINES_SQL + f""", sel AS (
  SELECT * FROM tsv_good
  WHERE merchant_id IN ({R.sql_list(R.MERCHANTS)}) AND month BETWEEN '{R.START}' AND '{R.END}' AND sex IS NOT NULL
)
SELECT 'counts' AS report, CAST(NULL AS VARCHAR) AS month, sex, CAST(count(*) AS DOUBLE) AS value
FROM sel GROUP BY sex
UNION ALL
SELECT 'monthly_total', month, sex, CAST(sum(amount) AS DOUBLE) FROM sel GROUP BY month, sex
UNION ALL
SELECT 'monthly_average', month, sex, CAST(sum(amount) AS DOUBLE) / count(amount) FROM sel GROUP BY month, sex
"""
TSV_MONTH_LOAD_SQL = r"""
WITH s AS (
  SELECT file_name, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM purchase_tsv
), c AS (
  SELECT file_name, f,
    coalesce(len(f) >= 58 AND regexp_full_match(f[13], '-?[0-9]+(\.[0-9]{1,2})?') AND regexp_full_match(f[26], '[0-9]{6}'), false) AS good
  FROM s
)
SELECT file_name, count(*) FILTER (WHERE good) AS good_lines, count(*) FILTER (WHERE NOT good) AS bad_lines,
  CAST(sum(CASE WHEN good THEN CAST(f[13] AS DECIMAL(18,2)) END) AS DOUBLE) AS total_amount
FROM c GROUP BY file_name
"""
