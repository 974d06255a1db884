"""Column names and the raw tab-separated layout of the transaction table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the transaction table in catalog form, in table order.
TRANSACTION_COLUMNS = (
    "txn_id", "merchant_id", "tax_id", "customer_id", "amount", "month", "txn_date",
    "txn_time", "category", "merchant_region", "merchant_district", "customer_district",
    "person_type", "sex", "income_band", "digital_code", "digital_profile", "age_band",
    "loaded_at",
)

# Zero-based field positions of the raw tab-separated delivery (58 fields per
# line; the other positions hold codes no report reads).
TSV_POSITIONS = {
    "merchant_id": 6,
    "amount": 12,
    "customer_id": 14,
    "tax_id": 17,
    "month": 25,
    "sex": 43,
    "income_band": 46,
    "digital_code": 47,
    "digital_profile": 48,
    "age_band": 57,
}
TSV_MIN_FIELDS = 58
TSV_MISSING = "\\N"          # the two characters backslash and N
CATALOG_MISSING = "null"     # the four-letter text used for a missing value in the catalog table

# Customer segments ("concepts") a report may group by.
SEGMENTS = ("sex", "income_band", "digital_profile", "age_band")

AMOUNT_TYPE = T.DecimalType(18, 2)

# The transaction table in catalog form.  Reading with this schema keeps
# ``month`` a string even when the table is stored in month=yyyyMM folders
# (folder-name type inference would turn it into an integer).
TRANSACTION_SCHEMA = T.StructType([
    T.StructField(name, {
        "txn_id": T.LongType(), "amount": AMOUNT_TYPE, "txn_date": T.DateType(),
        "loaded_at": T.TimestampNTZType(),
    }.get(name, T.StringType()))
    for name in TRANSACTION_COLUMNS
])

TYPED_TSV_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(name, AMOUNT_TYPE if name == "amount" else T.StringType())
       for name in TSV_POSITIONS]
)
