"""Raw-line parsing on hand-made lines, including malformed ones."""

from decimal import Decimal

from tillroll.schema import TSV_POSITIONS
from tillroll.sources.tsv import scan_tsv

N = "\\N"


def make_line(amount="12.50", month="201612", merchant="100000001", sex="F", n_fields=58, last=""):
    fields = ["x"] * n_fields
    fields[TSV_POSITIONS["merchant_id"]] = merchant
    fields[TSV_POSITIONS["amount"]] = amount
    fields[TSV_POSITIONS["month"]] = month
    fields[TSV_POSITIONS["sex"]] = sex
    fields[TSV_POSITIONS["customer_id"]] = N
    fields[-1] = last
    return "\t".join(fields)


def test_good_and_bad_lines(spark):
    # made-up delivery lines for the test
    lines = [
        (1, make_line()),
        (2, make_line(n_fields=57)),                  # short line
        (3, make_line(n_fields=60)),                  # extra fields are fine
        (4, make_line(last="")),                      # empty last field kept
        (5, make_line(sex='F"')),                     # stray quote is just text
        (6, make_line(amount=N)),                     # missing amount
        (7, make_line(amount="12,50")),               # decimal comma
        (8, make_line(amount=" 15.00")),              # leading space
        (9, make_line(amount="N/A")),
        (10, make_line(month="2016-03")),             # malformed month
        (11, make_line() + "\r"),                     # one trailing carriage return removed
        (12, ""),                                     # blank line
        (13, make_line(amount="-3", sex="")),         # refund, empty segment is a value
        (14, make_line(amount="1.234")),              # three decimals
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    scan = scan_tsv(df)
    good = {r["line_id"]: r for r in scan.good.collect()}
    bad = {r["line_id"]: r["reason"] for r in scan.bad.collect()}
    assert sorted(good) == [1, 3, 4, 5, 11, 13]
    assert bad == {2: "short_line", 6: "bad_amount", 7: "bad_amount", 8: "bad_amount", 9: "bad_amount",
                   10: "bad_month", 12: "short_line", 14: "bad_amount"}
    assert good[1]["amount"] == Decimal("12.50") and good[1]["customer_id"] is None
    assert good[5]["sex"] == 'F"'
    assert good[13]["sex"] == "" and good[13]["amount"] == Decimal("-3.00")
    assert good[11]["age_band"] == ""


def test_two_carriage_returns_remove_only_one(spark):
    df = spark.createDataFrame([(1, make_line(last="66+") + "\r\r")], "line_id long, line string")
    row = scan_tsv(df).good.first()
    assert row["age_band"] == "66+\r"
