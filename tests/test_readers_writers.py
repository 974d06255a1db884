"""JSON-line reading and text export on hand-made rows."""

from decimal import Decimal

from tillroll.session import new_work_dir
from tillroll.sinks import exports
from tillroll.sources.json_lines import scan_json


def test_json_lines(spark):
    # made-up employee records, some deliberately broken
    lines = [
        (1, '  {"id" : "1", "name" : "Iñés Núñez", "age" : "41"}'),
        (2, '{"id" : "2", "name" : "Ana", "age" : 34}'),            # number becomes text
        (3, '{"id" : "3", "name" : "Leo"}'),                        # absent age
        (4, '{"id" : "4", "name" : null, "age" : "n/a", "dept" : "X"}'),
        (5, '{"id" : "5", "name" : "Truncated", "age" : '),         # invalid
        (6, '[1, 2]'),                                              # not an object
        (7, '"text"'),                                              # not an object
        (8, '{"id" : "8"} trailing'),                               # trailing text
        (9, ''),                                                    # empty line
        (10, '\t{"id" : "10", "name" : "Tab"}\n'),                  # white space around
        (11, '{"id":"1"} {"id":"2"}'),                              # two objects
        (12, '{"id":"1"}}'),                                        # a brace too many
        (13, "{'id':'3'}"),                                         # single quotes
        (14, '{"id":NaN}'),                                         # not a JSON number
        (15, '{"id":"1"}],[{"id":"2"}'),                            # valid only inside brackets
        (16, '{"id":1.50,"name":"a \\" 7, -1","age":1e3}'),          # numbers keep their text
    ]
    scan = scan_json(spark.createDataFrame(lines, "line_id long, line string"))
    good = {r["line_id"]: (r["id"], r["name"], r["age"]) for r in scan.good.collect()}
    assert good == {
        1: ("1", "Iñés Núñez", "41"), 2: ("2", "Ana", "34"), 3: ("3", "Leo", None),
        4: ("4", None, "n/a"), 10: ("10", "Tab", None),
        16: ("1.50", 'a " 7, -1', "1e3"),
    }
    assert sorted(r["line_id"] for r in scan.invalid.collect()) == [5, 6, 7, 8, 9, 11, 12, 13, 14, 15]


def test_text_export_format(spark):
    # transactions made up for the test
    rows = [(1, "m1", None, Decimal("-3.00"), "201612", "null"),
            (2, "m1", "c2", Decimal("0.50"), "201612", None)]
    df = spark.createDataFrame(rows, "txn_id long, merchant_id string, customer_id string, "
                                     "amount decimal(18,2), month string, category string")
    out = new_work_dir(spark, "test-text")
    exports.write_tsv_text(df, df.columns, out)
    got = sorted(r[0] for r in spark.read.text(out).collect())
    assert got == ["1\tm1\t\\N\t-3.00\t201612\tnull", "2\tm1\tc2\t0.50\t201612\t\\N"]


def test_json_export_keeps_key_order_and_nulls(spark):
    # report rows made up for the test
    df = spark.createDataFrame([("F", 3), (None, 1), ('say "hi"', 2)], "sex string, transactions long")
    out = new_work_dir(spark, "test-json")
    exports.write_json_lines(df, out)
    got = sorted(r[0] for r in spark.read.text(out).collect())
    assert got == ['{"sex":"F","transactions":3}', '{"sex":"say \\"hi\\"","transactions":2}',
                   '{"sex":null,"transactions":1}']
