"""Loads, merges and exports: idempotent reruns and restarts."""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll import jobs
from tillroll.operators import upsert
from tillroll.plans import cleaning, restatement
from tillroll.session import new_work_dir
from tillroll.sinks import tsv_load, versions
from tillroll.sources.tables import read_table
from tillroll.sources.tsv import scan_tsv


def test_line_load_is_idempotent_and_resumable(spark, small_dir):
    lines = read_table(spark, small_dir, "purchase_tsv")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    full = tsv_load.LoadTables.under(new_work_dir(spark, "test-load-full"))
    tsv_load.load_lines(lines, full)
    expected = tsv_load.file_report(spark, full).collect()
    # loading every file again replaces, never doubles
    tsv_load.load_lines(lines, full)
    assert_same_rows(tsv_load.file_report(spark, full).collect(), expected)
    # a run stopped after some files resumes with the rest
    part = tsv_load.LoadTables.under(new_work_dir(spark, "test-load-part"))
    tsv_load.load_lines(lines.where(F.col("file_name").isin(files[: len(files) // 2])), part, load_id="monday")
    tsv_load.load_lines(lines, part, load_id="monday")
    assert_same_rows(tsv_load.file_report(spark, part).collect(), expected)
    typed = tsv_load.typed_table(spark, part).drop("file_name")
    good = scan_tsv(lines).good
    assert_same_rows(typed.select(*good.columns).collect(), good.collect())
    reasons = {r[0] for r in tsv_load.quarantine_table(spark, part).select("reason").distinct().collect()}
    assert reasons <= {"short_line", "bad_amount", "bad_month", "amount_out_of_range", "no_line"}


def test_reloading_a_changed_file_leaves_only_its_new_rows(spark):
    def line(month, amount):  # a made-up delivered line
        fields = ["0"] * 58
        fields[12], fields[25] = amount, month
        return "\t".join(fields)

    tables = tsv_load.LoadTables.under(new_work_dir(spark, "test-reload"))
    schema = "line_id long, file_name string, line string"
    old = [(1, "a.tsv", line("201601", "1.00")), (2, "a.tsv", line("201601", "1,00")), (3, "b.tsv", line("201601", "5.00"))]
    new = [(4, "a.tsv", line("201602", "2.00")), (5, "a.tsv", line("201602", "3.00"))]
    tsv_load.load_lines(spark.createDataFrame(old, schema), tables)
    tsv_load.load_lines(spark.createDataFrame(new, schema), tables)
    assert {(r.line_id, r.month, float(r.amount)) for r in tsv_load.typed_table(spark, tables).collect()} == {
        (3, "201601", 5.0), (4, "201602", 2.0), (5, "201602", 3.0)}
    assert tsv_load.quarantine_table(spark, tables).count() == 0


def test_upsert_rerun_changes_nothing(spark, small_dir):
    path = new_work_dir(spark, "test-upsert")
    purchases = read_table(spark, small_dir, "purchases")
    resend = read_table(spark, small_dir, "purchase_resend")
    upsert.create_table(purchases, path, "txn_id", "loaded_at", 4)
    upsert.upsert(spark, path, resend, "txn_id", "loaded_at")
    once = upsert.read_table(spark, path).collect()
    upsert.upsert(spark, path, resend, "txn_id", "loaded_at")
    twice = upsert.read_table(spark, path).collect()
    assert_same_rows(twice, once)
    ids = upsert.read_table(spark, path).groupBy("txn_id").count().where("count > 1").count()
    assert ids == 0


def test_stopped_merge_leaves_the_table_readable(spark, monkeypatch):
    path = new_work_dir(spark, "test-upsert-stopped")
    upsert.create_table(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "id long, at long, v string"), path, "id", "at", 2)
    updates = spark.createDataFrame([(1, 2, "new"), (3, 2, "c")], "id long, at long, v string")

    def stop(*args):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(versions, "record", stop)
        upsert.upsert(spark, path, updates, "id", "at")
    assert_same_rows(upsert.read_table(spark, path).select("id", "v").collect(), [(1, "a"), (2, "b")])
    upsert.upsert(spark, path, updates, "id", "at")
    assert_same_rows(upsert.read_table(spark, path).select("id", "v").collect(), [(1, "new"), (2, "b"), (3, "c")])


def test_upsert_into_an_empty_table(spark):
    path = new_work_dir(spark, "test-upsert-empty")
    rows = spark.createDataFrame([(1, 2, "x")], "id long, at long, v string")
    upsert.create_table(rows.limit(0), path, "id", "at")
    assert upsert.read_table(spark, path).count() == 0
    upsert.upsert(spark, path, rows, "id", "at")
    assert_same_rows(upsert.read_table(spark, path).select("id", "v").collect(), [(1, "x")])


def test_restating_twice_changes_nothing(spark, small_dir):
    path = new_work_dir(spark, "test-restate")
    tx, resent = (read_table(spark, small_dir, t) for t in ("purchases", "purchase_resend"))
    restatement.publish(tx, path)
    before = {(r.merchant_id, r.month): r for r in upsert.read_table(spark, path).collect()}
    changed = {(r.merchant_id, r.month): r for r in restatement.restate(tx, resent, path).collect()}
    after = {(r.merchant_id, r.month): r for r in upsert.read_table(spark, path).collect()}
    assert changed and set(after) == set(before) | set(changed)
    assert all(after[k] == before[k] for k in before if k not in changed)
    assert all(after[k].customers == changed[k].customers_after for k in changed)
    assert restatement.restate(tx, resent, path).count() == 0


def test_storing_the_clean_table_again_replaces_it(spark, small_dir):
    path = new_work_dir(spark, "test-clean")
    tx = read_table(spark, small_dir, "purchases")
    cleaning.store_clean(tx, path)
    once = cleaning.read_clean(spark, path)
    cleaning.store_clean(once, path)
    assert_same_rows(cleaning.read_clean(spark, path).collect(), once.collect())
    cleaning.store_clean(tx.where("month = '201603'"), path)
    assert [r.month for r in cleaning.read_clean(spark, path).select("month").distinct().collect()] == ["201603"]


def test_exports_write_folders(spark, small_dir):
    out = jobs.export_json(spark, small_dir)
    assert out.columns == ["json"]
    counts = [json.loads(r[0]) for r in out.collect()]
    assert {r["sex"] for r in counts} == {"F", "M"} and all(r["transactions"] > 0 for r in counts)
    text = jobs.export_text(spark, small_dir).collect()
    assert text and all(len(r[0].split("\t")) == 6 for r in text)


def test_upsert_rewrites_only_touched_buckets(spark, small_dir):
    path = new_work_dir(spark, "test-upsert-inplace")
    purchases = read_table(spark, small_dir, "purchases")
    upsert.create_table(purchases, path, "txn_id", "loaded_at", 32)
    before = versions.folders(spark, path)
    updates = read_table(spark, small_dir, "purchase_resend").orderBy("txn_id").limit(2)
    touched = {str(r[0]) for r in updates.select(upsert.bucket_of("txn_id", 32)).distinct().collect()}
    upsert.upsert(spark, path, updates, "txn_id", "loaded_at")
    after = versions.folders(spark, path)
    assert set(before) == set(after)
    assert {part for part in before if before[part] != after[part]} == touched


def test_line_load_quarantines_junk(spark):
    # delivery lines made up for the test, two of them junk
    good = "\t".join(["x"] * 6 + ["100000001"] + ["x"] * 5 + ["12.50"] + ["x"] * 12 + ["201612"] + ["x"] * 32)
    junk_month = "\t".join(["x"] * 12 + ["1.00"] + ["x"] * 12 + ["?" * 300] + ["x"] * 32)
    lines = spark.createDataFrame(
        [(1, "f_a.tsv", good), (2, "f_a.tsv", junk_month), (3, "f_b.tsv", "no tabs at all")],
        "line_id long, file_name string, line string")
    tables = tsv_load.LoadTables.under(new_work_dir(spark, "test-load-junk"))
    tsv_load.load_lines(lines, tables)
    assert [r["line_id"] for r in tsv_load.typed_table(spark, tables).collect()] == [1]
    bad = {r["line_id"]: r["reason"] for r in tsv_load.quarantine_table(spark, tables).collect()}
    assert bad == {2: "bad_month", 3: "short_line"}
    report = {r["file_name"]: (r["good_lines"], r["bad_lines"]) for r in tsv_load.file_report(spark, tables).collect()}
    assert report == {"f_a.tsv": (1, 1), "f_b.tsv": (0, 1)}


def test_a_large_month_is_written_by_many_tasks(spark, small_dir):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.shuffle.partitions": "40"}
    before = {s: spark.conf.get(s) for s in settings}
    for s, value in settings.items():
        spark.conf.set(s, value)
    try:
        copies = lambda c, n=40: F.explode(F.sequence(F.lit(1), F.when(c, n).otherwise(1)))
        tx = read_table(spark, small_dir, "purchases").withColumn("copy", copies(F.col("month") == "201612"))
        path = new_work_dir(spark, "test-clean")
        cleaning.store_clean(tx.withColumn("txn_id", F.col("txn_id") * 100 + F.col("copy")).drop("copy").repartition(40), path)
        assert len(cleaning.read_clean(spark, path).where("month = '201612'").inputFiles()) > 16
        lines = read_table(spark, small_dir, "purchase_tsv").withColumn("copy", copies(F.col("file_name") == "purchases_201612.tsv", 300))
        tables = tsv_load.LoadTables.under(new_work_dir(spark, "test-load"))
        tsv_load.load_lines(lines.drop("copy").repartition(40), tables)
        folder = f"{tables.lines}/*/status=good/month=201612"
        assert len(spark.read.parquet(folder).inputFiles()) > 16
    finally:
        for s, value in before.items():
            spark.conf.set(s, value)
