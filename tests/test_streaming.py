"""Incremental jobs: a restart part-way through and a replayed micro-batch
must give the same tables as a one-shot batch computation."""

from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tillroll.plans.journeys import refund_matches
from tillroll.plans.kpi import kpi_report
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_table
from tillroll.sources.tsv import scan_tsv
from tillroll.streaming import merchant_kpis, refunds, tsv_ingest


def _deliver(df, order_col, landing, parts, first=0):
    """Write the rows as ``parts`` delivery folders in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(parts):
        (ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{landing}/part-{first + i:04d}"))


def test_merchant_kpis_restart_matches_batch(spark, small_dir):
    tx = read_table(spark, small_dir, "purchases")
    root = new_work_dir(spark, "test-stream-kpis")
    early = tx.where(F.col("loaded_at") < F.lit("2016-01-01").cast("timestamp_ntz"))
    late = tx.where(F.col("loaded_at") >= F.lit("2016-01-01").cast("timestamp_ntz"))
    tables = merchant_kpis.KpiTables.under(f"{root}/tables")

    def run():
        stream = spark.readStream.schema(tx.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing/part-*")
        for query in merchant_kpis.start(stream, tables, f"{root}/_checkpoint"):
            query.awaitTermination()

    _deliver(early, "loaded_at", f"{root}/landing", 2)
    run()
    _deliver(late, "loaded_at", f"{root}/landing", 2, first=2)
    run()
    expected = kpi_report(tx, ["merchant_id", "month"]).select(*merchant_kpis.RESULT_COLUMNS)
    assert_same_rows(merchant_kpis.results(spark, tables).collect(), expected.collect())


def test_replayed_batches_are_not_double_counted(spark, small_dir):
    """The last batch's commit is lost, so that Spark runs it again from its state."""
    tx = read_table(spark, small_dir, "purchases")
    root = new_work_dir(spark, "test-replay")
    tables = merchant_kpis.KpiTables.under(f"{root}/tables")
    _deliver(tx, "loaded_at", f"{root}/landing", 4)
    expected = kpi_report(tx, ["merchant_id", "month"]).select(*merchant_kpis.RESULT_COLUMNS).collect()
    for _ in range(2):
        stream = spark.readStream.schema(tx.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing/part-*")
        for query in merchant_kpis.start(stream, tables, f"{root}/_checkpoint"):
            query.awaitTermination()
        assert_same_rows(merchant_kpis.results(spark, tables).collect(), expected)
        for name in ("totals", "customers"):
            commits = Path(f"{root}/_checkpoint/{name}/commits".removeprefix("file:"))
            last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
            last.unlink()
            (commits / f".{last.name}.crc").unlink(missing_ok=True)


def test_tsv_ingest_restart_writes_each_line_once(spark, small_dir):
    lines = read_table(spark, small_dir, "purchase_tsv")
    root = new_work_dir(spark, "test-stream-tsv")
    ids = sorted(r[0] for r in lines.select("line_id").collect())
    cut = ids[len(ids) // 2]
    paths = tsv_ingest.IngestPaths.under(f"{root}/out")

    def run():
        stream = tsv_ingest.read_lines(spark, f"{root}/landing/part-*")
        for q in tsv_ingest.start(stream, paths):
            q.awaitTermination()

    _deliver(lines.where(F.col("line_id") < cut), "line_id", f"{root}/landing", 2)
    run()
    _deliver(lines.where(F.col("line_id") >= cut), "line_id", f"{root}/landing", 2, first=2)
    run()
    run()  # nothing new: nothing written twice
    scan = scan_tsv(lines, keep=("line_id", "file_name"))
    got = tsv_ingest.typed_rows(spark, paths)
    assert_same_rows(got.select(*scan.good.columns).collect(), scan.good.collect())
    assert_same_rows(tsv_ingest.quarantined(spark, paths).select("line_id", "reason").collect(),
                     scan.bad.select("line_id", "reason").collect())


def test_refunds_match_after_a_restart_late_purchases_and_a_replay(spark, small_dir):
    tx = read_table(spark, small_dir, "purchases")
    root = new_work_dir(spark, "test-refunds")
    tables = refunds.RefundTables.under(f"{root}/tables")

    def run():
        stream = spark.readStream.schema(tx.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing/part-*")
        refunds.start(stream, tables, f"{root}/_checkpoint").awaitTermination()

    # The refunds come first, their purchases after them.
    _deliver(tx.where("amount < 0"), "txn_id", f"{root}/landing", 1)
    run()
    assert refunds.matches(spark, tables).where("purchase_id IS NOT NULL").count() == 0
    _deliver(tx.where("amount >= 0 OR amount IS NULL"), "loaded_at", f"{root}/landing", 2, first=1)
    run()
    expected = refund_matches(tx).collect()
    assert any(r.purchase_id for r in expected)
    assert_same_rows(refunds.matches(spark, tables).collect(), expected)
    refunds.apply_batch(spark.read.schema(tx.schema).parquet(f"{root}/landing/part-0002"), 2, tables)  # again after a failure
    assert_same_rows(refunds.matches(spark, tables).collect(), expected)


def test_later_purchases_leave_old_matches(spark):
    tables = refunds.RefundTables.under(new_work_dir(spark, "test-refunds"))
    # Made-up rows of one customer: a purchase, its refund on day 100, purchases more than a year after the first.
    days = [[(1, 0, 50), (2, 100, -50)], [(3, 400, 70), (4, 30, 10)], [(5, 90, 60)]]
    found = []
    for number, rows in enumerate(days):
        batch = spark.createDataFrame(rows, "txn_id long, d int, a int").selectExpr(
            "txn_id", "'m' AS merchant_id", "'c' AS customer_id", "CAST(a AS DECIMAL(18,2)) AS amount",
            "date_add(DATE'2015-01-01', d) AS txn_date", "'120000' AS txn_time")
        refunds.apply_batch(batch, number, tables)
        found += [(r.refund_id, r.purchase_id) for r in refunds.matches(spark, tables).collect()]
    assert found == [(2, 1), (2, 1), (2, 5)]


def _made_up_batch(spark, rows):
    """Made-up rows of one merchant: id, customer, day, amount."""
    return spark.createDataFrame(rows, "txn_id long, customer_id string, d int, a int").selectExpr(
        "txn_id", "'m' AS merchant_id", "customer_id", "CAST(a AS DECIMAL(18,2)) AS amount",
        "date_add(DATE'2015-01-01', d) AS txn_date", "'120000' AS txn_time")


def test_a_batch_keeps_the_rows_it_matches_only_while_it_runs(spark, monkeypatch):
    tables = refunds.RefundTables.under(new_work_dir(spark, "test-refunds"))
    seen = []

    def watched(tx, days):
        seen.append((tx, tx.storageLevel))
        return refund_matches(tx, days)

    monkeypatch.setattr(refunds, "refund_matches", watched)
    refunds.apply_batch(_made_up_batch(spark, [(1, "c", 0, 50), (2, "c", 9, -50)]), 0, tables)
    [(rows, during)] = seen
    assert during.useDisk and not during.useMemory
    assert not rows.storageLevel.useDisk


def test_refunds_without_customer_repeated_rows_and_empty_batches(spark):
    tables = refunds.RefundTables.under(new_work_dir(spark, "test-refunds"))
    batches = [[], [(1, "c", 0, 50), (2, None, 3, -20), (3, "null", 4, -20), (4, "c", 9, -50), (4, "c", 9, -50)],
               [(1, "c", 0, 50), (4, "c", 9, -50), (5, None, 1, 20), (6, "null", 1, 20), (7, "d", 5, None)], [], [(8, "c", 8, 60), (2, None, 3, -20)]]
    for number, rows in enumerate(batches):
        refunds.apply_batch(_made_up_batch(spark, rows), number, tables)
    found = refunds.matches(spark, tables).collect()
    assert_same_rows(found, refund_matches(_made_up_batch(spark, sum(batches, []))).collect())
    assert {r.refund_id: r.purchase_id for r in found} == {2: None, 3: None, 4: 8}
