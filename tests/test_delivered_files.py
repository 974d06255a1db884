"""Delivered text files, loaded by path and read as a stream."""

import tempfile
from pathlib import Path

from tests.helpers import assert_same_rows
from tillroll.session import new_work_dir
from tillroll.sinks import tsv_load
from tillroll.streaming import tsv_ingest


def line(merchant, amount="1.50", month="201601"):  # a made-up delivered line
    fields = ["\\N"] * 58
    fields[6], fields[12], fields[25] = merchant, amount, month
    return "\t".join(fields)


def test_folder_loads_alike_in_batch_and_as_a_stream(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # a carriage return inside a field, one before the line feed, a repeat, a blank line, no last line feed
    (folder / "a +b.tsv").write_text(f"{line('1')}\r\n{line('x\ry')}\n{line('1')}\n\n{line('2', '1,50')}", newline="")
    (folder / "b.tsv").write_text(line("3", month="201602") + "\n", newline="")
    good = [("a +b.tsv", "1"), ("a +b.tsv", "x\ry"), ("a +b.tsv", "1"), ("b.tsv", "3")]
    bad = [("a +b.tsv", "short_line"), ("a +b.tsv", "bad_amount")]

    tables = tsv_load.LoadTables.under(new_work_dir(spark, "test-files"))
    tsv_load.load_folder(spark, str(folder), tables)
    assert_same_rows(tsv_load.typed_table(spark, tables).select("file_name", "merchant_id").collect(), good)
    assert_same_rows(tsv_load.quarantine_table(spark, tables).select("file_name", "reason").collect(), bad)

    paths = tsv_ingest.IngestPaths.under(new_work_dir(spark, "test-file-stream"))
    for query in tsv_ingest.start(tsv_ingest.read_text_files(spark, str(folder)), paths):
        query.awaitTermination()
    assert_same_rows(tsv_ingest.typed_rows(spark, paths).select("file_name", "merchant_id").collect(), good)
    assert_same_rows(tsv_ingest.quarantined(spark, paths).select("file_name", "reason").collect(), bad)

    (folder / "b.tsv").write_text("")
    tsv_load.load_folder(spark, str(folder), tables)
    assert_same_rows(tsv_load.typed_table(spark, tables).select("file_name", "merchant_id").collect(), good[:3])
