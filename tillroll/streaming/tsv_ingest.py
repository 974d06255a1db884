"""Ingest delivered raw lines as a stream into the typed table and a quarantine.

Two file-sink queries share one stream of lines: good lines go to the typed
table (partitioned by month), bad lines with their reason to the quarantine.
A file sink commits each micro-batch in its own metadata log, and readers of
the folder see only committed files, so every line is written exactly once
even when a query is stopped and restarted from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sinks.tsv_load import QUARANTINE_SCHEMA, TYPED_TABLE_SCHEMA
from tillroll.sources.tsv import delivered_lines, scan_tsv

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])


@dataclass(frozen=True)
class IngestPaths:
    typed: str
    quarantine: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        root = root.rstrip("/")
        return cls(f"{root}/typed", f"{root}/quarantine", f"{root}/_checkpoints")


def read_lines(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of delivered line files (Parquet with ``line_id, file_name, line``),
    oldest files first."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def read_text_files(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Stream of the lines of text files as they arrive in a folder."""
    return delivered_lines(spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder)


def start(lines: DataFrame, paths: IngestPaths, available_now: bool = True,
          processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the typed-table and quarantine queries over a stream of lines."""
    scan = scan_tsv(lines, keep=("line_id", "file_name"))
    typed_cols = [f.name for f in TYPED_TABLE_SCHEMA.fields]
    outputs = (
        (scan.good.select(*typed_cols), paths.typed, ["month"], "typed"),
        (scan.bad.select(*[f.name for f in QUARANTINE_SCHEMA.fields]), paths.quarantine, [], "quarantine"),
    )
    queries = []
    for df, path, parts, name in outputs:
        w = (df.writeStream.format("parquet").option("checkpointLocation", f"{paths.checkpoints}/{name}")
             .outputMode("append"))
        if parts:
            w = w.partitionBy(*parts)
        if available_now:
            w = w.trigger(availableNow=True)
        elif processing_time:
            w = w.trigger(processingTime=processing_time)
        queries.append(w.start(path))
    return queries


def typed_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Committed typed rows (month typed as text, not inferred from folder names)."""
    return spark.read.schema(TYPED_TABLE_SCHEMA).parquet(paths.typed)


def quarantined(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)

