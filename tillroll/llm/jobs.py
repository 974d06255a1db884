"""Ready-to-run corpus jobs: each takes (spark, folder of <table>.parquet) and
returns its full result over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (alignment, clustering, html_text, mixing, near_duplicates, packing, personal_data, quality, secrets,
                          sharding, token_files)
from tillroll.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind it."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents shuffled into 24 shards of equal length."""
    return sharding.sharded(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources by weight takes of every document."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text_report(_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents packed into training sequences."""
    return packing.packed_documents(_table(spark, data_dir, "documents"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' tokens written to files and read back."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document."""
    return alignment.alignment_report(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, passwords and tokens in every document."""
    return secrets.secrets_report(_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 16 clusters."""
    return clustering.cluster_report(_table(spark, data_dir, "embeddings"))
