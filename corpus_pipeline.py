"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame; all but the
last return the columns of ``documents``.  :func:`run` stores every stage's result and
reads it back for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, near_duplicates, packing, personal_data, quality
from tillroll.session import new_work_dir


def _measured(documents: DataFrame) -> DataFrame:
    """With n_chars, where there is one, brought up to date after a change of texts."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_first(documents)


def mask_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _measured(personal_data.mask_personal_data(documents))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Draw the sources by weight; a document may come repeatedly or not at all, but always whole."""
    return mixing.mixed(documents, whole=True)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.packed_documents(documents)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_work_dir(spark, "corpus")
        stage(spark, documents, data_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
