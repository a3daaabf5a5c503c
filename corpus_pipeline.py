"""Corpus pipeline: filter, deduplicate, decontaminate and encode documents.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; the
last returns the encoded documents.  ``folder`` holds the ``labels`` and
``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm import byte_bpe, decontamination, quality, simhash, toxicity
from retailkit.llm.common import documents, stored


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.3."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes per document."""
    return byte_bpe.encoded_digests(docs)


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stored before the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
