"""Preparation of the ``documents`` table for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on, or, at the end, the index of the stored token ids. ``folder`` holds the
other tables that a stage needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscriber_reports.llm.decontamination import drop_contaminated
from subscriber_reports.llm.mixing import mix_sources
from subscriber_reports.llm.simhash import drop_near_duplicates
from subscriber_reports.llm.token_store import store_documents
from subscriber_reports.llm.toxicity import drop_toxic, held_out
from subscriber_reports.session import fresh_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents free of passages of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out until the sources have their target weights."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, written as shards and read back per document."""
    return store_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("token store", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
