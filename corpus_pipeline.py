"""Turns a folder of documents into packed training sequences, one stage after the other.

Every stage reads what the one before it wrote, so a failed run repeats one stage's work at
most, and each can be run alone on any documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank.llm.decontamination import remove_contamination
from seedbank.llm.packing import pack_documents
from seedbank.llm.personal_data import fit_skip_chain, mask_personal_data
from seedbank.llm.quality_rules import keep_good_documents
from seedbank.llm.queries import default_tokenizer
from seedbank.llm.simhash import keep_one_of_each
from seedbank.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that fail the quality rules, which are stricter for sources that often fail."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more."""
    return remove_contamination(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = mask_personal_data(docs, fit_skip_chain(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2,048."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """The packed pieces of all documents in the folder ``source`` that every stage keeps."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source), name)
    return docs
