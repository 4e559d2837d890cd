"""Training corpus from raw documents: good texts, no near duplicates, no benchmark passages, no
secrets, sources mixed by weight.

Every stage takes (spark, documents so far, tables folder) and returns a frame. run() writes each
stage's result as Parquet and hands the reread table to the next, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgate.llm.decontamination import drop_leaking
from salesgate.llm.frames import stored
from salesgate.llm.mixing import take_mix
from salesgate.llm.near_duplicates import drop_near_duplicates
from salesgate.llm.quality import fit_quality, keep_good
from salesgate.llm.secrets import redact_secrets
from salesgate.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learned from the quality labels takes for good."""
    return keep_good(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    return redact_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the mix of sources, with the number of copies of each."""
    return take_mix(docs)


STAGES = [
    ("quality classifier", good_texts),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
