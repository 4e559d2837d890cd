"""The operators applied to whole tables: each query is a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgate.llm.decontamination import find_leaks
from salesgate.llm.frames import hash_fold
from salesgate.llm.html import extract_main_text
from salesgate.llm.language import fit_languages, identify_language
from salesgate.llm.mixing import mix_sources
from salesgate.llm.near_duplicates import near_duplicates
from salesgate.llm.neighbours import nearest_neighbours
from salesgate.llm.packing import pack_documents
from salesgate.llm.quality import fit_quality, score_quality
from salesgate.llm.reputation import filter_urls, host_of
from salesgate.llm.secrets import find_secrets
from salesgate.llm.toxicity import fit_toxicity, score_toxicity
from salesgate.sources.tables import read_table


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = hash_fold("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = hash_fold("doc_id", 5) == 0
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    found = score_toxicity(docs, model, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a third of the labels is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = hash_fold("doc_id", 3) == 1
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    found = score_quality(docs, model, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, alone or linked with their other parts."""
    return find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by rule or by its host's reputation.

    A page's path names the document that it shows, whose quality label is the page's outcome.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    shown = pages.select(
        host_of("url").alias("host"),
        F.expr("try_cast(nullif(regexp_extract(url, '://[^?#]*/([0-9]+)', 1), '') as bigint)").alias("doc_id"),
    )
    return filter_urls(pages, shown.join(labels, "doc_id")).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, within a few edits."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids stand in the training windows, with a checksum of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
