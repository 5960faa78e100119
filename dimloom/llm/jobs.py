"""Ready-made jobs over a folder of Parquet tables, each taking ``(spark, folder)``.

Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names; it must exist on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dimloom.llm import bpe, embedding_dedup, language_model, packing, quality_rules, secret_scan, simhash, suffix_dedup, toxicity
from dimloom.llm import web_archives
from dimloom.workspace import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_rules.quality_report(_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded with the word vocabulary and decoded again."""
    return bpe.round_trip_digests(_documents(spark, folder), vocabulary("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(_documents(spark, folder), vocabulary("byte_bpe_50k.json"), with_ids=False)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets found in every document."""
    return secret_scan.secret_report(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages found elsewhere, and a digest of the rest."""
    return suffix_dedup.repeat_report(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_documents(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a model trained on four fifths of the labels."""
    return toxicity.held_out_scores(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, by a model of six sevenths of them."""
    return language_model.held_out_likelihood(_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every web page, written to archive packages and read back from them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return web_archives.page_report(web_archives.write_packages(pages, new_run_dir(spark, "pages")))
