"""The corpus jobs: functions of a session and a folder of tables that return a result per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (benchmark_leaks, exact_duplicates, language, language_model, licences, near_duplicates, packing,
                          personal_data, quality, repeated_lines, repeated_text, source_divergence, vector_clusters)
from tillroll.llm.corpus import read


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    return repeated_text.remove_repeats(read(spark, tables_dir, "documents"))


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state, by their sentences."""
    return licences.find_licences(read(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, as learned from the labelled ones."""
    return quality.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates.mark_duplicates(read(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also one with other numbers or names."""
    return benchmark_leaks.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of a document goes when all are packed into training sequences."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return personal_data.find_personal_data(read(spark, tables_dir, "documents"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of each document under a word model of the corpus."""
    return language_model.score_documents(read(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, as learned from those that state theirs."""
    return language.identify_language(read(spark, tables_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because other documents have them too, and a digest of what is left."""
    kept = repeated_lines.drop_repeated_lines(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding and how close together the clusters are."""
    found = vector_clusters.cluster(read(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", vector_clusters.centroid_digest()).drop("centroid")


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.audit_sources(read(spark, tables_dir, "documents"))
