"""The text operators applied to the tables of a data folder; each takes (spark, data folder)."""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cordon.llm import (
    collocations,
    decontamination,
    language_model,
    languages,
    licenses,
    manifest,
    near_duplicates,
    neighbours,
    packing,
    secrets,
    token_files,
)
from cordon.sources.storage import output_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _fold(folds: int) -> Column:
    """The part of the documents that a doc_id belongs to, of so many."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = _table(spark, data_dir, "documents")
    return secrets.find_secrets(docs, secrets.learn_formats(docs))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that stand in documents."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles."""
    return near_duplicates.join_near_duplicates(_table(spark, data_dir, "documents"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = languages.learn_languages(docs.filter(~F.col("held_out")))
    return languages.identify(docs, model, keep=("doc_id", "held_out"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine of ten folds."""
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), training=_fold(10) != 0)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens that hold all documents."""
    return packing.pack(_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and texts in documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, checked after the capitals of every third text have become small letters."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest.prove_documents(_table(spark, data_dir, "documents"), now={"text": F.when(changed, small).otherwise(F.col("text"))})


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, and where each one lies in them."""
    path = output_path(spark, "tokens", uuid.uuid4().hex)
    token_files.write_tokens(_table(spark, data_dir, "documents"), path)
    return token_files.read_documents(spark, path)


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))
