"""The corpus operators applied to the tables of a folder, each as ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postweave.llm import (cover_tree, html_text, language_model, licenses, minhash, mixing, packing, pivot_clusters,
                           quality, repeats, simhash, toxicity)
from postweave.sources.tables import read_table


def fold(folds: int) -> Column:
    """Number of the fold a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph of ``documents`` that holds a licence notice, with its family."""
    docs = read_table(spark, root, "documents")
    return licenses.scan(docs, licenses.train(docs))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once strings that occurred earlier in the corpus are removed."""
    return repeats.repeat_report(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a trigram model of the corpus; fold 2 of 7 is held out."""
    return language_model.score_texts(read_table(spark, root, "documents"), fold(7) == 2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of fold 0 of 5 are held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, root, "labels").where(fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return quality.quality_report(read_table(spark, root, "documents"))


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return minhash.fingerprint_report(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash and group of near duplicates of every document."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and when in training each copy is due."""
    return mixing.mix_report(read_table(spark, root, "documents"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every vector of ``embeddings`` by a cosine of 0.9 or more."""
    return cover_tree.near_vectors(read_table(spark, root, "embeddings"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector of ``embeddings`` in one of eight clusters."""
    return pivot_clusters.cluster_vectors(read_table(spark, root, "embeddings"))
