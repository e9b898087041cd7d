"""Turns ``documents`` into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables, and returns a
DataFrame that is written as Parquet and read again as the next stage's documents. All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postweave.llm import mixing, packing, repeats, simhash, toxicity
from postweave.llm.staging import staged
from postweave.sources.tables import read_table


def as_written(docs: DataFrame) -> DataFrame:
    """Rows of a Parquet folder in the order they were written in.

    Spark reads files by size, so the order comes from the number in a file's name and the row's place there.
    """
    file = F.col("_metadata.file_name")
    order = ["_part", "_file", "_at"]
    return (docs.select("*", F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("long").alias("_part"), file.alias("_file"),
                        F.col("_metadata.row_index").alias("_at"))
            .repartitionByRange(*order).sortWithinPartitions(*order).drop(*order))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier trained on ``labels`` does not call toxic."""
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    return toxicity.score(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Rows that share an id stay or go together; they stay if one of them is the first of its group.
    """
    groups = simhash.near_duplicates(docs)
    later = groups.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("later"))
    return docs.join(later.where("later"), "doc_id", "left_anti").select(docs.columns)


# U+FFFD stands for bytes cut out of a character, so one that a text itself holds is written otherwise meanwhile.
SPARE = "\ufdd0"
SPELLED = ((SPARE, f"{SPARE}a"), ("\ufffd", f"{SPARE}b"))


def whole_characters(text: Column) -> Column:
    """A text without the remains of characters of which it holds only some bytes."""
    for character, spelling in SPELLED:
        text = F.replace(text, F.lit(character), F.lit(spelling))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for character, spelling in reversed(SPELLED):
        text = F.replace(text, F.lit(spelling), F.lit(character))
    return text


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that occurred earlier; those with nothing left go.

    A character of which a passage takes only some bytes goes as a whole.
    """
    left = repeats.remove_repeats(docs)
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, whole_characters(kept)).otherwise(kept)
    return left.where("n_removed = 0 or n_removed < n_bytes").select(*[
        F.col("doc_id") if c == "doc_id" else text.alias("text") if c == "text"
        else F.length(text).cast(docs.schema["n_chars"].dataType).alias(c) if c == "n_chars"
        else F.col(f"row.{c}").alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, repeated, cut or left out to meet their source's target."""
    return mixing.mix(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of sequences of at most 2048 tokens, numbered in training order."""
    return packing.pack(as_written(docs), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder before the next."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = staged(stage(spark, docs, root), f"corpus-{number}")
    return docs
