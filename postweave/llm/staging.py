"""Cuts a plan at a table written to the cluster's shared folder, so lost executors only redo reads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from postweave.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new folder under the shared folder and returns a read of it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_blocks(docs: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` of UTF-8 the texts fill; at least the shuffle width.

    One pass over the text column; the count grows with the corpus, so a block stays small.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(shuffle_width(docs.sparkSession), math.ceil(total / block_bytes))
