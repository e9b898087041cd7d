"""Reads the landed tables of a table folder, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postweave.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema (Parquet pushdown and pruning apply)."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Streaming read of one landed table, stored as files or folders named ``<name>*.parquet``.

    Files that land later, beside the first or inside such a folder, are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(root, f"{name}*.parquet"))
