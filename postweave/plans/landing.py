"""Batch loading of landed post files: parse, set malformed lines aside, route, append.

``read_post_lines`` and ``quarantine_post_lines`` split every landed line between typed posts and
set-aside lines; ``load_posts`` is the posts branch of the batch job; ``all_posts`` and
``upsert_posts`` combine batch-loaded and stream-ingested posts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postweave.operators.routing import route_posts, unwrap_posts
from postweave.operators.submissions import union_posts
from postweave.operators.upsert import merge_posts, read_keyed
from postweave.schemas import POST, POST_FIELDS
from postweave.session import scratch_path
from postweave.sinks.files import append_table
from postweave.sources import post_files
from postweave.sources.tables import read_table
from postweave.streaming import jobs as stream_jobs


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_lines")


def read_post_lines(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Typed posts of every well-formed landed line, one row per post (array lines give several)."""
    return post_files.read_posts(_lines(spark, root), strict=strict)


def quarantine_post_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that give no post, with the reason (blank or malformed)."""
    return post_files.quarantined_lines(post_files.classify_lines(_lines(spark, root)))


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, posts read, blank and malformed lines, array lines, repeated lines."""
    classified = post_files.classify_lines(_lines(spark, root))
    posts = F.when(F.col("line_status") == post_files.OK, F.size("elements")).otherwise(0)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(posts).cast("long").alias("posts"),
        F.count_if(F.col("line_status") == post_files.BLANK).alias("blank"),
        F.count_if(F.col("line_status") == post_files.MALFORMED).alias("malformed"),
        F.count_if(F.col("is_array")).alias("array_lines"),
        (F.count(F.lit(1)) - F.count_distinct(F.sha2("value", 256))).alias("repeated_lines"))


def routed_posts(lines: DataFrame) -> DataFrame:
    """Posts branch of the batch job: parsed posts of types self, link and extMedia."""
    parsed = post_files.read_posts(lines).select(*POST_FIELDS)
    return unwrap_posts(route_posts(parsed))


def load_posts(spark: SparkSession, root: str) -> DataFrame:
    """Routed posts of the landed files, no deduplication."""
    return routed_posts(_lines(spark, root))


def run_load_posts(spark: SparkSession, root: str, table: str, files: str | None = None) -> DataFrame:
    """Appends the routed posts of the landed table, or of the JSON-lines ``files``, to ``table``."""
    posts = (routed_posts(post_files.read_jsonl_files(spark, files, line_numbers=False)) if files
             else load_posts(spark, root))
    append_table(posts, table, POST)
    return posts


def _load_both(spark: SparkSession, root: str) -> tuple[str, str]:
    base = scratch_path(spark, "all-posts")
    batch_out = os.path.join(base, "batch")
    run_load_posts(spark, root, batch_out)
    stream_out = os.path.join(base, "stream")
    stream_jobs._finish(stream_jobs.run_ingest_stream(
        stream_jobs.message_stream(spark, root), stream_out, os.path.join(base, "stream-rejects"),
        os.path.join(base, "stream-checkpoint")))
    return batch_out, stream_out


def read_all_posts(spark: SparkSession, batch_path: str, stream_path: str) -> DataFrame:
    """Batch-loaded and stream-ingested posts, read from their separate folders, with ``source``."""
    batch = spark.read.schema(POST).parquet(batch_path).withColumn("source", F.lit("batch"))
    stream = stream_jobs.read_ingested(spark, stream_path).withColumn("source", F.lit("stream"))
    return union_posts([batch, stream])


def all_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every batch-loaded and stream-ingested post, duplicates kept."""
    return read_all_posts(spark, *_load_both(spark, root))


def upsert_posts(spark: SparkSession, root: str) -> DataFrame:
    """Batch and stream posts merged into one posts table keyed by post id."""
    table = scratch_path(spark, "upsert")
    merge_posts(all_posts(spark, root), table)
    return read_keyed(spark, table)
