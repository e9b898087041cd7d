"""Exports of collected posts: JSON arrays per community, delimited text, messages and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postweave.functions import post_summary, post_to_json
from postweave.plans import collector
from postweave.schemas import POST_FIELDS
from postweave.session import scratch_path
from postweave.sinks.files import (json_array_per_group, read_delimited, write_delimited,
                                   write_json_array)

DELIMITED_SCHEMA = StructType([
    StructField("community", StringType()), StructField("type", StringType()),
    StructField("title", StringType()), StructField("upvotes", LongType()),
    StructField("num_comments", LongType()), StructField("content", StringType()),
    StructField("author", StringType()), StructField("date", LongType())])


def array_order():
    """Post order inside a community's array: upvotes descending (nulls last), id, link."""
    return [F.col("upvotes").isNull(), -F.col("upvotes"), F.col("id"), F.col("link")]


def json_arrays(posts: DataFrame) -> DataFrame:
    """One row per community: its posts as one JSON array in :func:`array_order`.

    A community's array is bounded by the collector's per-community limit.
    """
    return json_array_per_group(posts, "community", array_order(), [F.col(c) for c in POST_FIELDS])


def export_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Each community's collected posts as one JSON array."""
    return json_arrays(collector.collect_posts(spark, root))


def run_export_json_array(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Writes one file per community (``folder=<bare name>``), replacing an earlier run's files."""
    posts = collector.collect_posts(spark, root)
    write_json_array(posts, path, array_order())
    return json_arrays(posts)


def delimited_rows(posts: DataFrame) -> DataFrame:
    return posts.select("community", "type", "title", "upvotes", "num_comments", "content",
                        "author", F.col("date_iso").alias("date"))


def run_export_delimited(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Writes collected posts as pipe-delimited UTF-8 text; returns them read back.

    It is one file with one header line, as spreadsheets open it; the collector's limit bounds its rows.
    """
    write_delimited(delimited_rows(collector.collect_posts(spark, root)).repartition(1), path)
    return read_delimited(spark, path, DELIMITED_SCHEMA)


def export_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Collected posts exported as pipe-delimited text, as read back from the written files."""
    return run_export_delimited(spark, root, scratch_path(spark, "delimited"))


def post_messages(posts: DataFrame) -> DataFrame:
    """One UTF-8 JSON message per post holding exactly the ten post fields, nulls as null."""
    return posts.select(post_to_json(*POST_FIELDS).alias("value"))


def run_publish_posts(spark: SparkSession, root: str, target: str, topic: str | None = None
                      ) -> DataFrame:
    """Publishes each collected post as one message: to a Kafka ``topic`` (``target`` is the
    bootstrap servers) or, without a topic, as lines of a text folder at ``target``."""
    messages = post_messages(collector.collect_posts(spark, root))
    if topic:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", target)
         .option("topic", topic).save())
    else:
        messages.write.mode("append").text(target)
    return messages


def publish_posts(spark: SparkSession, root: str) -> DataFrame:
    """The messages published for the collected posts, read back from a text folder."""
    target = scratch_path(spark, "published")
    run_publish_posts(spark, root, target)
    return spark.read.schema("value string").text(target)


def post_digest(spark: SparkSession, root: str) -> DataFrame:
    """One readable summary line per collected post."""
    posts = collector.collect_posts(spark, root)
    return posts.select("link", post_summary("title", "upvotes", "date_iso", "link", "content")
                        .alias("summary"))


def run_collect_and_export(spark: SparkSession, root: str, out: str, topic: str | None = None,
                           servers: str | None = None) -> None:
    """The collector run end to end: posts and rejects, arrays, delimited text and messages.

    Messages go to a Kafka ``topic`` at ``servers``, or else to a text folder.
    """
    if topic and not servers:
        raise ValueError("a topic needs its bootstrap servers")
    collector.run_collect_posts(spark, root, os.path.join(out, "posts"), os.path.join(out, "rejects"))
    run_export_json_array(spark, root, os.path.join(out, "arrays"))
    run_export_delimited(spark, root, os.path.join(out, "delimited"))
    run_publish_posts(spark, root, servers if topic else os.path.join(out, "messages"), topic)
