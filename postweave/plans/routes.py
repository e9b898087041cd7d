"""Whole routes from collected posts to loaded tables, and reports that span several sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postweave.operators import graph
from postweave.operators import submissions as subs
from postweave.operators.images import MeanColourDetector, label_images
from postweave.operators.topk import top_k_per_group
from postweave.plans import collector, exports, landing, media
from postweave.schemas import POST
from postweave.session import scratch_path
from postweave.sources.media import allowed_url, attach_responses, fetch_error
from postweave.sources.tables import read_table
from postweave.streaming import jobs as stream_jobs
from postweave.streaming.messages import message_posts, parse_messages, read_post_stream


def collect_and_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Collected posts written as JSON lines, loaded from there, and enriched with picture labels.

    One row per loaded post with the fetch error and the sorted labels of its own picture.
    """
    base = scratch_path(spark, "collect-and-enrich")
    files, table, pictures = (os.path.join(base, name) for name in ("files", "posts", "pictures"))
    collector.run_collect_posts(spark, root, files, os.path.join(base, "rejects"))
    media.run_enrich_posts(spark, root, table, os.path.join(base, "labels"), pictures, files=files)
    posts = spark.read.schema(POST).parquet(table)
    urls = posts.where("type = 'extMedia' AND content IS NOT NULL").select(F.col("content").alias("url")).distinct()
    fetched = attach_responses(urls, media.responses(spark, root, urls=urls))
    labels = (label_images(fetched.where("error IS NULL"), ["url"], "bytes", MeanColourDetector)
              .groupBy("url").agg(F.array_sort(F.collect_list("description")).alias("labels")))
    outcome = fetched.select("url", "error").join(labels, "url", "left")
    own = (F.col("type") == "extMedia") & (F.col("content") == F.col("url"))
    return posts.join(outcome, own, "left").select(
        *POST.fieldNames(), "error", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"))


def publish_and_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Collected posts published as messages and streamed back into a posts table."""
    base = scratch_path(spark, "publish-and-ingest")
    topic, posts = os.path.join(base, "topic"), os.path.join(base, "posts")
    exports.run_publish_posts(spark, root, topic)
    stream_jobs._finish(stream_jobs.run_ingest_stream(
        parse_messages(read_post_stream(spark, topic)), posts, os.path.join(base, "rejects"),
        os.path.join(base, "checkpoint")))
    return stream_jobs.read_ingested(spark, posts)


def media_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pictures that posts of any source refer to and that the next download run must request.

    One row per URL with the error of the last attempt and the number of posts that refer to it.
    """
    sources = [subs.kept_posts(read_table(spark, root, "submissions")), landing.load_posts(spark, root),
               message_posts(parse_messages(read_table(spark, root, "post_messages")))]
    wanted = subs.union_posts([posts.where("type = 'extMedia' AND content IS NOT NULL")
                               .select(F.col("content").alias("url"), "id") for posts in sources])
    per_url = (wanted.where(allowed_url("url")).distinct()
               .groupBy("url").agg(F.count("id").alias("posts")))
    stored = (read_table(spark, root, "media_objects")
              .select("url", "status", F.length("body").alias("size"), "fetched_at", F.lit(True).alias("stored"))
              .dropDuplicates(["url"]))
    error = fetch_error(F.col("status"), F.col("size"), F.col("stored").isNotNull())
    return (per_url.join(stored, "url", "left").withColumn("error", error).where("error IS NOT NULL")
            .select("url", "error", F.col("fetched_at").alias("last_attempt"), "posts"))


TRACKED = ["author", "pinned", "selftext", "title", "url"]


def submission_history(spark: SparkSession, root: str) -> DataFrame:
    """Every submission's versions with the time each was valid and the fields that changed.

    Text is compared exactly and two nulls are equal. All steps share one shuffle by submission.
    """
    by_crawl = Window.partitionBy("submission_id").orderBy("crawled_at")
    snapshots = (read_table(spark, root, "submissions")
                 .select("submission_id", "crawled_at", F.col("author.name").alias("author"), *TRACKED[1:])
                 .withColumn("__copy", F.col("crawled_at").eqNullSafe(F.lag("crawled_at").over(by_crawl)))
                 .where(~F.col("__copy")))
    differs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_crawl)), F.lit(c)) for c in TRACKED]
    first = F.row_number().over(by_crawl) == 1
    marked = snapshots.withColumn("changed", F.when(first, F.array().cast("array<string>"))
                                  .otherwise(F.array_compact(F.array(*differs)))) \
                      .withColumn("__new", (first | (F.size("changed") > 0)).cast("long"))
    numbered = marked.withColumn("version", F.sum("__new").over(by_crawl))
    versions = numbered.groupBy("submission_id", "version").agg(
        F.min("crawled_at").alias("valid_from"), F.count(F.lit(1)).alias("snapshots"),
        F.min_by(F.struct("changed", *TRACKED), "crawled_at").alias("first"))
    following = F.lead("valid_from").over(Window.partitionBy("submission_id").orderBy("version"))
    return versions.select("submission_id", "version", "valid_from", following.alias("valid_to"),
                           "snapshots", "first.*")


def recommend_communities(spark: SparkSession, root: str, count: int = 5) -> DataFrame:
    """Communities to suggest to each author, by how many authors they share with the author's own.

    Suggestions depend only on the set of communities an author posts in, so each set is scored once.
    """
    posts = subs.kept_posts(read_table(spark, root, "submissions"))
    authors = graph.member_nodes(posts)
    pairs = graph.shared_member_pairs(posts)
    shared = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    scores = (authors.select("nodes").distinct().select("nodes", F.explode("nodes").alias("a"))
              .join(shared, "a").where(~F.array_contains("nodes", F.col("b")))
              .groupBy("nodes", F.col("b").alias("community")).agg(F.sum("shared").alias("score")))
    best = top_k_per_group(scores, ["nodes"], [F.desc("score"), F.asc("community")], count)
    return authors.join(best, "nodes").select("author", "rank", "community", "score")
