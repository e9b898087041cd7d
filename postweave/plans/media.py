"""Media jobs: fetch, validate, store and label the pictures of media posts, and their reports.

Collected media posts are ``collect_posts`` rows of type extMedia; a post's picture is its content
URL. Stored responses (``media_objects``) stand in for the network: :func:`responses` is the
response table, and the live alternative is :func:`postweave.sources.media.fetch_urls`.
Expensive per-picture work (inspection, labelling) runs once per distinct URL and is joined back
to posts, so a picture posted many times is decoded once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postweave.functions import bare_community, media_key, url_host
from postweave.operators.images import (MeanColourDetector, detect_labels, inspect_column,
                                        label_images, with_inspection)
from postweave.operators.routing import (filter_images, filter_media_posts, route_posts,
                                         unwrap_posts)
from postweave.operators.topk import top_k_per_group
from postweave.plans import collector
from postweave.schemas import IMAGE_LABEL, POST, POST_FIELDS
from postweave.session import scratch_path
from postweave.sinks.files import append_table, write_jsonl, write_manifest
from postweave.sinks.media import store_media, stored_keys
from postweave.sources import media as media_src
from postweave.sources import post_files
from postweave.sources.fetch_record import fetch_recorded
from postweave.sources.tables import read_table


def _media(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_objects")


def responses(spark: SparkSession, root: str, urls: DataFrame | None = None) -> DataFrame:
    """Stored responses, one row per URL.

    With ``urls`` only those URLs are kept, by a semi-join before the per-URL deduplication, so
    only the bodies that are needed move through the shuffle.
    """
    media = _media(spark, root)
    if urls is not None:
        media = media.join(urls.select("url").distinct(), "url", "left_semi")
    return media_src.responses_from_table(media)


def media_posts(spark: SparkSession, root: str, communities: Sequence[str] | None = None,
                limit: int = collector.DEFAULT_LIMIT) -> DataFrame:
    """Collected posts of type extMedia with their picture URL."""
    posts = collector.collect_posts(spark, root, communities, limit)
    return filter_media_posts(posts).withColumn("url", F.col("content"))


def _fetched(spark, root, communities=None, limit=collector.DEFAULT_LIMIT, **download) -> DataFrame:
    posts = media_posts(spark, root, communities, limit)
    return media_src.attach_responses(posts, _replies(spark, root, posts, **download))


def fetch_media(spark: SparkSession, root: str) -> DataFrame:
    """Each collected media post's picture, fetched once per URL, with a per-row error."""
    return _fetched(spark, root).select("link", "id", "url", "bytes", "error")


def run_fetch_media(spark: SparkSession, root: str, staging: str,
                    fetcher_factory: Callable | None = None, partitions: int | None = None,
                    rate: float | None = None, record: str | None = None) -> DataFrame:
    """Fetches the collected media posts' pictures into a staging table at ``staging``.

    Without ``fetcher_factory`` the stored responses answer; with it, each distinct URL is
    requested live from executors, at most ``rate`` a second from one host. With ``record`` answers are
    kept there, and a later run requests only what has none. The staged table is what later steps read.
    """
    posts = media_posts(spark, root)
    replies = _replies(spark, root, posts, fetcher_factory, partitions, rate, record)
    fetched = media_src.attach_responses(posts, replies).select("link", "id", "url", "bytes", "error")
    fetched.write.parquet(staging)
    return spark.read.parquet(staging)


def media_formats(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct stored URL: format, pixel size and whether the picture decodes.

    Every stored row is inspected where it is read and only the small results are deduplicated
    by URL, so picture bytes never go through a shuffle (copies of a URL are identical).
    """
    inspected = with_inspection(_media(spark, root))
    return inspected.select("url", "status", "content_type", "format", "width", "height",
                            "decodes").dropDuplicates(["url"])


def _decodable_png(spark, root) -> DataFrame:
    """``(url, digest, bytes)`` of distinct stored URLs with status 200 whose body decodes as a PNG.

    Digest and size are computed where the bodies are read; only they are deduplicated.
    """
    ok = _media(spark, root).where(F.col("status") == 200)
    inspected = with_inspection(ok, formats=["png"])
    return (inspected.where((F.col("format") == "png") & F.col("decodes"))
            .select("url", F.md5("body").alias("digest"),
                    F.length("body").cast("long").alias("bytes"))
            .dropDuplicates(["url"]))


def label_media(spark: SparkSession, root: str,
                detector_factory: Callable = MeanColourDetector, urls: DataFrame | None = None
                ) -> DataFrame:
    """One row per label of every fetched picture (status 200), from the pluggable detector.

    Pictures are labelled where they are read; copies of a URL give identical label lists, so
    the labels (not the bytes) are deduplicated by URL and position. With ``urls`` only those
    pictures are labelled (a semi-join before any decoding).
    """
    pictures = _media(spark, root).where(F.col("status") == 200)
    if urls is not None:
        pictures = pictures.join(urls.select("url").distinct(), "url", "left_semi")
    detected = detect_labels(pictures, ["url"], "body", detector_factory)
    return (detected.select("url", F.posexplode("labels").alias("__pos", "__l"))
            .dropDuplicates(["url", "__pos"])
            .select("url", F.coalesce(F.col("__l.description"), F.lit("")).alias("description"),
                    F.col("__l.score").alias("score"), F.col("__l.topicality").alias("topicality")))


def _post_labels(spark, root) -> DataFrame:
    """Collected media posts joined to the labels of their picture (left join; null if none).

    Only the pictures the posts reference are decoded: the collected posts are bounded by the
    per-community limit, while the stored pictures grow with the crawl.
    """
    posts = media_posts(spark, root).select("link", "id", "community", "content", "url")
    labels = label_media(spark, root, urls=posts)
    return posts.join(labels, "url", "left")


def posts_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Collected media posts with their sorted label names and best label score."""
    return (_post_labels(spark, root).groupBy("link", "id", "community", "content")
            .agg(F.array_sort(F.collect_list("description")).alias("labels"),
                 F.max("score").alias("top_score")))


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per label: collected media posts carrying it, with mean score and topicality."""
    labelled = _post_labels(spark, root).where(F.col("description").isNotNull())
    return labelled.groupBy("description").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"),
        F.avg("topicality").alias("mean_topicality"))


def community_label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per community and label: posts carrying it and their share of the labelled posts."""
    labelled = _post_labels(spark, root).where(F.col("description").isNotNull())
    per_label = labelled.groupBy("community", "description").agg(F.count(F.lit(1)).alias("posts"))
    labelled_posts = (labelled.groupBy("community")
                      .agg(F.count_distinct("link").alias("labelled")))
    return (per_label.join(labelled_posts, "community")
            .select("community", "description", "posts",
                    (F.col("posts") / F.col("labelled")).alias("share")))


def unlabeled_media_posts(spark: SparkSession, root: str) -> DataFrame:
    """Collected media posts whose picture got no label, with the first reason that applies."""
    fetched = _fetched(spark, root)
    labelled_urls = label_media(spark, root, urls=fetched).select("url").distinct()
    fetched = fetched.join(labelled_urls, "url", "left_anti")
    inspected = fetched.withColumn("__i", inspect_column("bytes"))
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("__i.format") != "png", F.lit("not_png"))
              .when(~F.col("__i.decodes"), F.lit("undecodable"))
              .otherwise(F.lit("no_label")))
    return inspected.select("link", "id", "url", reason.alias("reason"))


def duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    """Decodable pictures stored under two or more URLs, grouped by identical bytes."""
    grouped = _decodable_png(spark, root).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("url")).alias("urls"),
        F.max("bytes").alias("bytes"))
    return grouped.where(F.col("n") >= 2)


def media_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per host over distinct stored URLs: URL count and body bytes."""
    size = F.coalesce(F.length("body"), F.lit(0))
    media = (_media(spark, root).select("url", "status", size.alias("size"))
             .dropDuplicates(["url"]))
    size = F.col("size")
    outcome = (F.when(F.col("status").isNull(), F.lit("timeout"))
               .when((F.col("status") == 200) & (size > 0), F.lit("ok"))
               .when(F.col("status") == 200, F.lit("empty"))
               .otherwise(F.concat(F.lit("http_"), F.col("status").cast("string"))))
    return (media.groupBy(url_host("url").alias("host"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("urls"), F.sum(size).cast("long").alias("bytes")))


def media_fetch_latency(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per picture host of collected media posts: how long after posting pictures were fetched.

    ``posts`` counts the host's collected media posts, ``fetched`` those with a stored response;
    ``p50_seconds``, ``p90_seconds`` and ``max_seconds`` describe fetch time minus creation time
    (approximate percentiles, rank error about 1/accuracy).
    """
    fetched_at = _media(spark, root).select("url", "fetched_at").dropDuplicates(["url"])
    posts = media_posts(spark, root).select("url", "date_iso").join(fetched_at, "url", "left")
    lag = F.unix_seconds("fetched_at") - F.col("date_iso")
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    grouped = posts.groupBy(url_host("url").alias("host")).agg(
        F.count(F.lit(1)).alias("posts"), F.count("fetched_at").alias("fetched"),
        q.alias("q"), F.max(lag).alias("max_seconds"))
    return grouped.select("host", "posts", "fetched", F.col("q")[0].alias("p50_seconds"),
                          F.col("q")[1].alias("p90_seconds"), "max_seconds")


def community_label_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly label mix of each community's collected media posts (weeks start on Monday, UTC).

    ``posts`` carry the label that week; ``share`` is over the community's labelled posts that
    week, so a post with two labels counts under both.
    """
    from postweave.functions import day_of

    labelled = _post_labels(spark, root).where(F.col("description").isNotNull()) \
        .join(media_posts(spark, root).select("link", "date_iso"), "link")
    day = day_of("date_iso")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    staged = labelled.withColumn("week", week)
    per_label = staged.groupBy("community", "week", "description").agg(
        F.count(F.lit(1)).alias("posts"))
    per_week = staged.groupBy("community", "week").agg(F.count_distinct("link").alias("labelled"))
    return per_label.join(per_week, ["community", "week"]).select(
        "community", "week", "description", "posts",
        (F.col("posts") / F.col("labelled")).alias("share"))


def training_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Title-only training keys that two or more fetched pictures would share."""
    fetched = _fetched(spark, root).where(F.col("error").isNull())
    keyed = fetched.withColumn("key", media_key("community", "id", "title", layout="title"))
    grouped = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"),
                                       F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("n") >= 2)


def image_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Collected media posts whose fetched pictures are byte-identical, grouped by digest."""
    fetched = with_inspection(_fetched(spark, root).where(F.col("error").isNull()), "bytes",
                              formats=["png"])
    pictures = fetched.where((F.col("format") == "png") & F.col("decodes"))
    grouped = pictures.groupBy(F.md5("bytes").alias("digest")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.array_sort(F.collect_set("community")).alias("communities"),
        F.array_sort(F.collect_list("link")).alias("links"))
    return grouped.where(F.col("posts") >= 2)


# --- training set -------------------------------------------------------------------------------

def training_rows(spark: SparkSession, root: str, communities: Sequence[str] | None = None,
                  limit: int = collector.DEFAULT_LIMIT, image_root: str = "images",
                  layout: str = "id", **download) -> DataFrame:
    """Training keys of fetched media posts: ``folder, id, key, line, url, bytes``, one row per key.

    When posts share a key, the one with most upvotes (then smallest link) holds it.
    """
    fetched = _fetched(spark, root, communities, limit, **download).where(F.col("error").isNull())
    keyed = fetched.withColumn("key", media_key("community", "id", "title", layout=layout)) \
                   .withColumn("folder", bare_community("community"))
    chosen = top_k_per_group(keyed, ["key"], [F.col("upvotes").desc_nulls_last(),
                                              F.col("link").asc_nulls_last()], 1)
    line = F.concat(F.lit(image_root.rstrip("/") + "/"), F.col("key"), F.lit("|"))
    return chosen.select("folder", "id", "key", line.alias("line"), "url", "bytes")


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Training keys and manifest lines of every listed community's fetched media posts."""
    return training_rows(spark, root).drop("url", "bytes")


def store_training_pictures(spark: SparkSession, root: str, image_root: str,
                            communities: Sequence[str] | None = None, limit: int = collector.DEFAULT_LIMIT,
                            layout: str = "id", **download) -> DataFrame:
    """Stores the pictures under ``image_root/key``; returns ``folder, id, key, line, url`` of stored keys.

    Rows are staged first so the fetch is not repeated. Unsafe keys are refused and get no row.
    """
    rows = media_src.stage(spark, training_rows(spark, root, communities, limit, image_root, layout, **download),
                           "training-rows")
    results = media_src.stage(spark, store_media(rows, image_root), "training-stored")
    return rows.drop("bytes").join(stored_keys(results), "key")


def run_build_training_set(spark: SparkSession, root: str, image_root: str, manifest_path: str,
                           communities: Sequence[str] | None = None,
                           limit: int = collector.DEFAULT_LIMIT, layout: str = "id",
                           fetcher_factory: Callable | None = None, rate: float | None = None,
                           record: str | None = None) -> DataFrame:
    """Stores the pictures under ``image_root/key``, then appends one manifest line per stored key.

    The manifest is written only from keys whose store succeeded. With ``fetcher_factory`` pictures are
    downloaded, each URL once; ``rate`` and ``record`` are those of :func:`run_fetch_media`.
    """
    stored = store_training_pictures(spark, root, image_root, communities, limit, layout,
                                     fetcher_factory=fetcher_factory, rate=rate, record=record)
    write_manifest(stored, manifest_path, image_root)
    return stored.select("folder", "id", "key", "line")


def stored_media_listing(spark: SparkSession, root: str) -> DataFrame:
    """The training pictures stored into an empty folder, read back as paths and bytes."""
    base = scratch_path(spark, "training-set")
    image_root = os.path.join(base, "images")
    run_build_training_set(spark, root, image_root, os.path.join(base, "manifest"))
    return media_src.read_media(spark, image_root)


# --- batch enrichment job -----------------------------------------------------------------------

def _replies(spark: SparkSession, root: str, urls: DataFrame, fetcher_factory: Callable | None = None,
             partitions: int | None = None, rate: float | None = None, record: str | None = None) -> DataFrame:
    """Responses to ``urls``: requested live with a fetcher, otherwise the stored ones."""
    if fetcher_factory is None:
        return responses(spark, root, urls=urls)
    if record:
        return fetch_recorded(urls, record, fetcher_factory, partitions=partitions, rate=rate)
    return media_src.fetch_urls(urls, fetcher_factory, partitions, rate)


def _routed(spark: SparkSession, root: str, files: str | None = None):
    """(routed posts, routed media posts with their picture ``url``) of ``post_lines`` or of ``files``."""
    parsed = (post_files.read_posts_jsonl(spark, files, line_numbers=False) if files else
              post_files.read_posts(read_table(spark, root, "post_lines"))).select(*POST_FIELDS)
    routed = route_posts(parsed)
    return unwrap_posts(routed), filter_images(routed).select("post.*", F.col("image").alias("url"))


def _labelled_replies(replies: DataFrame, detector_factory: Callable) -> DataFrame:
    """Labels of the successful responses, one picture per URL (responses are unique per URL)."""
    ok = replies.where((F.col("status") == 200) & (F.coalesce(F.length("body"), F.lit(0)) > 0)
                       & media_src.allowed_url("url"))
    return label_images(ok.select("url", F.col("body").alias("bytes")), ["url"], "bytes",
                        detector_factory)


def enrich_frames(spark: SparkSession, root: str, detector_factory: Callable = MeanColourDetector):
    """(routed posts, routed media posts with fetch result, labels per URL) of the batch job.

    Pictures are labelled from the per-URL responses, so a picture posted many times is decoded
    once and its bytes are not shuffled again to deduplicate posts.
    """
    posts, images = _routed(spark, root)
    replies = responses(spark, root, urls=images)
    fetched = media_src.attach_responses(images, replies)
    return posts, fetched, _labelled_replies(replies, detector_factory)


def _label_rows(fetched: DataFrame, labels: DataFrame) -> DataFrame:
    return (fetched.where(F.col("error").isNull()).select("url", "id", "community")
            .join(labels, "url")
            .select("id", "community", "description", "score", "topicality"))


def enrich_posts(spark: SparkSession, root: str) -> DataFrame:
    """Label rows of the batch job: one per label of each routed media post (repeats repeat)."""
    _, fetched, labels = enrich_frames(spark, root)
    return _label_rows(fetched, labels)


def enrich_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    """Routed media posts of the batch job whose picture could not be fetched, with the error.

    This is the job's per-post error record: one row per failed routed post (repeats included).
    """
    _, fetched, _ = enrich_frames(spark, root)
    return fetched.where(F.col("error").isNotNull()).select("id", "community", "url", "error")


def run_enrich_posts(spark: SparkSession, root: str, posts_target: str, labels_target: str,
                     image_root: str, errors_target: str | None = None, as_json: bool = False,
                     detector_factory: Callable = MeanColourDetector, files: str | None = None,
                     fetcher_factory: Callable | None = None, rate: float | None = None,
                     record: str | None = None) -> DataFrame:
    """Batch job: appends routed posts and picture labels, storing each fetched body once.

    Responses are staged once per URL, so store and labelling never refetch. Each body is stored under
    ``images/<id>.jpg`` inside ``image_root``. Per-post fetch errors are recorded (to
    ``errors_target`` when given) instead of failing the job. With ``as_json`` both outputs go to
    JSON-lines folders instead of tables. ``files`` names JSON-lines post files to load instead of
    the landed table. With ``fetcher_factory`` (such as ``http_fetcher``) pictures are downloaded, each
    URL once; otherwise the stored responses answer. ``rate`` and ``record`` are those of
    :func:`run_fetch_media`.
    """
    posts, images = _routed(spark, root, files)
    replies = media_src.stage(spark, _replies(spark, root, images, fetcher_factory, rate=rate, record=record),
                              "enrich-responses")
    fetched = media_src.attach_responses(images, replies)
    if as_json:
        write_jsonl(posts, posts_target)
    else:
        append_table(posts, posts_target, POST)
    if errors_target:
        fetched.where(F.col("error").isNotNull()).select("id", "community", "url", "error") \
               .write.mode("append").parquet(errors_target)
    bodies = (fetched.where(F.col("error").isNull())
              .select(media_key(None, "id", None, layout="batch").alias("key"), "bytes")
              .dropDuplicates(["key"]))
    media_src.stage(spark, store_media(bodies, image_root), "enrich-stored")
    labels = media_src.stage(spark, _labelled_replies(replies, detector_factory), "enrich-labels")
    rows = _label_rows(fetched, labels)
    if as_json:
        write_jsonl(rows, labels_target)
    else:
        append_table(rows, labels_target, IMAGE_LABEL)
    return rows
