"""Structured Streaming jobs over topic messages.

Every job reads messages as a stream, parses them with :func:`parse_messages` and writes each micro-batch
through :mod:`postweave.sinks.batches`, so a restart from the checkpoint neither loses nor repeats input
and a new checkpoint never touches earlier output. Aggregates live in the state store; a batch publishes
the groups it changed to a :class:`PublishedTable`.

Reports that are stated for the whole stream (every kept message counts however late it arrives)
use no watermark. The ``run_*`` functions start queries; the ``(spark, root)`` functions run a
query to completion over the landed messages and return its output as a batch DataFrame.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)
from pyspark.sql.window import Window

from postweave.functions import bare_community, day_of, moment, representable
from postweave.operators.upsert import best_per_id, read_keyed
from postweave.schemas import POST, POST_FIELDS
from postweave.session import scratch_path
from postweave.sinks.batches import (BATCH_COL, QUERY_COL, PublishedTable, append_batches, batch_folder, query_id,
                                     read_batches, start, write_batch)
from postweave.sources.tables import read_table, stream_table
from postweave.streaming.messages import message_posts, parse_messages, rejected_messages

log = logging.getLogger(__name__)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def message_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                   table: str = "post_messages") -> DataFrame:
    """Landed topic messages as a stream, parsed (kept and rejected rows alike)."""
    return parse_messages(stream_table(spark, root, table, max_files_per_trigger))


# --- ingestion ----------------------------------------------------------------------------------

def run_ingest_stream(parsed: DataFrame, posts_path: str, rejects_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Appends kept messages as posts and dropped messages as rejects, per micro-batch.

    Targets are folders or catalog tables, written without a shuffle. Dropped messages are logged
    per batch.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(message_posts(batch), posts_path, batch_id)
        rejects = rejected_messages(batch)
        write_batch(rejects, rejects_path, batch_id)
        dropped = rejects.groupBy("reason").count().collect()
        if dropped:
            log.warning("micro-batch %d dropped messages: %s", batch_id,
                        {r["reason"]: r["count"] for r in dropped})
        batch.unpersist()

    return start(parsed.writeStream.foreachBatch(ingest), checkpoint, trigger)


def read_ingested(spark: SparkSession, path: str, schema: StructType = POST) -> DataFrame:
    """Rows written by :func:`run_ingest_stream`, without the columns that name the micro-batch."""
    return read_batches(spark, path, schema)


_REJECT_SCHEMA = StructType([StructField("message_id", LongType()),
                             StructField("publish_time", TimestampType()),
                             StructField("value", StringType()), StructField("reason", StringType())])


def _ingest(spark: SparkSession, root: str):
    base = scratch_path(spark, "ingest")
    posts, rejects = os.path.join(base, "posts"), os.path.join(base, "rejects")
    _finish(run_ingest_stream(message_stream(spark, root), posts, rejects,
                              os.path.join(base, "checkpoint")))
    return posts, rejects


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Posts appended by the streaming ingestion of every landed message (redeliveries included)."""
    posts, _ = _ingest(spark, root)
    return read_ingested(spark, posts)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages the streaming ingestion drops, with the reason."""
    _, rejects = _ingest(spark, root)
    return read_ingested(spark, rejects, _REJECT_SCHEMA)


# --- published aggregates -----------------------------------------------------------------------

def run_published_aggregate(aggregated: DataFrame, table: PublishedTable, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keeps an aggregate in the state store and publishes it after every batch.

    A table with keys gets only the groups that changed; one without gets the full result.
    """
    writer = aggregated.writeStream.outputMode("update" if table.keys else "complete").foreachBatch(table.commit)
    return start(writer, checkpoint, trigger)


def _published(spark: SparkSession, aggregated: DataFrame, name: str, keys: list[str] | None = None
               ) -> DataFrame:
    base = scratch_path(spark, name)
    table = PublishedTable(spark, os.path.join(base, "table"), aggregated.schema, keys)
    _finish(run_published_aggregate(aggregated, table, os.path.join(base, "checkpoint")))
    return table.read()


def _kept_events(parsed: DataFrame, condition=None, lateness: str | None = None,
                 time_col=None) -> DataFrame:
    """Kept messages with an ``event_time`` column, optionally under a watermark.

    Without ``lateness`` every message counts however late it arrives (state is kept for every
    group). With it, state older than the watermark is dropped and later messages are ignored, as are
    messages whose time no timestamp can hold.
    """
    test = F.col("reject_reason").isNull()
    if condition is not None:
        test = test & condition
    kept = parsed.where(test).withColumn("event_time", moment("date_iso") if time_col is None else time_col)
    return kept.withWatermark("event_time", lateness) if lateness else kept


def _window_totals(parsed: DataFrame, length: int, slide: int, lateness: str | None) -> DataFrame:
    """Messages and upvotes per community and window of ``length`` seconds, one every ``slide`` seconds.

    Messages whose time no timestamp can hold are counted under a null window.
    """
    kept = _kept_events(parsed, lateness=lateness)
    totals = [F.count(F.lit(1)).alias("messages"), F.sum("upvotes").alias("upvotes")]
    if lateness:
        window = F.window("event_time", f"{length} seconds", f"{slide} seconds").alias("w")
        return kept.groupBy("community", window).agg(*totals).select(
            "community", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "messages", "upvotes")
    second = F.when(representable("date_iso"), F.col("date_iso"))
    starts = F.sequence(second - F.pmod(second, F.lit(slide)), second - length + 1, F.lit(-slide).cast("long"))
    return (kept.select("community", "upvotes", F.explode_outer(starts).alias("start"))
            .groupBy("community", "start").agg(*totals)
            .select("community", F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds(F.col("start") + length).alias("window_end"), "messages", "upvotes"))


def window_counts(parsed: DataFrame, minutes: int = 10, lateness: str | None = None) -> DataFrame:
    """Messages and upvotes per community and event-time window."""
    return _window_totals(parsed, minutes * 60, minutes * 60, lateness)


def run_closed_windows(aggregated: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Appends each window's final row once the watermark closes it (bounded state).

    Use with an aggregate built with ``lateness``; messages later than the watermark are ignored.
    """
    return append_batches(aggregated, path, checkpoint, trigger)


def stream_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and upvotes per community in ten-minute event-time windows."""
    return _published(spark, window_counts(message_stream(spark, root)), "window-counts",
                      ["community", "window_start"])


def sliding_upvotes(parsed: DataFrame, minutes: int = 60, slide: int = 15, lateness: str | None = None
                    ) -> DataFrame:
    """Messages and upvotes per community and overlapping event-time window."""
    return _window_totals(parsed, minutes * 60, slide * 60, lateness).drop("window_end")


def stream_sliding_upvotes(spark: SparkSession, root: str) -> DataFrame:
    """One-hour upvote totals per community, sliding every fifteen minutes."""
    return _published(spark, sliding_upvotes(message_stream(spark, root)), "sliding-upvotes",
                      ["community", "window_start"])


LATE_AFTER_SECONDS = 6 * 3600


def late_posts(parsed: DataFrame, late_after: int = LATE_AFTER_SECONDS,
               lateness: str | None = None) -> DataFrame:
    kept = _kept_events(parsed, F.col("date_iso_present"), lateness, F.col("publish_time"))
    # Only a time near the smallest long overflows; its lag is then the largest one.
    lag = F.coalesce(F.try_subtract(F.unix_seconds("publish_time"), F.col("date_iso")),
                     F.lit((1 << 63) - 1))
    staged = kept.select("community", F.window("event_time", "1 day").alias("d"), lag.alias("lag"))
    return staged.groupBy("community", "d").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > late_after).alias("late"),
        F.max("lag").alias("max_lag")).select(
        "community", day_of(F.unix_seconds(F.col("d.start"))).alias("day"), "messages", "late",
        "max_lag")


def stream_late_posts(spark: SparkSession, root: str) -> DataFrame:
    """Per community and UTC publish day: messages, those over six hours late, and the worst lag."""
    return _published(spark, late_posts(message_stream(spark, root)), "late-posts",
                      ["community", "day"])


SESSION_GAP = 1800

_EVENT = StructType([StructField("author", StringType()), StructField("community", StringType()),
                     StructField("date_iso", LongType())])


def author_events(parsed: DataFrame) -> DataFrame:
    """Who posted where and when, of kept messages with an author."""
    return message_posts(parsed).where(F.col("author").isNotNull()).select(*_EVENT.fieldNames())


def author_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Bursts of posting per author; a new one starts after more than ``gap`` seconds of silence.

    Start or end is null where no timestamp can hold it.
    """
    by_time = Window.partitionBy("author").orderBy("date_iso")
    previous = F.lag("date_iso").over(by_time)
    # A difference too large for a long is null: a gap as well.
    follows = F.coalesce(F.try_subtract(F.col("date_iso"), previous) <= gap, F.lit(False))
    numbered = (events.withColumn("__new", F.when(follows, 0).otherwise(1))
                .withColumn("__session", F.sum("__new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy("author", "__session").agg(
        F.min("date_iso").alias("first"), F.max("date_iso").alias("last"),
        F.count(F.lit(1)).alias("messages"),
        F.size(F.collect_set("community")).cast("long").alias("communities")).select(
        "author", moment("first").alias("session_start"),
        moment(F.try_add(F.col("last"), F.lit(gap))).alias("session_end"), "messages", "communities")


def stream_author_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Posting sessions per author, closed by a thirty-minute gap.

    The stream appends narrow events; sessions are computed on reading, since a late message can join
    two sessions that were published before.
    """
    base = scratch_path(spark, "author-sessions")
    out = os.path.join(base, "events")
    _finish(append_batches(author_events(message_stream(spark, root)), out, os.path.join(base, "checkpoint")))
    return author_sessions(read_batches(spark, out, _EVENT))


def running_totals(parsed: DataFrame) -> DataFrame:
    kept = parsed.where(F.col("reject_reason").isNull())
    return kept.groupBy("community", "type").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("upvotes").alias("upvotes"),
        F.sum("num_comments").alias("comments"))


def stream_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of messages, upvotes and comments per community and type."""
    return _published(spark, running_totals(message_stream(spark, root)), "running-totals")


def reject_counts(parsed: DataFrame, minutes: int = 60) -> DataFrame:
    """Dropped messages per reason in publish-time windows: ingestion health at a glance."""
    dropped = parsed.where(F.col("reject_reason").isNotNull())
    grouped = dropped.groupBy(F.window("publish_time", f"{minutes} minutes").alias("w"),
                              F.col("reject_reason").alias("reason"))
    return grouped.agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), "reason", "messages")


def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts of messages the ingestion drops, by reason, kept current from the stream."""
    return _published(spark, reject_counts(message_stream(spark, root)), "reject-counts",
                      ["window_start", "reason"])


def community_health(parsed: DataFrame) -> DataFrame:
    """Kept and dropped messages per community and UTC hour of publishing.

    A message dropped for a bad number still names its community; one that is no JSON object has none.
    """
    readable = F.coalesce(F.col("reject_reason"), F.lit("bad_number")) == "bad_number"
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("publish_time") / 3600) * 3600)
    return parsed.groupBy(F.when(readable, F.col("community")).alias("community"), hour.alias("hour")).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("kept"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("dropped"))


def stream_community_health(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the relay topic kept and dropped per community and hour, to spot a broken publisher."""
    return _published(spark, community_health(message_stream(spark, root, table="relay_messages")),
                      "community-health", ["community", "hour"])


# --- keyed and partitioned outputs --------------------------------------------------------------

def run_dedup_messages(parsed: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None, lateness: str | None = None) -> StreamingQuery:
    """Appends each distinct kept message id once (redeliveries share id, time and value).

    By default the state store remembers every id seen, so a redelivery arriving at any later
    time is dropped. With ``lateness`` ids are forgotten once the publish-time watermark passes
    them, which bounds the state; a redelivery later than that would land again.
    """
    posts = message_posts(parsed, extra=["message_id", "publish_time"])
    if lateness:
        posts = posts.withWatermark("publish_time", lateness) \
                     .dropDuplicatesWithinWatermark(["message_id"])
    else:
        posts = posts.dropDuplicates(["message_id"])
    return append_batches(posts, path, checkpoint, trigger)


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """Kept messages with each message id once."""
    base = scratch_path(spark, "dedup")
    out = os.path.join(base, "posts")
    _finish(run_dedup_messages(message_stream(spark, root), out, os.path.join(base, "checkpoint")))
    schema = StructType([StructField("message_id", LongType()),
                         StructField("publish_time", TimestampType())] + POST.fields)
    return read_batches(spark, out, schema)


def run_upsert_stream(parsed: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merges each micro-batch into the keyed posts table at ``path``; see :func:`read_keyed`."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(best_per_id(batch), path, batch_id)

    return start(message_posts(parsed).writeStream.foreachBatch(merge), checkpoint, trigger)


def stream_upsert_posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts table kept current from the stream, one row per post id."""
    base = scratch_path(spark, "upsert-stream")
    table = os.path.join(base, "table")
    _finish(run_upsert_stream(message_stream(spark, root), table, os.path.join(base, "checkpoint")))
    return read_keyed(spark, table)


def folder_column():
    """Folder of a message's community; a null community has its own."""
    return F.coalesce(bare_community(F.col("community")), F.lit("__null__"))


def run_stream_to_folders(parsed: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """JSON-lines files in one folder per community (``folder=<bare name>``), nulls written as null.

    Inside it, files lie in a folder per query and micro-batch, which only a replay replaces.
    """
    posts = message_posts(parsed).withColumn("folder", folder_column())

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(QUERY_COL, F.lit(query_id(batch.sparkSession))).withColumn(BATCH_COL, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
         .partitionBy("folder", QUERY_COL, BATCH_COL).json(path))

    return start(posts.writeStream.foreachBatch(write), checkpoint, trigger)


def read_folders(spark: SparkSession, path: str) -> DataFrame:
    """Posts written by :func:`run_stream_to_folders`, with their folder.

    Spark stores an empty name as its default partition and reads it as null; it is empty again here.
    """
    schema = StructType([*POST.fields, StructField("folder", StringType())])
    return spark.read.schema(schema).json(path).select(
        F.coalesce("folder", F.lit("")).alias("folder"), *POST_FIELDS)


def stream_to_folders(spark: SparkSession, root: str) -> DataFrame:
    """Kept messages streamed into per-community JSON-lines folders, read back."""
    base = scratch_path(spark, "folders")
    out = os.path.join(base, "posts")
    _finish(run_stream_to_folders(message_stream(spark, root), out, os.path.join(base, "checkpoint")))
    return read_folders(spark, out)


def with_communities(parsed: DataFrame, communities: DataFrame) -> DataFrame:
    """Kept messages joined to their community's listing row, ignoring case (left join).

    The listing is a fixed-size dimension; the planner broadcasts it by its measured size.
    """
    listing = communities.select(F.lower("name_prefixed").alias("__key"), "community_id",
                                 "subscribers", "crawl_rank")
    posts = message_posts(parsed, extra=["message_id"]).withColumn("__key", F.lower("community"))
    return posts.join(listing, "__key", "left").select(
        "message_id", *POST_FIELDS, "community_id", "subscribers", "crawl_rank")


def stream_with_communities(spark: SparkSession, root: str) -> DataFrame:
    """Streamed posts enriched with their community's listing data."""
    base = scratch_path(spark, "with-communities")
    out = os.path.join(base, "posts")
    joined = with_communities(message_stream(spark, root), read_table(spark, root, "communities"))
    _finish(append_batches(joined, out, os.path.join(base, "checkpoint")))
    return read_batches(spark, out, joined.schema)


# --- labelling pictures as they arrive -----------------------------------------------------------

def label_stream(parsed: DataFrame, responses: DataFrame, detector_factory=None) -> DataFrame:
    """Labels of the pictures of media posts (batch or stream): one row per label per message.

    The posts are joined to stored responses on the URL and the detector runs in Arrow batches;
    a failed fetch gives no labels. The continuous job uses :func:`run_label_stream_batches`,
    which looks up only each micro-batch's URLs.
    """
    from postweave.operators.images import MeanColourDetector, label_images
    from postweave.sources.media import attach_responses

    posts = message_posts(parsed, extra=["message_id"]).where(
        (F.col("type") == "extMedia") & F.col("content").isNotNull()).withColumn("url", F.col("content"))
    fetched = attach_responses(posts.select("message_id", "id", "community", "url"), responses)
    ok = fetched.where(F.col("error").isNull())
    return label_images(ok, ["message_id", "id", "community"], "bytes",
                        detector_factory or MeanColourDetector)


def _batch_labels(batch: DataFrame, fetcher_factory, media_objects, detector_factory,
                  partitions) -> DataFrame:
    """Labels of one micro-batch: each distinct picture URL is fetched (or looked up) and
    labelled once, then the labels are joined back to the batch's media messages."""
    from postweave.operators.images import MeanColourDetector, label_images
    from postweave.sources.media import allowed_url, fetch_urls, responses_from_table

    posts = message_posts(batch, extra=["message_id"]).where(
        (F.col("type") == "extMedia") & F.col("content").isNotNull()) \
        .select("message_id", "id", "community", F.col("content").alias("url"))
    urls = posts.select("url").distinct()
    if fetcher_factory is not None:
        replies = fetch_urls(urls, fetcher_factory, partitions)
    else:
        replies = responses_from_table(media_objects.join(urls, "url", "left_semi"))
    ok = replies.where((F.col("status") == 200) & (F.coalesce(F.length("body"), F.lit(0)) > 0)
                       & allowed_url("url"))
    labels = label_images(ok.select("url", "body"), ["url"], "body",
                          detector_factory or MeanColourDetector)
    return posts.join(labels, "url").select("message_id", "id", "community", "description",
                                            "score", "topicality")


def run_label_stream_batches(parsed: DataFrame, path: str, checkpoint: str,
                             fetcher_factory=None, media_objects: DataFrame | None = None,
                             detector_factory=None, partitions: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Labels streamed media posts' pictures one micro-batch at a time.

    Pictures come from a live ``fetcher_factory`` (each distinct URL requested once per batch,
    with bounded time and size) or from stored responses ``media_objects``, semi-joined to the
    batch's URLs so only the needed bodies are read and moved. Each batch writes
    ``<path>/ingest_query=<query>/ingest_batch=<id>``, which a replayed batch overwrites. Failed fetches give no
    labels.
    """
    if (fetcher_factory is None) == (media_objects is None):
        raise ValueError("give exactly one of fetcher_factory and media_objects")

    def label(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _batch_labels(batch, fetcher_factory, media_objects, detector_factory, partitions) \
            .write.mode("overwrite").parquet(batch_folder(path, query_id(batch.sparkSession), batch_id))
        batch.unpersist()

    return start(parsed.writeStream.foreachBatch(label), checkpoint, trigger)


def run_label_stream_live(parsed: DataFrame, fetcher_factory, path: str, checkpoint: str,
                          detector_factory=None, partitions: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """:func:`run_label_stream_batches` with live fetching."""
    return run_label_stream_batches(parsed, path, checkpoint, fetcher_factory=fetcher_factory,
                                    detector_factory=detector_factory, partitions=partitions,
                                    trigger=trigger)


def stream_label_images(spark: SparkSession, root: str) -> DataFrame:
    """Labels of media posts' pictures, computed as the messages arrive."""
    base = scratch_path(spark, "label-stream")
    out = os.path.join(base, "labels")
    _finish(run_label_stream_batches(message_stream(spark, root), out,
                                     os.path.join(base, "checkpoint"),
                                     media_objects=read_table(spark, root, "media_objects")))
    return read_ingested(spark, out, _LABEL_ROW)


_LABEL_ROW = StructType([StructField("message_id", LongType()), StructField("id", StringType()),
                         StructField("community", StringType()),
                         StructField("description", StringType()),
                         StructField("score", DoubleType()), StructField("topicality", DoubleType())])
