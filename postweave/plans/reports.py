"""Reports over landed submissions: data quality, rejects, activity, authors, terms and graphs.

Most reports start from *kept posts*: the latest snapshot of every submission that classification
does not reject, as the ten post fields. Days and hours are UTC and computed from epoch seconds,
so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postweave.functions import day_of, hour_of, url_host
from postweave.operators import graph
from postweave.operators import submissions as subs
from postweave.operators.text import title_terms
from postweave.operators.topk import top_k_per_group
from postweave.plans import collector
from postweave.sources.tables import read_table


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return subs.kept_posts(read_table(spark, root, "submissions"))


def _share(df: DataFrame, group_cols, count_col: str = "posts") -> DataFrame:
    """Adds ``share``: the row's count over its group's total (groups are already aggregated)."""
    total = F.sum(count_col).over(Window.partitionBy(*group_cols))
    return df.withColumn("share", F.col(count_col) / total)


# --- data quality -------------------------------------------------------------------------------

def submission_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per community: landed rows, submissions, duplicate rows and null or odd fields.

    Matched communities are the rows of ``communities`` (landed values compared ignoring case);
    landed values that match none get their own row with a null ``community_id``. Copies are rows
    equal in (submission_id, crawled_at), so distinct rows are counted on that pair.
    """
    landed = read_table(spark, root, "submissions")
    copies = landed.groupBy("community_name_prefixed", "submission_id", "crawled_at").count()
    per_value = (copies.groupBy("community_name_prefixed", "submission_id")
                 .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                 .groupBy("community_name_prefixed")
                 .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("submissions"),
                      F.sum("distinct_rows").alias("distinct_rows")))
    latest = subs.latest_snapshots(landed)
    flags = latest.groupBy("community_name_prefixed").agg(
        F.count_if(F.col("author").isNull() | F.col("author.name").isNull()).alias("null_author"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("title").isNotNull() &
                   (F.regexp_replace("title", r"(?U)^\s+|\s+$", "") == "")).alias("empty_title"),
        F.count_if(F.col("created").isNull()).alias("null_created"),
        F.count_if(F.col("ups").isNull()).alias("null_ups"),
        F.count_if(F.coalesce(F.col("pinned"), F.lit(False))).alias("pinned"))
    per_value = per_value.join(flags, "community_name_prefixed", "left") \
                         .withColumn("__key", F.lower("community_name_prefixed"))
    listed = read_table(spark, root, "communities").select(
        "community_id", F.col("name_prefixed").alias("community"),
        F.lower("name_prefixed").alias("__key"))
    metrics = ["rows", "submissions", "duplicate_rows", "null_author", "null_title", "empty_title",
               "null_created", "null_ups", "pinned"]
    per_value = per_value.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
    matched_values = per_value.join(listed.select("__key"), "__key", "left_semi")
    matched = (listed.join(matched_values, "__key", "left")
               .groupBy("community_id", "community")
               .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in metrics]))
    unmatched = (per_value.join(listed.select("__key"), "__key", "left_anti")
                 .select(F.lit(None).cast("long").alias("community_id"),
                         F.col("community_name_prefixed").alias("community"),
                         *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics]))
    return matched.unionByName(unmatched)


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Per community and reject reason ('kept' for kept rows): rows and share of the community."""
    classified = collector.classify_submissions(spark, root)
    counts = (classified.groupBy("community",
                                 F.coalesce("reject_reason", F.lit("kept")).alias("reason"))
              .agg(F.count(F.lit(1)).alias("n")))
    return _share(counts, ["community"], "n")


def crosspost_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Post ids held by two or more submissions (the id hashes only title and time)."""
    classified = collector.classify_submissions(spark, root).where(F.col("id").isNotNull())
    grouped = classified.groupBy("id").agg(
        F.count_distinct("submission_id").alias("n"),
        F.array_sort(F.collect_set("community")).alias("communities"),
        F.array_sort(F.collect_set("submission_id")).alias("submission_ids"))
    return grouped.where(F.col("n") >= 2)


def community_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each listed community: submissions landed, kept after classification, and collected."""
    landed = read_table(spark, root, "submissions")
    listed = read_table(spark, root, "communities").select(
        "community_id", "name_prefixed", F.lower("name_prefixed").alias("__key"))
    seen = (landed.groupBy(F.lower("community_name_prefixed").alias("__key"))
            .agg(F.count_distinct("submission_id").alias("submissions")))
    kept = (_kept(spark, root).groupBy(F.lower("community").alias("__key"))
            .agg(F.count(F.lit(1)).alias("kept")))
    collected = (collector.collect_posts(spark, root).groupBy(F.lower("community").alias("__key"))
                 .agg(F.count(F.lit(1)).alias("collected")))
    out = listed.join(seen, "__key", "left").join(kept, "__key", "left") \
                .join(collected, "__key", "left")
    return out.select("community_id", "name_prefixed",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("submissions", "kept", "collected")])


# --- activity -----------------------------------------------------------------------------------

def community_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per community and UTC day: posts, distinct authors, upvotes and comments."""
    return (_kept(spark, root).groupBy("community", day_of("date_iso").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("author").alias("authors"),
                 F.coalesce(F.sum("upvotes"), F.lit(0)).alias("upvotes"),
                 F.coalesce(F.sum("num_comments"), F.lit(0)).alias("comments")))


def post_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per community and post type: posts and their share of the community's kept posts."""
    counts = _kept(spark, root).groupBy("community", "type").agg(F.count(F.lit(1)).alias("posts"))
    return _share(counts, ["community"])


def top_authors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k authors with the most upvotes in each community (then most posts, then name)."""
    per_author = (_kept(spark, root).groupBy("community", "author")
                  .agg(F.count(F.lit(1)).alias("posts"),
                       F.coalesce(F.sum("upvotes"), F.lit(0)).alias("upvotes")))
    ranked = top_k_per_group(per_author, ["community"],
                             [F.col("upvotes").desc(), F.col("posts").desc(), F.col("author").asc()],
                             k)
    return ranked.select("community", "rank", "author", "posts", "upvotes")


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author: posts, distinct communities, upvotes, first and last post time."""
    return (_kept(spark, root).groupBy("author")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_distinct("community").alias("communities"),
                 F.coalesce(F.sum("upvotes"), F.lit(0)).alias("upvotes"),
                 F.min("date_iso").alias("first_post"),
                 F.max("date_iso").alias("last_post")))


def content_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Per community and linked host: link and media posts, and their share of the community's."""
    linked = _kept(spark, root).where(F.col("type").isin("link", "extMedia"))
    counts = (linked.groupBy("community", url_host("content").alias("host"))
              .agg(F.count(F.lit(1)).alias("posts")))
    return _share(counts, ["community"])


def top_posts_per_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k best posts of each community on each UTC day, by upvotes then link."""
    daily = _kept(spark, root).withColumn("day", day_of("date_iso"))
    ranked = top_k_per_group(daily, ["community", "day"],
                             [F.col("upvotes").desc_nulls_last(), F.col("link").asc()], k)
    return ranked.select("community", "day", "rank", "link", "id", "title", "upvotes")


def rolling_weekly_activity(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per community and every day from its first to last posting day: posts and posts_7d.

    Days without posts are filled from each community's day range; the rolling window then runs
    over day rows (bounded by the calendar, not by post volume).
    """
    daily = (_kept(spark, root).groupBy("community", day_of("date_iso").alias("day"))
             .agg(F.count(F.lit(1)).alias("posts")))
    spans = daily.groupBy("community").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("community", F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(daily, ["community", "day"], "left") \
                     .withColumn("posts", F.coalesce("posts", F.lit(0)).cast("long"))
    window = (Window.partitionBy("community").orderBy(F.unix_date("day"))
              .rangeBetween(-(days - 1), 0))
    return filled.withColumn("posts_7d", F.sum("posts").over(window))


def hourly_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Per community and UTC hour of day: posts and mean upvotes."""
    return (_kept(spark, root).groupBy("community", hour_of("date_iso").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("upvotes").alias("mean_upvotes")))


def daily_new_authors(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day with posts: posts, authors posting for the first time, and authors so far.

    The running total is computed in two levels: within each calendar year (a window partitioned
    by year), plus the totals of all earlier years (a prefix over one row per year), so no step
    gathers all days into one task.
    """
    kept = _kept(spark, root)
    posts = kept.groupBy(day_of("date_iso").alias("day")).agg(F.count(F.lit(1)).alias("posts"))
    first_days = (kept.groupBy("author").agg(F.min("date_iso").alias("first"))
                  .groupBy(day_of("first").alias("day"))
                  .agg(F.count(F.lit(1)).alias("new_authors")))
    joined = (posts.join(first_days, "day", "left")
              .withColumn("new_authors", F.coalesce("new_authors", F.lit(0)).cast("long"))
              .withColumn("year", F.year("day")))
    within_year = Window.partitionBy("year").orderBy("day") \
                        .rowsBetween(Window.unboundedPreceding, 0)
    # Authors whose first day is in a year with no posting day of its own cannot exist: an
    # author's first day is itself a posting day, so year totals over posting days are complete.
    years = joined.groupBy("year").agg(F.sum("new_authors").alias("year_new"))
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = years.withColumn("before", F.coalesce(F.sum("year_new").over(earlier), F.lit(0)))
    return (joined.withColumn("in_year", F.sum("new_authors").over(within_year))
            .join(offsets.select("year", "before"), "year")
            .select("day", "posts", "new_authors",
                    (F.col("in_year") + F.col("before")).cast("long").alias("total_authors")))


def upvote_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per submission with two or more crawls that saw its score: upvotes gained per hour."""
    snaps = (read_table(spark, root, "submissions").where(F.col("ups").isNotNull())
             .select("submission_id", "crawled_at", "ups"))
    grouped = snaps.groupBy("submission_id").agg(
        F.min("crawled_at").alias("first_crawl"), F.max("crawled_at").alias("last_crawl"),
        F.min_by("ups", "crawled_at").alias("first_ups"),
        F.max_by("ups", "crawled_at").alias("last_ups"),
        F.count_distinct("crawled_at").alias("snapshots"))
    hours = (F.unix_micros("last_crawl") - F.unix_micros("first_crawl")) / F.lit(3.6e9)
    return (grouped.where(F.col("snapshots") >= 2)
            .withColumn("ups_per_hour", (F.col("last_ups") - F.col("first_ups")) / hours))


# --- terms ---------------------------------------------------------------------------------------

def _term_posts(kept: DataFrame) -> DataFrame:
    return kept.select("community", F.explode(title_terms("title")).alias("term"))


def title_terms_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k title terms used by the most kept posts of each community."""
    counts = (_term_posts(_kept(spark, root)).groupBy("community", "term")
              .agg(F.count(F.lit(1)).alias("posts")))
    ranked = top_k_per_group(counts, ["community"], [F.col("posts").desc(), F.col("term").asc()], k)
    return ranked.select("community", "rank", "term", "posts")


def approx_top_terms(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k title terms in the most kept posts across the forum.

    Counts are exact: a partial (map-side) count per term is merged by one shuffle on the term,
    which is already cheaper than a sketch at any scale, and the top k are taken with a global
    top-k that keeps k rows per partition.
    """
    counts = (_term_posts(_kept(spark, root)).groupBy("term")
              .agg(F.count(F.lit(1)).alias("posts")))
    return counts.orderBy(F.col("posts").desc(), F.col("term").asc()).limit(k)


# --- approximate statistics and sampling --------------------------------------------------------

def approx_upvote_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per community: median, 90th and 99th percentile of upvotes (rank error about 1/accuracy)."""
    q = F.percentile_approx("upvotes", [0.5, 0.9, 0.99], accuracy)
    grouped = (_kept(spark, root).groupBy("community")
               .agg(F.count("upvotes").alias("n"), q.alias("q")))
    return grouped.where(F.col("n") > 0).select(
        "community", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_distinct_authors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per community over every landed row: rows with an author and estimated distinct authors."""
    landed = read_table(spark, root, "submissions").where(F.col("author.name").isNotNull())
    return (landed.groupBy(F.col("community_name_prefixed").alias("community"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("author.name", rsd).alias("authors")))


def sample_posts(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
                 ) -> DataFrame:
    """A reproducible sample of kept posts: each post kept independently with probability f.

    The draw for a post is a hash of (seed, link), so it needs no shuffle, is the same in every
    community and on every rerun, and does not depend on partitioning.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("link")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return _kept(spark, root).where(draw < F.lit(fraction)).select("community", "link", "id")


# --- community graph ----------------------------------------------------------------------------

def community_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of communities sharing authors: shared authors and Jaccard similarity."""
    kept = _kept(spark, root)
    pairs = graph.shared_member_pairs(kept)
    sizes = graph.node_sizes(kept)
    joined = (pairs.join(sizes.select(F.col("node").alias("a"), F.col("members").alias("na")), "a")
              .join(sizes.select(F.col("node").alias("b"), F.col("members").alias("nb")), "b"))
    return joined.select("a", "b", "shared",
                         (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
                         .alias("jaccard"))


def community_components(spark: SparkSession, root: str, min_shared: int = 3) -> DataFrame:
    """Connected components of communities linked by at least ``min_shared`` shared authors."""
    kept = _kept(spark, root)
    nodes = kept.select(F.col("community").alias("node")).where(F.col("node").isNotNull()).distinct()
    edges = graph.shared_member_pairs(kept).where(F.col("shared") >= min_shared)
    labels = graph.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("community"), "component",
                                                  "size")


def community_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of communities in the shared-author graph."""
    kept = _kept(spark, root)
    nodes = kept.select(F.col("community").alias("node")).where(F.col("node").isNotNull()).distinct()
    pairs = graph.shared_member_pairs(kept)
    weights = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"),
                           F.col("shared").cast("double").alias("w")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"),
                     F.col("shared").cast("double").alias("w")))
    ranks = graph.pagerank(nodes, weights, damping)
    return ranks.select(F.col("node").alias("community"), "rank")
