"""Operators on landed submissions: snapshot selection, classification, filtering and posts.

A landed submission may appear several times (re-crawls take new snapshots; a crawl batch may be
loaded twice). Jobs first reduce it to one snapshot per ``submission_id``, then classify it into a
post type and content, give a reject reason to unusable rows, and build the ten-field post record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postweave.functions import epoch_seconds, is_image_url, post_id, preview_url
from postweave.operators.topk import top_k_per_group
from postweave.schemas import POST_FIELDS

# Post types, in the order the classification rules try them.
SELF, QUESTION, EXT_MEDIA, LINK, NONE = "self", "question", "extMedia", "link", "none"

# Ranked rows (24 bytes each) that may be sent to every task.
BROADCAST_ROWS = 1_000_000

# Reject reasons, in the order they are tested; a kept row has none.
REJECT_REASONS = ("pinned", "empty", "no_author", "no_title", "no_time")


def latest_snapshots(submissions: DataFrame, as_of=None) -> DataFrame:
    """One row per ``submission_id``: its snapshot with the greatest ``crawled_at``.

    Rows equal in (submission_id, crawled_at) are copies, so any of them may stand for the group.
    With ``as_of`` only snapshots taken at or before that moment exist. The ``rank = 1`` filter is
    planned as a map-side group limit before the shuffle on submission_id.
    """
    if as_of is not None:
        submissions = submissions.where(F.col("crawled_at") <= F.lit(as_of).cast("timestamp"))
    window = Window.partitionBy("submission_id").orderBy(F.col("crawled_at").desc())
    return (submissions.withColumn("__snap", F.row_number().over(window))
            .where(F.col("__snap") == 1).drop("__snap"))


def classify_columns() -> tuple[Column, Column]:
    """(type, content) by the first matching rule over a raw submission's columns."""
    is_self = F.coalesce(F.col("is_self"), F.lit(False))
    url = F.col("url")
    preview = preview_url(F.col("preview"))
    rules = [
        (is_self & F.col("selftext").isNotNull(), SELF, F.col("selftext")),
        (is_self, QUESTION, F.col("title")),
        (url.isNotNull() & preview.isNotNull(), EXT_MEDIA, preview),
        (url.isNotNull() & F.col("media").isNotNull(), EXT_MEDIA, url),
        (url.isNotNull() & is_image_url(url), EXT_MEDIA, url),
        (url.isNotNull(), LINK, url),
    ]
    type_col = F.when(rules[0][0], F.lit(rules[0][1]))
    content_col = F.when(rules[0][0], rules[0][2])
    for test, kind, content in rules[1:]:
        type_col = type_col.when(test, F.lit(kind))
        content_col = content_col.when(test, content)
    return type_col.otherwise(F.lit(NONE)), content_col.otherwise(F.lit(None).cast("string"))


def reject_reason_column(type_col: Column | None = None) -> Column:
    """First reason a classified submission cannot become a post, or null when it is kept."""
    type_col = F.col("type") if type_col is None else type_col
    return (F.when(F.coalesce(F.col("pinned"), F.lit(False)), F.lit("pinned"))
            .when(type_col == NONE, F.lit("empty"))
            .when(F.col("author").isNull() | F.col("author.name").isNull(), F.lit("no_author"))
            .when(F.col("title").isNull(), F.lit("no_title"))
            .when(F.col("created").isNull(), F.lit("no_time")))


def classify_submissions(snapshots: DataFrame) -> DataFrame:
    """Adds ``type``, ``content``, ``reject_reason``, ``id`` and ``date_iso`` to raw submissions."""
    type_col, content_col = classify_columns()
    return (snapshots
            .withColumn("type", type_col)
            .withColumn("content", content_col)
            .withColumn("reject_reason", reject_reason_column())
            .withColumn("id", post_id(F.col("title"), F.col("created")))
            .withColumn("date_iso", epoch_seconds(F.col("created"))))


def drop_pinned(df: DataFrame) -> DataFrame:
    """Removes pinned submissions."""
    return df.where(~F.coalesce(F.col("pinned"), F.lit(False)))


def kept(classified: DataFrame) -> DataFrame:
    """Classified submissions that have no reject reason."""
    return classified.where(F.col("reject_reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Classified submissions that have a reject reason; with :func:`kept` they are the input."""
    return classified.where(F.col("reject_reason").isNotNull())


def drop_unusable(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejects): classified rows without and with a reject reason; together the input."""
    return kept(classified), rejected(classified)


def group_by_community(posts: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One row per community with its posts as a sorted array of post structs.

    Apply after the per-community top-k, which bounds each group; the default order is upvotes
    descending (nulls last), then id.
    """
    order = order or [F.col("upvotes").isNull(), -F.col("upvotes"), F.col("id")]
    keyed = F.struct(*[c.alias(f"__k{i}") for i, c in enumerate(order)],
                     F.struct(*POST_FIELDS).alias("post"))
    grouped = posts.groupBy("community").agg(F.array_sort(F.collect_list(keyed)).alias("__posts"))
    return grouped.select("community", F.transform("__posts", lambda p: p["post"]).alias("posts"))


def post_select() -> list[Column]:
    """The ten post columns as expressions over classified submission columns."""
    return [
        F.col("date_iso"),
        F.col("author.name").alias("author"),
        F.col("type"),
        F.col("title"),
        F.col("community_name_prefixed").alias("community"),
        F.col("content"),
        F.col("permalink").alias("link"),
        F.col("num_comments"),
        F.col("ups").alias("upvotes"),
        F.col("id"),
    ]


def build_posts(classified: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """The ten post columns of classified submissions, after any ``extra`` columns kept as they are."""
    return classified.select(*extra, *post_select())


def kept_posts(submissions: DataFrame) -> DataFrame:
    """Latest snapshots that classification keeps, as ``submission_id`` plus the ten post columns.

    This is the shared input of the per-community reports.
    """
    classified = kept(classify_submissions(latest_snapshots(submissions)))
    return build_posts(classified, extra=["submission_id"])


def select_communities(df: DataFrame, listed: DataFrame, name_col: str = "community_name_prefixed"
                       ) -> DataFrame:
    """Rows whose community equals a listed ``name_prefixed``, ignoring case, with ``__community``.

    ``listed`` is the (small, fixed-size) list of communities the collector walks; it is
    deduplicated on its lower-cased name; the planner broadcasts it when its measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    names = (listed.select(F.lower(F.col("name_prefixed")).alias("__community"))
             .where(F.col("__community").isNotNull()).distinct())
    return (df.withColumn("__community", F.lower(F.col(name_col)))
            .join(names, "__community", "left_semi"))


def rank_order() -> list[Column]:
    """Collector ranking: upvotes descending (nulls last), then permalink, then submission id."""
    return [F.col("ups").desc_nulls_last(), F.col("permalink").asc_nulls_last(),
            F.col("submission_id").asc_nulls_last()]


def top_submissions(snapshots: DataFrame, k: int) -> DataFrame:
    """Top k snapshots of each community (``__community``) by the collector ranking."""
    return top_k_per_group(snapshots, ["__community"], rank_order(), k, rank_col="__rank")


def rank_submissions(submissions: DataFrame, listed: DataFrame, k: int, as_of=None) -> DataFrame:
    """``(submission_id, crawled_at, __rank)`` of the top k latest snapshots of each listed community.

    Only the columns that the ranking needs are read and shuffled, never titles or texts.
    """
    narrow = submissions.select("submission_id", "crawled_at", "community_name_prefixed", "ups", "permalink")
    snapshots = select_communities(latest_snapshots(narrow, as_of), listed)
    return top_submissions(snapshots, k).select("submission_id", "crawled_at", "__rank")


def collect_posts_frame(submissions: DataFrame, listed: DataFrame, k: int = 200, as_of=None
                        ) -> DataFrame:
    """Collector result before the reject split: top-k classified snapshots with reject reasons.

    Order matters: the top k are taken before pinned and unusable rows are removed, so fewer than
    k posts may remain for a community. Submissions are ranked by a few narrow columns; their other columns are
    read in a second scan that keeps only the ranked rows, which are sent to every task if they number
    at most ``BROADCAST_ROWS``.
    """
    ranked = rank_submissions(submissions, listed, k, as_of)
    if k * listed.count() <= BROADCAST_ROWS:
        ranked = F.broadcast(ranked)
    same = (F.col("submission_id").eqNullSafe(F.col("__id"))) & (F.col("crawled_at").eqNullSafe(F.col("__at")))
    # A reloaded crawl has copies of the same snapshot.
    copies = Window.partitionBy("submission_id", "crawled_at").orderBy("permalink")
    whole = (submissions.join(ranked.toDF("__id", "__at", "__rank"), same).drop("__id", "__at")
             .withColumn("__copy", F.row_number().over(copies)).where(F.col("__copy") == 1).drop("__copy"))
    return classify_submissions(whole)


def union_posts(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenates post frames by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
