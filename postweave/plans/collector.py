"""The collector: top submissions of each listed community, classified into typed posts.

``collect_posts`` reproduces the collector's output from the landed crawl history: each submission
counts once in its latest snapshot, the top ``limit`` of each listed community are taken by
upvotes, and only then pinned and unusable rows are set aside. ``run_collect_posts`` is the job
entry point that writes one JSON-lines file set per community plus the rejected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postweave.operators import submissions as subs
from postweave.sinks.files import write_jsonl
from postweave.sources.submissions import scan_submissions
from postweave.sources.tables import read_table, table_path

DEFAULT_LIMIT = 200


def listed_communities(spark: SparkSession, root: str, communities: Sequence[str] | None = None
                       ) -> DataFrame:
    """The communities to walk: the given ``r/<name>`` values, or every row of ``communities``."""
    if communities is None:
        return read_table(spark, root, "communities").select("name_prefixed")
    rows = [(name,) for name in communities]
    return spark.createDataFrame(rows, "name_prefixed string")


def latest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Each landed submission once, in its latest snapshot, all columns unchanged."""
    return subs.latest_snapshots(read_table(spark, root, "submissions"))


def classify_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Type, content, post id and reject reason of every landed submission (latest snapshot)."""
    classified = subs.classify_submissions(latest_submissions(spark, root))
    return classified.select(
        "submission_id",
        F.col("community_name_prefixed").alias("community"),
        "type", "content", "reject_reason", "id", "date_iso")


def _landed(spark: SparkSession, root: str, communities: Sequence[str] | None) -> DataFrame:
    return scan_submissions(spark, table_path(root, "submissions"), communities)


def _collected(spark, root, communities, limit, as_of=None) -> DataFrame:
    listed = listed_communities(spark, root, communities)
    return subs.collect_posts_frame(_landed(spark, root, communities), listed, limit, as_of)


def collect_posts(spark: SparkSession, root: str, communities: Sequence[str] | None = None,
                  limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Top ``limit`` submissions of each listed community, minus pinned and unusable ones, as posts."""
    return subs.build_posts(subs.kept(_collected(spark, root, communities, limit)))


def collect_posts_ranked(spark: SparkSession, root: str, communities: Sequence[str] | None = None,
                         limit: int = 2000) -> DataFrame:
    """A deep crawl: :func:`collect_posts` with each post's rank in its community.

    Rows set aside keep their rank, so ranks may have gaps.
    """
    collected = _collected(spark, root, communities, limit).withColumnRenamed("__rank", "rank")
    return subs.build_posts(subs.kept(collected), extra=["rank"])


def collect_rejects(spark: SparkSession, root: str, communities: Sequence[str] | None = None,
                    limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ranked submissions that ``collect_posts`` sets aside, with their reject reason."""
    collected = subs.rejected(_collected(spark, root, communities, limit))
    return subs.build_posts(collected, extra=["submission_id", "reject_reason"])


def default_as_of(submissions: DataFrame):
    """Halfway between the first and last landed crawl: the default moment to look back to."""
    micros = submissions.agg(
        F.expr("div(unix_micros(min(crawled_at)) + unix_micros(max(crawled_at)), 2)").alias("m")
    ).first()["m"]
    return None if micros is None else F.timestamp_micros(F.lit(micros))


def collect_posts_as_of(spark: SparkSession, root: str, as_of=None,
                        communities: Sequence[str] | None = None,
                        limit: int = DEFAULT_LIMIT) -> DataFrame:
    """What the collector would have produced at ``as_of``, from snapshots crawled until then.

    ``as_of`` is a timestamp, its text, or a Column; by default it is halfway through the landed
    crawl history. With ``as_of`` after every crawl the result equals :func:`collect_posts`.
    """
    if as_of is None:
        as_of = default_as_of(read_table(spark, root, "submissions"))
    return subs.build_posts(subs.kept(_collected(spark, root, communities, limit, as_of)))


def run_collect_posts(spark: SparkSession, root: str, posts_out: str, rejects_out: str,
                      communities: Sequence[str] | None = None, limit: int = DEFAULT_LIMIT,
                      mode: str = "append") -> DataFrame:
    """Collector job: writes posts as JSON lines partitioned by bare community, and the rejects.

    Every field is written, nulls as ``null``. Runs append to the output folders, as successive
    crawls do; pass ``mode="errorifexists"`` to refuse an existing output. Ranking and classification run once: the ranked
    frame is checkpointed to the shared folder and both outputs are cut from it.
    """
    collected = _collected(spark, root, communities, limit).checkpoint()
    kept, rejected = subs.drop_unusable(collected)
    posts = subs.build_posts(kept)
    write_jsonl(posts, posts_out, partition_by_community=True, mode=mode)
    rejects = subs.build_posts(rejected, extra=["submission_id", "reject_reason"])
    write_jsonl(rejects, rejects_out, partition_by_community=False, mode=mode)
    return posts
