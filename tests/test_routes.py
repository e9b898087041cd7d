from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postweave.operators.submissions import kept_posts
from postweave.plans import collector, landing, media, routes
from postweave.schemas import POST_FIELDS
from postweave.sources.tables import read_table
from postweave.streaming import jobs
from postweave.streaming.messages import message_posts, parse_messages
from tests.compare import canon, sort_key


def _rows(df):
    return sorted((canon(tuple(r)) for r in df.collect()), key=sort_key)


def test_published_posts_come_back(spark, small_root):
    want = collector.collect_posts(spark, small_root).fillna(0, ["date_iso", "num_comments", "upvotes"])
    assert _rows(routes.publish_and_ingest(spark, small_root)) == _rows(want)


def test_collected_posts_are_loaded_and_labelled(spark, small_root):
    got = routes.collect_and_enrich(spark, small_root)
    assert _rows(got.select(*POST_FIELDS)) == _rows(collector.collect_posts(spark, small_root).where("type != 'question'"))
    errors = {r["link"]: r["error"] for r in media.fetch_media(spark, small_root).collect()}
    labels = defaultdict(list)
    for r in media.label_media(spark, small_root).collect():
        labels[r["url"]].append(r["description"])
    for r in got.collect():
        assert r["error"] == errors.get(r["link"])
        want = sorted(labels[r["content"]]) if r["link"] in errors and r["error"] is None else []
        assert r["labels"] == want


def test_backlog_counts_posts_of_every_source(spark, small_root):
    ids = defaultdict(set)
    for posts in (kept_posts(read_table(spark, small_root, "submissions")), landing.load_posts(spark, small_root),
                  message_posts(parse_messages(read_table(spark, small_root, "post_messages")))):
        for r in posts.where("type = 'extMedia' AND content IS NOT NULL").collect():
            ids[r["content"]].add(r["id"])
    stored = {r["url"]: r for r in read_table(spark, small_root, "media_objects").collect()}
    want = {}
    for url, members in ids.items():
        reply = stored.get(url)
        error = ("unreachable" if reply is None else "timeout" if reply["status"] is None
                 else f"http_{reply['status']}" if reply["status"] != 200 else None if reply["body"] else "empty")
        if error and url.lower().startswith(("http://", "https://")):
            want[url] = (error, reply and reply["fetched_at"], len(members - {None}))
    got = routes.media_backlog(spark, small_root).collect()
    assert {r["url"]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 0


def test_submission_history(spark, tmp_path):
    # Made-up crawls of two submissions; one snapshot was loaded twice.
    rows = [(1, 10, "old", "a"), (1, 20, "old", "a"), (1, 20, "old", "a"), (1, 30, "new", None), (1, 40, "old", "a"),
            (2, 10, None, "b")]
    crawls = spark.createDataFrame(rows, "submission_id long, at long, title string, name string").select(
        "submission_id", F.timestamp_seconds("at").alias("crawled_at"), "title",
        F.when(F.col("name").isNotNull(), F.struct("name")).alias("author"), F.lit(False).alias("pinned"))
    crawls.write.parquet(str(tmp_path / "submissions.parquet"))
    history = routes.submission_history(spark, str(tmp_path)).select(
        "submission_id", "version", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "snapshots", "changed", "title")
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == [
        (1, 1, 10, 30, 2, [], "old"), (1, 2, 30, 40, 1, ["author", "title"], "new"),
        (1, 3, 40, None, 1, ["author", "title"], "old"), (2, 1, 10, None, 1, [], None)]


def test_recommended_communities(spark, small_root):
    where = defaultdict(set)
    for r in kept_posts(read_table(spark, small_root, "submissions")).collect():
        if r["author"] is not None and r["community"] is not None:
            where[r["author"]].add(r["community"])
    shared = Counter((s, c) for own in where.values() for s in own for c in own if s != c)
    want = set()
    for author, own in where.items():
        scores = Counter()
        for (s, c), n in shared.items():
            if s in own and c not in own:
                scores[c] += n
        best = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:5]
        want |= {(author, rank, c, n) for rank, (c, n) in enumerate(best, 1)}
    got = routes.recommend_communities(spark, small_root).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_ranked_posts_are_the_collected_ones(spark, root):
    ranked = collector.collect_posts_ranked(spark, root).cache()
    assert _rows(ranked.drop("rank")) == _rows(collector.collect_posts(spark, root, limit=2000))
    assert _rows(ranked.where("rank <= 200").drop("rank")) == _rows(collector.collect_posts(spark, root))


def test_community_health_counts_every_message(spark, tmp_path):
    # Made-up messages: kept, a bad number, and the object twice.
    values = ['{"community":"r/x"}', '{"community":"r/x","upvotes":"many"}', '{"community":"r/x"}{"community":"r/x"}']
    rows = [(i, value) for i, value in enumerate(values)]
    (spark.createDataFrame(rows, "message_id long, value string")
     .withColumn("publish_time", F.timestamp_seconds(F.lit(7300))).write.parquet(str(tmp_path / "relay_messages.parquet")))
    health = jobs.stream_community_health(spark, str(tmp_path)).select("community", F.unix_seconds("hour"), "kept", "dropped")
    assert set(map(tuple, health.collect())) == {("r/x", 7200, 1, 1), (None, 7200, 0, 1)}
