"""Scalar column functions against plain Python, including odd text."""

import hashlib
import re

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postweave.functions import (day_of, hour_of, is_image_url, post_id, post_summary,
                                 safe_filename, url_host, utc_text)
from postweave.operators.text import title_terms


def _python_id(title, created):
    return hashlib.md5((title + str(int(created)) + ".0").encode("utf-8")).hexdigest()


def test_fixed_values(spark):
    rows = spark.createDataFrame(
        [("Hello", 1530000000.0), ("Hello", 1530000000.9), ("Café ☕", 1530000000.0),
         (None, 1.0), ("x", None)], "title string, created double")
    got = [r[0] for r in rows.select(post_id("title", "created")).collect()]
    assert got == ["fa34e42f39d7694e406f20dfb8e10432", "fa34e42f39d7694e406f20dfb8e10432",
                   "165d871aa75248de3acae7d3d8d6eaf7", None, None]
    one = spark.createDataFrame([("Café: a/b-c_d.e 😀?", 1530000000)], "t string, e long")
    r = one.select(safe_filename("t"), utc_text("e"), day_of("e").cast("string"), hour_of("e")).first()
    assert tuple(r) == ("Caf__ a_b-c_d.e __", "2018-06-26 08:00:00", "2018-06-26", 8)


@settings(max_examples=25, deadline=None)
@given(titles=st.lists(st.text(max_size=40), min_size=1, max_size=20),
       created=st.floats(min_value=0, max_value=4e9, allow_nan=False))
def test_post_id_equals_python(spark, titles, created):
    df = spark.createDataFrame([(t, created) for t in titles], "title string, created double")
    got = [r[0] for r in df.select(post_id("title", "created")).collect()]
    assert got == [_python_id(t, created) for t in titles]


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_safe_filename_is_idempotent_and_exact(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = [r[0] for r in df.select(safe_filename("t")).collect()]
    assert once == [re.sub(r"[^A-Za-z0-9_. -]", "_", t) for t in texts]
    again = [r[0] for r in spark.createDataFrame([(t,) for t in once], "t string")
             .select(safe_filename("t")).collect()]
    assert again == once


def test_url_rules(spark):
    urls = ["https://example.com/a.jpg?x=1", "https://example.com/imgur-news", "https://a/b.gif",
            "https://a/b.jpeg", "https://a/B.JPG", "HTTPS://Img.Example:443/x", "no-scheme/x",
            "https://h.example?q=https://other.example/"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [tuple(r) for r in df.select(is_image_url("u"), url_host("u")).collect()]
    assert got == [(True, "example.com"), (True, "example.com"), (False, "a"), (False, "a"),
                   (False, "a"), (False, "img.example"), (False, None), (False, "h.example")]


def test_terms_and_summary(spark):
    # Made-up titles covering case mapping, decomposed accents and separators.
    df = spark.createDataFrame([("Straße ÉTÉ café a1b x_y Ｗide 2024",), (None,)], "t string")
    terms = [sorted(r[0]) for r in df.select(title_terms("t")).collect()]
    assert terms == [sorted(["straße", "été", "cafe", "a1b", "ｗide", "2024"]), []]
    s = spark.createDataFrame([("Hello", 42, 1530000000, "/r/x/", None)],
                              "t string, u long, d long, l string, c string")
    assert s.select(post_summary("t", "u", "d", "l", "c")).first()[0] == \
        "Hello, upvotes: 42, date: 2018-06-26 08:00:00, link: /r/x/, content: null"


def test_classification_edge_cases(spark):
    from postweave.operators import submissions as subs
    # Made-up submissions, one per classification rule and reject reason.
    base = dict(submission_id=0, crawled_at=None, community_name_prefixed="r/pics", title="T",
                author={"name": "u"}, ups=1, created=1.0, permalink="/p", num_comments=0,
                pinned=False, is_self=False, selftext=None, url=None, preview=None, media=None)
    cases = [
        (dict(is_self=True, selftext=""), "self", "", None),
        (dict(is_self=True), "question", "T", None),
        (dict(is_self=True, selftext="b", url="https://x/a.jpg"), "self", "b", None),
        (dict(url="https://x/p", media="{}", preview={"images": [
            {"source": {"url": "https://p/1", "width": 1, "height": 1}, "id": "a"},
            {"source": {"url": "https://p/2", "width": 1, "height": 1}, "id": "b"}]}),
         "extMedia", "https://p/1", None),
        (dict(url="https://x/v", media="{}"), "extMedia", "https://x/v", None),
        (dict(url="https://example.com/a.jpg?x=1"), "extMedia", "https://example.com/a.jpg?x=1", None),
        (dict(url="https://x/a.gif"), "link", "https://x/a.gif", None),
        (dict(url="https://x/a", preview={"images": []}), "link", "https://x/a", None),
        (dict(url="https://x/a", preview={"images": [{"source": None, "id": "a"}]}), "link",
         "https://x/a", None),
        (dict(), "none", None, "empty"),
        (dict(url="https://x/a", author=None), "link", "https://x/a", "no_author"),
        (dict(url="https://x/a", author={"name": None}), "link", "https://x/a", "no_author"),
        (dict(url="https://x/a", title=None), "link", "https://x/a", "no_title"),
        (dict(url="https://x/a", created=None), "link", "https://x/a", "no_time"),
        (dict(url="https://x/a", pinned=True, author=None), "link", "https://x/a", "pinned"),
    ]
    from postweave.schemas import SUBMISSIONS
    rows = [{**base, **change, "submission_id": i} for i, (change, *_rest) in enumerate(cases)]
    df = spark.createDataFrame(rows, SUBMISSIONS)
    got = {r["submission_id"]: (r["type"], r["content"], r["reject_reason"])
           for r in subs.classify_submissions(df).collect()}
    assert got == {i: tuple(c[1:]) for i, c in enumerate(cases)}


def test_top_k_runs_before_rejects(spark):
    from postweave.operators import submissions as subs
    from postweave.schemas import SUBMISSIONS
    # Made-up community: three valid submissions, the best one pinned, limit 2 -> one post.
    rows = [dict(submission_id=i, crawled_at=None, community_name_prefixed="r/pics", title=f"t{i}",
                 author={"name": "u"}, ups=ups, created=1.0, permalink=f"/p{i}", num_comments=0,
                 pinned=pinned, is_self=False, selftext=None, url="https://x/a", preview=None,
                 media=None) for i, (ups, pinned) in enumerate([(30, True), (20, False), (10, False)])]
    df = spark.createDataFrame(rows, SUBMISSIONS)
    listed = spark.createDataFrame([("R/PICS",)], "name_prefixed string")
    posts = subs.build_posts(subs.kept(subs.collect_posts_frame(df, listed, k=2)))
    assert [r["link"] for r in posts.collect()] == ["/p1"]
    ranked = subs.top_k_per_group(df.withColumn("g", F.lit(1)), ["g"], [F.col("ups").desc()], 2)
    assert sorted(r["ups"] for r in ranked.collect()) == [20, 30]


def test_salted_top_k_equals_window(spark, root):
    from postweave.operators.topk import top_k_per_group
    from postweave.sources.tables import read_table
    subs_df = read_table(spark, root, "submissions").select("community_name_prefixed", "submission_id",
                                                            "crawled_at", "ups")
    order = [F.col("ups").desc_nulls_last(), F.col("submission_id"), F.col("crawled_at")]
    plain = sorted(tuple(r) for r in top_k_per_group(subs_df, ["community_name_prefixed"], order, 5)
                   .collect())
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "1")
    try:
        salted = sorted(tuple(r) for r in top_k_per_group(subs_df, ["community_name_prefixed"],
                                                          order, 5, salt_buckets=4).collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert salted == plain


def test_drop_pinned_and_drop_unusable(spark, root):
    from postweave.operators import submissions as subs
    from postweave.sources.tables import read_table
    latest = subs.latest_snapshots(read_table(spark, root, "submissions"))
    unpinned = subs.drop_pinned(latest)
    assert unpinned.where(F.col("pinned")).count() == 0
    assert unpinned.count() + latest.where(F.col("pinned")).count() == latest.count()
    kept, rejects = subs.drop_unusable(subs.classify_submissions(latest))
    assert kept.count() + rejects.count() == latest.count()


@settings(max_examples=20, deadline=None)
@given(numbers=st.lists(st.integers(min_value=-(1 << 70), max_value=1 << 70), min_size=1,
                        max_size=12))
@example(numbers=[1 << 53, 18014398509481917, (1 << 63) - 1, -(1 << 63), 1 << 63])
def test_lenient_integers_property(spark, numbers):
    from postweave.streaming.messages import parse_messages
    rows = []
    for i, n in enumerate(numbers):
        rows.append((3 * i, f'{{"upvotes": {n}}}'))
        rows.append((3 * i + 1, f'{{"upvotes": "{n}"}}'))
        rows.append((3 * i + 2, f'{{"upvotes": {n}.0}}'))
    df = spark.createDataFrame(rows, "message_id long, value string") \
              .withColumn("publish_time", F.current_timestamp())
    got = {r["message_id"]: (r["reject_reason"], r["upvotes"])
           for r in parse_messages(df).collect()}
    for i, n in enumerate(numbers):
        fits = -(1 << 63) <= n < (1 << 63)
        for j in range(3):
            reason, value = got[3 * i + j]
            if fits:
                assert reason is None and value == n, (n, j, reason, value)
            else:
                assert reason == "bad_number", (n, j, reason)
