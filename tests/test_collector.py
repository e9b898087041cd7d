import pytest

from postweave.plans import collector

QUERIES = {
    "latest_submissions": collector.latest_submissions,
    "classify_submissions": collector.classify_submissions,
    "collect_posts": collector.collect_posts,
    "collect_posts_as_of": collector.collect_posts_as_of,
}


def test_collector_job_outputs(spark, root, tmp_path):
    import json
    import os

    from pyspark.sql import functions as F

    posts_out, rejects_out = str(tmp_path / "posts"), str(tmp_path / "rejects")
    listed = ["r/fagimekWorks", "R/BELNOXMUNCLUB", "r/not-listed"]
    posts = collector.run_collect_posts(spark, root, posts_out, rejects_out, listed, limit=25)
    folders = sorted(d for d in os.listdir(posts_out) if d.startswith("folder="))
    assert folders == ["folder=BelnoxmunClub", "folder=fagimekWorks"]
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(posts_out, folder)) if f.endswith(".json")]
        assert len(files) == 1
        with open(os.path.join(posts_out, folder, files[0]), encoding="utf-8") as handle:
            for line in handle:
                assert sorted(json.loads(line)) == sorted(posts.columns)
    rejects = spark.read.json(rejects_out)
    assert rejects.where(F.col("reject_reason").isNull()).count() == 0
    kept = posts.count()
    assert kept + rejects.count() == 50
    assert kept == collector.collect_posts(spark, root, listed, 25).count()


def test_as_of_after_every_crawl_equals_collector(spark, root):
    from tests.compare import canon, sort_key
    late = collector.collect_posts_as_of(spark, root, as_of="2100-01-01 00:00:00")
    now = collector.collect_posts(spark, root)
    a = sorted((canon(tuple(r)) for r in late.collect()), key=sort_key)
    b = sorted((canon(tuple(r)) for r in now.collect()), key=sort_key)
    assert a == b
    early = collector.collect_posts_as_of(spark, root, as_of="2000-01-01 00:00:00")
    assert early.count() == 0
