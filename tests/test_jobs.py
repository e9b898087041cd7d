"""End-to-end jobs: batch plus stream posts, keyed merge, and the enrichment job's outputs."""

from pyspark.sql import functions as F

from postweave.operators.images import MeanColourDetector
from postweave.operators.upsert import best_per_id
from postweave.plans import landing, media
from postweave.sources.tables import read_table
from postweave.streaming.messages import message_posts, parse_messages
from tests.compare import canon, sort_key


def _rows(df):
    return sorted((canon(tuple(r)) for r in df.collect()), key=sort_key)


def test_all_posts_and_upsert(spark, root):
    batch = landing.load_posts(spark, root)
    stream = message_posts(parse_messages(read_table(spark, root, "post_messages")))
    both = landing.all_posts(spark, root)
    assert both.where(F.col("source") == "batch").count() == batch.count()
    assert both.where(F.col("source") == "stream").count() == stream.count()
    assert _rows(landing.upsert_posts(spark, root)) == _rows(best_per_id(both.drop("source")))


def test_enrich_posts_outputs(spark, root, tmp_path):
    posts_out, labels_out, pictures, errors = (str(tmp_path / n) for n in
                                               ("posts", "labels", "pictures", "errors"))
    rows = media.run_enrich_posts(spark, root, posts_out, labels_out, pictures, errors)
    assert spark.read.parquet(posts_out).count() == landing.load_posts(spark, root).count()
    assert _rows(spark.read.parquet(labels_out)) == _rows(rows)
    assert _rows(rows) == _rows(media.enrich_posts(spark, root))
    # Every label row comes from a routed media post whose stored body the detector labels.
    routed = landing.load_posts(spark, root).where(F.col("type") == "extMedia")
    bodies = {r["url"]: r["body"] for r in read_table(spark, root, "media_objects")
              .where(F.col("status") == 200).dropDuplicates(["url"]).collect()}
    detector = MeanColourDetector()
    expected = []
    for post in routed.collect():
        for description, score, topicality in detector(bodies.get(post["content"])):
            expected.append((post["id"], post["community"], description, score, topicality))
    assert _rows(rows) == sorted((canon(r) for r in expected), key=sort_key)
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pictures)
    assert stored.where(~F.col("path").rlike(r"/images/[0-9a-f]{32}\.jpg$")).count() == 0
    assert spark.read.parquet(errors).where(F.col("error").isNull()).count() == 0


def test_enrich_as_json(spark, root, tmp_path):
    media.run_enrich_posts(spark, root, str(tmp_path / "p"), str(tmp_path / "l"),
                           str(tmp_path / "img"), as_json=True)
    assert spark.read.json(str(tmp_path / "p")).count() == landing.load_posts(spark, root).count()


def test_enrich_fetch_errors_complete_the_image_branch(spark, root):
    _, fetched, _ = media.enrich_frames(spark, root)
    errors = media.enrich_fetch_errors(spark, root)
    assert errors.count() + fetched.where(F.col("error").isNull()).count() == fetched.count()
    assert errors.where(F.col("error").isNull()).count() == 0
